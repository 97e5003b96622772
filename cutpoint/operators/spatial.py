"""Point-in-polygon joins without a nested loop.

Spark has no spatial join, and a plain non-equi join would be planned as a
nested loop over every point and polygon.  Instead each polygon is cut into
grid cells by its bounding box, each point computes its one cell, and the two
are equi-joined on the cell; the exact containment test (even-odd ray casting
over all rings, points on an edge outside) runs only on the few candidate
polygons of the point's cell.  The cell index is built from the polygon table,
so its size is bounded by the polygons, not by the points.  It is written
once to the shared checkpoint folder and broadcast only after its rows and
bytes (edges and carried columns, measured on the written index) have been
checked; a larger index is shuffle-joined on the cell instead.  A point lies
in exactly one cell, so matches are never duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from cutpoint.sources.shared import materialize

DEFAULT_CELL_SIZE = 0.01
# Largest cell index shipped to every executor: rows, and bytes of edges and carried columns.
DEFAULT_INDEX_ROWS = 2_000_000
DEFAULT_INDEX_BYTES = 256 * 1024 * 1024
# An edge is four doubles; every row and every array carries an 8-byte header per value.
EDGE_BYTES = 4 * 8
SLOT_BYTES = 8


def _edges_of_cell(cs: float) -> Column:
    """Of a polygon's ``edges`` only those that decide whether a point of cell (cx, cy) lies inside.

    A point is tested against edges that it lies on or that a ray from it towards
    greater x crosses; edges below, above or to the left are neither.  If no edge
    comes near the cell, all its points lie on one side: a single upright edge to
    its right stands for a polygon around them, and none for one that is elsewhere.
    Half a cell of margin is far more than rounding can move a point.
    """
    x, y = F.col("cx") * cs, F.col("cy") * cs
    low, high = y - cs / 2, y + 1.5 * cs
    ahead = F.filter("edges", lambda e: (F.greatest(e["y1"], e["y2"]) >= low) & (F.least(e["y1"], e["y2"]) <= high) & (F.greatest(e["x1"], e["x2"]) >= x - cs / 2))
    near = F.exists(ahead, lambda e: F.least(e["x1"], e["x2"]) <= x + 1.5 * cs)
    # With no edge near, every edge ahead is right of the cell, so it is crossed if it spans the height of the middle.
    crossed = F.size(F.filter(ahead, lambda e: (e["y1"] > y + cs / 2) != (e["y2"] > y + cs / 2)))
    right = x + 2 * cs
    around = F.array(F.struct(right.alias("x1"), low.alias("y1"), right.alias("x2"), high.alias("y2")))
    return F.when(near, ahead).when(crossed % 2 == 1, around).otherwise(F.slice("edges", 1, 0))


def polygon_cell_index(edges: DataFrame, id_col: str, cell_size: float = DEFAULT_CELL_SIZE, extra: DataFrame | None = None) -> DataFrame:
    """Cell index over an edge table (see :func:`cutpoint.sources.polygon_edges`).

    One row per (area, cell) with ``polys``: one array per polygon of the area
    that may hold points of the cell, with the edges that decide about them.  Optional
    ``extra`` holds per-area columns (keyed by ``id_col``) carried to matches.
    """
    per_poly = edges.groupBy(id_col, "polygon_no").agg(
        F.sort_array(F.collect_list(F.struct("ring_no", "edge_no", "x1", "y1", "x2", "y2"))).alias("edges"),
        F.min(F.least("x1", "x2")).alias("minx"),
        F.max(F.greatest("x1", "x2")).alias("maxx"),
        F.min(F.least("y1", "y2")).alias("miny"),
        F.max(F.greatest("y1", "y2")).alias("maxy"),
    )
    cs = F.lit(float(cell_size))
    cells = per_poly.select(
        id_col,
        "polygon_no",
        F.transform("edges", lambda e: F.struct(e["x1"].alias("x1"), e["y1"].alias("y1"), e["x2"].alias("x2"), e["y2"].alias("y2"))).alias("edges"),
        F.explode(F.sequence(F.floor(F.col("minx") / cs), F.floor(F.col("maxx") / cs))).alias("cx"),
        F.sequence(F.floor(F.col("miny") / cs), F.floor(F.col("maxy") / cs)).alias("cys"),
    ).select(id_col, "polygon_no", "edges", "cx", F.explode("cys").alias("cy"))
    cells = cells.withColumn("edges", _edges_of_cell(float(cell_size))).where(F.size("edges") > 0)
    index = cells.groupBy(id_col, "cx", "cy").agg(F.collect_list("edges").alias("polys"))
    if extra is not None:
        index = index.join(extra, id_col, "left")
    return index


def _contains(px: str, py: str, polys: str) -> str:
    """SQL for even-odd containment of (px, py) in any polygon of ``polys``; edges count as outside."""
    crossings = (
        f"aggregate(p, 0, (acc, e) -> acc + CASE WHEN (e.y1 > {py}) <> (e.y2 > {py}) THEN "
        f"CASE WHEN {px} < (e.x2 - e.x1) * ({py} - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END ELSE 0 END)"
    )
    on_edge = (
        f"exists(p, e -> (e.x2 - e.x1) * ({py} - e.y1) = (e.y2 - e.y1) * ({px} - e.x1) "
        f"AND {px} >= least(e.x1, e.x2) AND {px} <= greatest(e.x1, e.x2) "
        f"AND {py} >= least(e.y1, e.y2) AND {py} <= greatest(e.y1, e.y2))"
    )
    return f"exists({polys}, p -> {crossings} % 2 = 1) AND NOT exists({polys}, p -> {on_edge})"


def index_size(idx: DataFrame, polys: str = "__polys") -> tuple[int, int]:
    """Rows and approximate in-memory bytes of a cell index.

    Bytes count every edge, an 8-byte slot per column, polygon and edge, and
    the actual length of text columns, so they grow with the index content,
    not only with its row count.
    """
    edges = F.aggregate(polys, F.lit(0).cast("bigint"), lambda acc, p: acc + F.size(p).cast("bigint"))
    width = F.lit(SLOT_BYTES * len(idx.columns)).cast("bigint") + F.size(polys).cast("bigint") * SLOT_BYTES + edges * (EDGE_BYTES + SLOT_BYTES)
    for f in idx.schema.fields:
        if isinstance(f.dataType, (StringType, BinaryType)):
            width = width + F.coalesce(F.octet_length(f.name), F.lit(0)).cast("bigint")
        elif isinstance(f.dataType, ArrayType) and f.name != polys:
            width = width + F.coalesce(F.size(f.name), F.lit(0)).cast("bigint") * SLOT_BYTES
    # One aggregate row over the written index.
    n, total = idx.agg(F.count(F.lit(1)), F.sum(width)).first()
    return int(n), int(total or 0)


def _written_index(index: DataFrame, keep: list[str] | None, max_rows: int, max_bytes: int) -> tuple[DataFrame, bool]:
    """The index with its cell and geometry columns renamed, checkpointed, and whether it may be broadcast."""
    keep = keep if keep is not None else [c for c in index.columns if c not in ("cx", "cy", "polys")]
    idx = materialize(index.select(F.col("cx").alias("__cx"), F.col("cy").alias("__cy"), F.col("polys").alias("__polys"), *keep))
    n_rows, n_bytes = index_size(idx)
    return idx, n_rows <= max_rows and n_bytes <= max_bytes


def _with_cells(points: DataFrame, lon: str, lat: str, cell_size: float) -> DataFrame:
    cs = F.lit(float(cell_size))
    x, y = F.col(lon).cast("double"), F.col(lat).cast("double")
    return points.withColumns({"__px": x, "__py": y, "__cx": F.floor(F.col(lon) / cs), "__cy": F.floor(F.col(lat) / cs)})


def spatial_join(
    points: DataFrame,
    index: DataFrame,
    lon: str,
    lat: str,
    cell_size: float = DEFAULT_CELL_SIZE,
    keep: list[str] | None = None,
    max_index_rows: int = DEFAULT_INDEX_ROWS,
    max_index_bytes: int = DEFAULT_INDEX_BYTES,
) -> DataFrame:
    """Left point-in-polygon join of ``points`` to a :func:`polygon_cell_index`.

    Every point row is kept: with NULL area columns when no area contains it,
    once per area when several do.  ``keep`` lists the index columns to add
    (default: every column but the cell and geometry columns).  Geometry is not
    carried to the output.
    """
    idx, small = _written_index(index, keep, max_index_rows, max_index_bytes)
    if small:
        idx = F.broadcast(idx)
    pts = _with_cells(points, lon, lat, cell_size)
    cond = (pts["__cx"] == idx["__cx"]) & (pts["__cy"] == idx["__cy"]) & F.expr(_contains("__px", "__py", "__polys"))
    joined = pts.join(idx, cond, "left")
    return joined.drop("__px", "__py", "__cx", "__cy", "__polys")


def areas_of_points(
    points: DataFrame,
    index: DataFrame,
    lon: str,
    lat: str,
    cell_size: float = DEFAULT_CELL_SIZE,
    keep: list[str] | None = None,
    max_index_rows: int = DEFAULT_INDEX_ROWS,
    max_index_bytes: int = DEFAULT_INDEX_BYTES,
) -> DataFrame:
    """Add ``areas``: an array of the ``keep`` columns of all areas that contain the point, empty if none does.

    Rows stay one per point, so a caller that wants one area of each picks it
    in place, where rows of :func:`spatial_join` would have to be shuffled.
    """
    idx, small = _written_index(index, keep, max_index_rows, max_index_bytes)
    kept = [c for c in idx.columns if c not in ("__cx", "__cy")]
    idx = idx.groupBy("__cx", "__cy").agg(F.collect_list(F.struct(*kept)).alias("__areas"))
    if small:
        idx = F.broadcast(idx)
    joined = _with_cells(points, lon, lat, cell_size).join(idx, ["__cx", "__cy"], "left")
    found = F.expr(f"filter(__areas, a -> {_contains('__px', '__py', 'a.__polys')})")
    plain = F.transform(found, lambda a: F.struct(*[a[c].alias(c) for c in kept if c != "__polys"]))
    return joined.withColumn("areas", F.coalesce(plain, F.array())).drop("__px", "__py", "__cx", "__cy", "__areas")
