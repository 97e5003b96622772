"""WKT polygons to a table of straight edges.

Point-in-polygon tests need the polygon as edges.  Parsing is done with Spark
string and array functions, so a polygon table of any size is parsed in
parallel and nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def polygon_edges(shapes: DataFrame, id_col: str = "nta_code", wkt_col: str = "the_geom") -> DataFrame:
    """One row per edge of every ring of every polygon of ``POLYGON``/``MULTIPOLYGON`` text.

    Columns: id_col, polygon_no, ring_no, edge_no (all counted from 1 in text
    order; ring 1 is the exterior) and x1, y1, x2, y2 with x the first
    coordinate as written.  A ring of m vertices, first repeated last, gives
    m - 1 edges.
    """
    text = F.upper(F.trim(F.col(wkt_col)))
    is_multi = text.startswith("MULTIPOLYGON")
    inner = F.trim(F.regexp_replace(text, r"^(MULTIPOLYGON|POLYGON)\s*", ""))
    # For a multipolygon drop its outer parentheses, leaving '((ring), (ring)), ((ring))'.
    polys_text = F.when(is_multi, F.regexp_replace(inner, r"^\(|\)$", "")).otherwise(inner)
    polys = F.split(polys_text, r"\)\s*\)\s*,\s*\(\s*\(")
    step1 = shapes.select(F.col(id_col), F.posexplode(polys).alias("p_idx", "poly"))
    step2 = step1.select(
        id_col,
        (F.col("p_idx") + 1).cast("int").alias("polygon_no"),
        F.posexplode(F.split(F.regexp_replace("poly", r"^[\s(]+|[\s)]+$", ""), r"\)\s*,\s*\(")).alias("r_idx", "ring"),
    )
    vertices = F.transform(
        F.split(F.trim(F.col("ring")), r"\s*,\s*"),
        lambda v: F.split(F.trim(v), r"\s+"),
    )
    step3 = step2.select(
        id_col,
        "polygon_no",
        (F.col("r_idx") + 1).cast("int").alias("ring_no"),
        vertices.alias("v"),
    )
    edges = F.transform(
        F.sequence(F.lit(1), F.size("v") - 1),
        lambda i: F.struct(
            F.get(F.get("v", i - 1), 0).cast("double").alias("x1"),
            F.get(F.get("v", i - 1), 1).cast("double").alias("y1"),
            F.get(F.get("v", i), 0).cast("double").alias("x2"),
            F.get(F.get("v", i), 1).cast("double").alias("y2"),
        ),
    )
    step4 = step3.where(F.size("v") >= 2).select(id_col, "polygon_no", "ring_no", F.posexplode(edges).alias("e_idx", "e"))
    return step4.select(
        id_col,
        "polygon_no",
        "ring_no",
        (F.col("e_idx") + 1).cast("int").alias("edge_no"),
        F.col("e.x1").alias("x1"),
        F.col("e.y1").alias("y1"),
        F.col("e.x2").alias("x2"),
        F.col("e.y2").alias("y2"),
    )
