"""From the raw inspection export to the enriched fact table.

The raw export has one row per cited violation per visit, with scores and
dates as text, repeated rows, and locations as coordinates.  Enrichment types
the text, drops rows without a usable date or location, counts repeated rows
once, and adds the violation category, the neighbourhood area holding the
location, and that area's population and median worker earnings.

Plan shape: one scan of the export (only the columns used are read), filters
applied before anything else, one shuffle on ``row_id`` to drop repeated rows,
then joins against the small side tables (code mapping, area attributes),
which Spark broadcasts after checking their size, and the spatial join
against the broadcast polygon cell index, which needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutpoint.functions.parse import is_decimal_text, parse_int, parse_mdy_date, strip_space
from cutpoint.operators.collapse import collapse_code_mapping
from cutpoint.operators.joins import lookup_join
from cutpoint.operators.spatial import DEFAULT_CELL_SIZE, areas_of_points, polygon_cell_index, spatial_join
from cutpoint.sources.csv import read_csv, write_csv
from cutpoint.sources.shared import shared_dir
from cutpoint.sources.tables import read_table
from cutpoint.sources.wkt import polygon_edges

# Dates on or before this day are placeholders (never-inspected restaurants).
DATE_FLOOR = "1990-01-01"

# Partition column of an enriched table that is stored by year.
YEAR_FOLDER = "inspection_year"

ENRICHED_COLUMNS = (
    "row_id",
    "restaurant_id",
    "score",
    "borough",
    "cuisine",
    "inspection_date",
    "action",
    "violation_code",
    "violation_category",
    "inspection_type",
    "nta2020",
    "pop_1e",
    "mdewrke",
)

ENRICHED_SCHEMA = (
    "row_id bigint, restaurant_id bigint, score int, borough string, cuisine string, inspection_date date, "
    "action string, violation_code string, violation_category string, inspection_type string, nta2020 string, "
    "pop_1e double, mdewrke double"
)


# The enriched table in DuckDB SQL over views named as the tables: an independent
# statement of enrich_inspections (WKT parsed and points located by even-odd ray
# casting in SQL), used to test the Spark job.
ENRICHED_INSPECTIONS_SQL = r"""
WITH typed AS (
    SELECT DISTINCT
        row_id,
        camis AS restaurant_id,
        CASE WHEN regexp_full_match(trim(score, E' \t\n\r'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN TRY_CAST(trunc(CAST(trim(score, E' \t\n\r') AS DOUBLE)) AS INTEGER) END AS score,
        boro AS borough,
        cuisine_description AS cuisine,
        CASE WHEN regexp_full_match(trim(inspection_date, E' \t\n\r'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(trim(inspection_date, E' \t\n\r'), '%m/%d/%Y') AS DATE) END AS inspection_date,
        action, violation_code, inspection_type, latitude, longitude
    FROM inspection_rows
),
kept AS (
    SELECT * FROM typed
    WHERE inspection_date > DATE '1990-01-01'
      AND latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0
),
codes AS (
    SELECT violation_code, arg_min(category_description, line_no) FILTER (WHERE category_description IS NOT NULL) AS violation_category
    FROM violation_codes GROUP BY violation_code
),
polys AS (
    SELECT nta_code, string_split_regex(
        regexp_replace(regexp_replace(the_geom, '^\s*MULTIPOLYGON\s*\(\s*', ''), '\s*\)\s*$', ''),
        '\)\s*\)\s*,\s*\(\s*\(') AS parts
    FROM area_shapes
),
poly AS (
    SELECT nta_code, i AS polygon_no, parts[i] AS ptxt FROM polys, range(1, len(parts) + 1) t(i)
),
rings AS (
    SELECT nta_code, polygon_no, string_split_regex(regexp_replace(ptxt, '^[\s(]+|[\s)]+$', '', 'g'), '\)\s*,\s*\(') AS rs FROM poly
),
ring AS (
    SELECT nta_code, polygon_no, j AS ring_no, string_split_regex(trim(rs[j]), '\s*,\s*') AS vs FROM rings, range(1, len(rs) + 1) t(j)
),
edges AS (
    SELECT nta_code, polygon_no, ring_no, k AS edge_no,
        CAST(string_split_regex(trim(vs[k]), '\s+')[1] AS DOUBLE) AS x1,
        CAST(string_split_regex(trim(vs[k]), '\s+')[2] AS DOUBLE) AS y1,
        CAST(string_split_regex(trim(vs[k + 1]), '\s+')[1] AS DOUBLE) AS x2,
        CAST(string_split_regex(trim(vs[k + 1]), '\s+')[2] AS DOUBLE) AS y2
    FROM ring, range(1, len(vs)) t(k)
),
pts AS (SELECT DISTINCT longitude AS px, latitude AS py FROM kept),
crossing AS (
    SELECT p.px, p.py, e.nta_code, e.polygon_no,
        sum(CASE WHEN (e.y1 > p.py) <> (e.y2 > p.py) AND p.px < (e.x2 - e.x1) * (p.py - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) AS n_cross,
        bool_or((e.x2 - e.x1) * (p.py - e.y1) = (e.y2 - e.y1) * (p.px - e.x1)
            AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM pts p JOIN edges e ON p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
    GROUP BY ALL
),
located AS (
    SELECT px, py, nta_code FROM crossing GROUP BY px, py, nta_code
    HAVING bool_or(n_cross % 2 = 1) AND NOT bool_or(on_edge)
)
SELECT k.row_id, k.restaurant_id, k.score, k.borough, k.cuisine, k.inspection_date, k.action, k.violation_code,
       c.violation_category, k.inspection_type, l.nta_code AS nta2020,
       CAST(d.pop_1e AS DOUBLE) AS pop_1e, CAST(m.mdewrke AS DOUBLE) AS mdewrke
FROM kept k
LEFT JOIN codes c ON k.violation_code = c.violation_code
LEFT JOIN located l ON k.longitude = l.px AND k.latitude = l.py
LEFT JOIN area_demographics d ON d.geo_id = l.nta_code
LEFT JOIN area_economics m ON m.geo_id = l.nta_code
"""


@dataclass(frozen=True)
class InspectionTables:
    """The raw export and its side tables, as lazy scans."""

    rows: DataFrame
    codes: DataFrame
    shapes: DataFrame
    demographics: DataFrame
    economics: DataFrame
    cuisines: DataFrame


def load_tables(spark: SparkSession, data_dir: str) -> InspectionTables:
    """Scans of the six tables under ``data_dir`` (``<name>.parquet`` each)."""
    return InspectionTables(
        rows=read_table(spark, data_dir, "inspection_rows"),
        codes=read_table(spark, data_dir, "violation_codes"),
        shapes=read_table(spark, data_dir, "area_shapes"),
        demographics=read_table(spark, data_dir, "area_demographics"),
        economics=read_table(spark, data_dir, "area_economics"),
        cuisines=read_table(spark, data_dir, "cuisine_groups"),
    )


def typed_rows(raw: DataFrame) -> DataFrame:
    """Typed projection of the export: only the columns enrichment uses.

    score text becomes INT (white space ignored, junk and NaN NULL, decimals
    truncated); the month/day/year date text becomes DATE (NULL if it cannot
    be parsed).
    """
    return raw.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("camis").cast("bigint").alias("restaurant_id"),
        parse_int("score").alias("score"),
        F.col("boro").alias("borough"),
        F.col("cuisine_description").alias("cuisine"),
        parse_mdy_date("inspection_date").alias("inspection_date"),
        F.col("action"),
        F.col("violation_code"),
        F.col("inspection_type"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )


def valid_row(date: str = "inspection_date", lat: str = "latitude", lon: str = "longitude", floor: str = DATE_FLOOR) -> Column:
    """Kept rows: a date after ``floor`` and both coordinates present and nonzero."""
    return (
        (F.col(date) > F.lit(floor).cast("date"))
        & F.col(lat).isNotNull()
        & F.col(lon).isNotNull()
        & (F.col(lat) != 0)
        & (F.col(lon) != 0)
    )


def area_attributes(shapes: DataFrame, demographics: DataFrame, economics: DataFrame) -> DataFrame:
    """One row per area: its name, borough, population and median worker earnings.

    Attribute rows matching no area (borough totals) drop out; an area with
    no attribute row gets NULL.
    """
    demo = demographics.select(F.col("geo_id"), F.col("pop_1e").cast("double").alias("pop_1e"))
    econ = economics.select(F.col("geo_id"), F.col("mdewrke").cast("double").alias("mdewrke"))
    out = shapes.select("nta_code", "nta_name", "boro_name")
    out = lookup_join(out, demo, "nta_code", "geo_id", ["pop_1e"])
    out = lookup_join(out, econ, "nta_code", "geo_id", ["mdewrke"])
    return out


def area_index(shapes: DataFrame, cell_size: float = DEFAULT_CELL_SIZE, extra: DataFrame | None = None) -> DataFrame:
    """Grid-cell index of the area polygons for :func:`spatial_join`."""
    return polygon_cell_index(polygon_edges(shapes, "nta_code", "the_geom"), "nta_code", cell_size, extra=extra)


def with_category(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the violation category of each row's code."""
    mapping = collapse_code_mapping(codes).select("violation_code", F.col("category_description").alias("violation_category"))
    return lookup_join(rows, mapping, "violation_code", "violation_code", ["violation_category"])


def with_areas(rows: DataFrame, tables: InspectionTables, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Add ``areas``: code, population and earnings of every area that contains the row's location."""
    attrs = area_attributes(tables.shapes, tables.demographics, tables.economics).select("nta_code", "pop_1e", "mdewrke")
    index = area_index(tables.shapes, cell_size, extra=attrs)
    return areas_of_points(rows, index, "longitude", "latitude", cell_size=cell_size, keep=["nta_code", "pop_1e", "mdewrke"])


def enrich_rows(rows: DataFrame, tables: InspectionTables, cell_size: float = DEFAULT_CELL_SIZE, one_area: bool = False) -> DataFrame:
    """Add category, area and area attributes to typed, filtered, de-duplicated rows.

    ``rows`` must be the output of :func:`typed_rows` restricted to valid
    rows.  Returns the enriched columns in their published order; a row
    whose point lies in two areas appears twice, or with ``one_area`` once, in
    the area with the smallest code.
    """
    out = with_category(rows, tables.codes)
    if one_area:
        # Areas compare by their first field, the code.
        out = with_areas(out, tables, cell_size).withColumn("area", F.array_min("areas")).select("*", "area.*")
    else:
        attrs = area_attributes(tables.shapes, tables.demographics, tables.economics).select("nta_code", "pop_1e", "mdewrke")
        index = area_index(tables.shapes, cell_size, extra=attrs)
        out = spatial_join(out, index, "longitude", "latitude", cell_size=cell_size, keep=["nta_code", "pop_1e", "mdewrke"])
    return out.select(*[F.col("nta_code").alias("nta2020") if c == "nta2020" else F.col(c) for c in ENRICHED_COLUMNS if c in out.columns or c == "nta2020"])


def enriched_plan(
    tables: InspectionTables,
    row_filter: Column | None = None,
    cell_size: float = DEFAULT_CELL_SIZE,
    drop: tuple[str, ...] = (),
    one_area: bool = False,
    keep_copies: bool = False,
) -> DataFrame:
    """The enriched fact table as a lazy plan.

    ``row_filter`` (over typed columns) is applied together with the validity
    filter, before the de-duplicating shuffle: repeated rows are equal in
    every column, so filtering first never changes which rows survive, and the
    shuffle carries only rows that are kept.  Because copies are equal in
    every column, de-duplication is a ``distinct`` over the projected columns,
    which Spark runs as a hash aggregate with a map-side pre-aggregation (a
    ``row_id``-keyed de-duplication would run as a slower sort aggregate).
    Columns in ``drop`` are removed before that shuffle and are absent from
    the result.  ``one_area`` is as in :func:`enrich_rows`.  ``keep_copies``
    leaves repeated rows in and saves that shuffle, for results that a copy
    doesn't change.
    """
    typed = typed_rows(tables.rows).drop(*drop)
    cond = valid_row() if row_filter is None else valid_row() & row_filter
    kept = typed.where(cond)
    return enrich_rows(kept if keep_copies else kept.distinct(), tables, cell_size, one_area)


def write_enriched(enriched: DataFrame, path: str) -> DataFrame:
    """Write the enriched table as Parquet at ``path`` and return a scan of it."""
    enriched.write.mode("errorifexists").parquet(path)
    return enriched.sparkSession.read.parquet(path)


def enrich_inspections(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw export to the enriched fact table, written as Parquet and read back.

    The table is written to ``output_dir`` (default: a new folder under the
    shared checkpoint folder), which also cuts the lineage for later jobs.
    """
    path = output_dir or shared_dir(spark, "enriched")
    return write_enriched(enriched_plan(load_tables(spark, data_dir)), path)


def _by_year(enriched: DataFrame) -> DataFrame:
    """Rows gathered by year for few files, where Spark splits a year that is too large for one task."""
    return enriched.withColumn(YEAR_FOLDER, F.year("inspection_date")).hint("rebalance", YEAR_FOLDER)


def store_by_year(enriched: DataFrame, path: str) -> None:
    """Write the enriched table at ``path``, one folder per inspection year."""
    _by_year(enriched).write.partitionBy(YEAR_FOLDER).parquet(path)


def add_new_rows(tables: InspectionTables, path: str, since: str | None = None) -> None:
    """Bring a table of :func:`store_by_year` up to date with a newer export.

    Rows whose ``row_id`` the table lacks are enriched and added to their years.
    Years without such rows stay as they are, and no file is replaced, so running
    it again after a failure adds nothing twice.  A row never changes once it is
    exported.  ``since`` is a time before which all extracted rows are stored; it
    saves comparing them, and reading the years that only they have.
    """
    rows = tables.rows if since is None else tables.rows.where(F.col("extracted_at") >= F.lit(since).cast("timestamp"))
    new = typed_rows(rows).where(valid_row()).distinct()
    # One value per calendar year.
    years = [r[0] for r in new.select(F.year("inspection_date")).distinct().collect()]
    if not years:
        return
    stored = new.sparkSession.read.schema(f"row_id bigint, {YEAR_FOLDER} int").parquet(path).where(F.col(YEAR_FOLDER).isin(years)).select("row_id")
    _by_year(enrich_rows(new.join(stored, "row_id", "left_anti"), tables)).write.mode("append").partitionBy(YEAR_FOLDER).parquet(path)


def collapse_code_mapping_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The violation-code mapping with one row per code."""
    out = collapse_code_mapping(read_table(spark, data_dir, "violation_codes"))
    return out.select("violation_code", "line_no", "condition_level", "violation_summary", "category_description")


def area_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every straight edge of every ring of every area polygon."""
    return polygon_edges(read_table(spark, data_dir, "area_shapes"), "nta_code", "the_geom")


def attach_area_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and median worker earnings for every area."""
    t = load_tables(spark, data_dir)
    return area_attributes(t.shapes, t.demographics, t.economics).select("nta_code", "nta_name", "boro_name", "pop_1e", "mdewrke")


def locate_restaurants(spark: SparkSession, data_dir: str, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Each distinct restaurant location with the areas containing it (NULL if none)."""
    t = load_tables(spark, data_dir)
    pts = (
        t.rows.select(
            F.col("camis").cast("bigint").alias("restaurant_id"),
            F.col("latitude").cast("double").alias("latitude"),
            F.col("longitude").cast("double").alias("longitude"),
        )
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.col("latitude") != 0) & (F.col("longitude") != 0))
        .distinct()
    )
    index = area_index(t.shapes, cell_size, extra=t.shapes.select("nta_code", "boro_name"))
    return spatial_join(pts, index, "longitude", "latitude", cell_size=cell_size, keep=["nta_code", "boro_name"]).select(
        "restaurant_id", "latitude", "longitude", "nta_code", "boro_name"
    )


def quarantine_reasons(raw: DataFrame, floor: str = DATE_FLOOR) -> DataFrame:
    """One row per distinct row_id and validation rule the row fails.

    Reasons: ``bad_date`` (not month/day/year text or an impossible date),
    ``old_date`` (on or before ``floor``), ``no_coordinates`` (a coordinate
    NULL or 0), ``bad_score`` (non-empty score text that is not a finite
    decimal number).
    """
    date = parse_mdy_date("inspection_date")
    score_text = strip_space(F.col("score"))
    lat, lon = F.col("latitude"), F.col("longitude")
    reasons = F.array(
        F.when(date.isNull(), F.lit("bad_date")),
        F.when(date <= F.lit(floor).cast("date"), F.lit("old_date")),
        F.when(lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0), F.lit("no_coordinates")),
        F.when(F.col("score").isNotNull() & (score_text != "") & ~is_decimal_text("score"), F.lit("bad_score")),
    )
    flagged = raw.select(F.col("row_id").cast("bigint").alias("row_id"), F.explode(F.array_compact(reasons)).alias("reason"))
    return flagged.distinct()


def quarantine_raw_rows(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw rows failing validation with the failed rule, written aside and read back."""
    out = quarantine_reasons(read_table(spark, data_dir, "inspection_rows"))
    path = output_dir or shared_dir(spark, "quarantine")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def raw_export_roundtrip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the enriched table as headered CSV with NA for NULL and read it back typed."""
    path = output_dir or shared_dir(spark, "enriched-csv")
    write_csv(enriched_plan(load_tables(spark, data_dir)), path)
    return read_csv(spark, path, ENRICHED_SCHEMA)


__all__ = [
    "DATE_FLOOR",
    "ENRICHED_COLUMNS",
    "ENRICHED_SCHEMA",
    "InspectionTables",
    "load_tables",
    "typed_rows",
    "valid_row",
    "area_attributes",
    "area_index",
    "enrich_rows",
    "enriched_plan",
    "write_enriched",
    "store_by_year",
    "add_new_rows",
    "ENRICHED_INSPECTIONS_SQL",
    "enrich_inspections",
    "collapse_code_mapping_table",
    "area_edges",
    "attach_area_attributes",
    "locate_restaurants",
    "quarantine_reasons",
    "quarantine_raw_rows",
    "raw_export_roundtrip",
]
