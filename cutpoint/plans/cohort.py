"""The analysis cohort and its visit grain.

The cohort is the enriched table restricted to scored rows in the four large
boroughs, with cuisines recoded to cuisine groups (exact match against the
taxonomy table; unmatched cuisines and the catch-all groups leave the
cohort), plus the calendar year and the pass label.  Visits collapse the
violation rows of one restaurant on one date.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutpoint.functions.grades import threshold_flag
from cutpoint.operators.collapse import collapse_first, order_key
from cutpoint.operators.joins import lookup_join
from cutpoint.plans.enrich import ENRICHED_INSPECTIONS_SQL, ENRICHED_SCHEMA, InspectionTables, enriched_plan, load_tables
from cutpoint.sources.shared import shared_dir
from cutpoint.sources.tables import read_table

# Boroughs kept in the cohort (case-sensitive allow-list).
COHORT_BOROUGHS = ("Bronx", "Brooklyn", "Manhattan", "Queens")
# Cuisine groups that are not cuisines and leave the cohort.
EXCLUDED_GROUPS = ("Mixed/Uncategorized", "Dietary Style")
# Scores at or below the cutoff earn an A.
A_CUTOFF = 13

COHORT_COLUMNS = (
    "row_id",
    "restaurant_id",
    "score",
    "borough",
    "cuisine",
    "hypercategory",
    "inspection_date",
    "year",
    "grade_binary",
    "violation_code",
    "violation_category",
    "inspection_type",
    "nta2020",
    "pop_1e",
    "mdewrke",
)

VISIT_COLUMNS = (
    "score",
    "borough",
    "hypercategory",
    "inspection_type",
    "nta2020",
    "mdewrke",
    "pop_1e",
    "year",
    "grade_binary",
)


# The cohort in DuckDB SQL over views named as the tables, used to test the Spark job.
CLEAN_COHORT_SQL = f"""
WITH enriched AS ({ENRICHED_INSPECTIONS_SQL})
SELECT e.row_id, e.restaurant_id, e.score, e.borough, e.cuisine, g.cuisine_group AS hypercategory, e.inspection_date,
       CAST(year(e.inspection_date) AS INTEGER) AS year, CAST(e.score <= 13 AS INTEGER) AS grade_binary,
       e.violation_code, e.violation_category, e.inspection_type, e.nta2020, e.pop_1e, e.mdewrke
FROM enriched e JOIN cuisine_groups g ON e.cuisine = g.cuisine
WHERE e.score IS NOT NULL AND e.borough IN ('Bronx', 'Brooklyn', 'Manhattan', 'Queens')
  AND g.cuisine_group NOT IN ('Mixed/Uncategorized', 'Dietary Style')
"""

# Initial visits of the cohort in DuckDB SQL: first non-NULL value per column in (row_id, area) order.
INITIAL_VISITS_SQL = f"""
WITH c AS ({CLEAN_COHORT_SQL})
SELECT restaurant_id, inspection_date,
       arg_min(score, (row_id, nta2020 IS NULL, nta2020)) FILTER (WHERE score IS NOT NULL) AS score,
       arg_min(borough, (row_id, nta2020 IS NULL, nta2020)) FILTER (WHERE borough IS NOT NULL) AS borough,
       arg_min(hypercategory, (row_id, nta2020 IS NULL, nta2020)) FILTER (WHERE hypercategory IS NOT NULL) AS hypercategory,
       arg_min(year, (row_id, nta2020 IS NULL, nta2020)) FILTER (WHERE year IS NOT NULL) AS year,
       arg_min(grade_binary, (row_id, nta2020 IS NULL, nta2020)) FILTER (WHERE grade_binary IS NOT NULL) AS grade_binary
FROM c WHERE inspection_type LIKE '%Initial%'
GROUP BY restaurant_id, inspection_date
"""


def recode_cuisine(df: DataFrame, cuisines: DataFrame, col: str = "cuisine", out: str = "hypercategory") -> DataFrame:
    """Add the cuisine group of an exact (untrimmed, case-kept) cuisine match; NULL if none."""
    mapping = cuisines.select(F.col("cuisine").alias("__cuisine"), F.col("cuisine_group").alias(out))
    return lookup_join(df, mapping, col, "__cuisine", [out])


@dataclass(frozen=True)
class StoredStudy:
    """An enriched table that :func:`~cutpoint.plans.enrich.enrich_inspections` has written.

    Study and model jobs take it in place of the folder of raw tables, and then
    read the stored rows instead of enriching the export again.  ``data_dir``
    holds the cuisine taxonomy.  ``visits`` is where :func:`with_stored_visits`
    has put the initial visits of those rows, if it has.
    """

    enriched: str
    data_dir: str
    visits: str | None = None


def _cohort_rows(boroughs: Sequence[str]) -> Column:
    return F.col("score").isNotNull() & F.col("borough").isin(*boroughs)


def cohort_plan(
    tables: InspectionTables,
    boroughs: Sequence[str] = COHORT_BOROUGHS,
    excluded_groups: Sequence[str] = EXCLUDED_GROUPS,
    cutoff: float = A_CUTOFF,
    one_area: bool = False,
    keep_copies: bool = False,
) -> DataFrame:
    """Cohort rows as a lazy plan (violation grain, one row per row_id and area, or per row_id with ``one_area``)."""
    # The cohort never reads the outcome text, so it stays out of the de-duplicating shuffle.
    enriched = enriched_plan(tables, row_filter=_cohort_rows(boroughs), drop=("action",), one_area=one_area, keep_copies=keep_copies)
    return label_cohort(enriched, tables.cuisines, excluded_groups, cutoff)


def label_cohort(enriched: DataFrame, cuisines: DataFrame, excluded_groups: Sequence[str] = EXCLUDED_GROUPS, cutoff: float = A_CUTOFF) -> DataFrame:
    """Cuisine group, year and pass label of enriched rows; rows without a kept group leave."""
    out = recode_cuisine(enriched, cuisines)
    out = out.where(F.col("hypercategory").isNotNull() & ~F.col("hypercategory").isin(*excluded_groups))
    out = out.withColumns(
        {
            "year": F.year("inspection_date"),
            "grade_binary": threshold_flag("score", cutoff),
        }
    )
    return out.select(*COHORT_COLUMNS)


def cohort(spark: SparkSession, data_dir: str | StoredStudy, boroughs: Sequence[str] = COHORT_BOROUGHS, one_area: bool = False, keep_copies: bool = False) -> DataFrame:
    """Cohort rows from the raw tables under ``data_dir``, or from a stored enriched table.

    With ``one_area``, a row whose point lies in two areas counts once, in the
    area with the smallest code.  With ``keep_copies``, rows that the raw export
    repeats may be repeated here.
    """
    if isinstance(data_dir, StoredStudy):
        enriched = spark.read.schema(ENRICHED_SCHEMA).parquet(data_dir.enriched).where(_cohort_rows(boroughs))
        if one_area:
            enriched = enriched.groupBy("row_id").agg(F.min_by(F.struct(*enriched.columns), order_key("nta2020")).alias("r")).select("r.*")
        return label_cohort(enriched, read_table(spark, data_dir.data_dir, "cuisine_groups"))
    return cohort_plan(load_tables(spark, data_dir), boroughs, one_area=one_area, keep_copies=keep_copies)


def clean_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, recoded and labelled rows with a score, four boroughs, ten cuisine groups."""
    return cohort(spark, data_dir)


def visit_order() -> Column:
    """Order of rows within a visit: row_id, then area code with NULL last."""
    return order_key("row_id", "nta2020", nulls_last=("nta2020",))


def collapse_visits(rows: DataFrame, cols: Sequence[str] = VISIT_COLUMNS, count_rows: bool = False) -> DataFrame:
    """One row per (restaurant_id, inspection_date), each column its first non-NULL value.

    Rows with a NULL key are dropped.  ``count_rows`` adds ``n_rows``.
    """
    extra = [F.count(F.lit(1)).alias("n_rows")] if count_rows else []
    return collapse_first(rows, ["restaurant_id", "inspection_date"], list(cols), visit_order(), drop_null_keys=True, extra=extra)


def is_initial(col: str = "inspection_type", word: str = "Initial") -> Column:
    """Case-sensitive containment test; a NULL type is not initial."""
    return F.coalesce(F.col(col).contains(word), F.lit(False))


def initial_visits(rows: DataFrame) -> DataFrame:
    """Visits collapsed from the cohort rows of initial inspections."""
    return collapse_visits(rows.where(is_initial()))


def cohort_initial_visits(spark: SparkSession, data_dir: str | StoredStudy, keep_copies: bool = False) -> DataFrame:
    """Initial visits of the cohort, read back where they are stored already.

    A visit takes the first value of each column, which copies of a row don't
    change, so ``keep_copies`` only decides how the rows are read.
    """
    if isinstance(data_dir, StoredStudy) and data_dir.visits:
        return spark.read.parquet(data_dir.visits)
    return initial_visits(cohort(spark, data_dir, keep_copies=keep_copies))


def with_stored_visits(spark: SparkSession, stored: StoredStudy) -> StoredStudy:
    """``stored`` with its initial visits written aside, for several jobs that would each collapse the rows again."""
    path = shared_dir(spark, "visits")
    cohort_initial_visits(spark, replace(stored, visits=None)).write.parquet(path)
    return replace(stored, visits=path)


def visit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort violation rows collapsed to one row per restaurant visit."""
    out = collapse_visits(cohort(spark, data_dir), count_rows=True)
    return out.select("restaurant_id", "inspection_date", *VISIT_COLUMNS, "n_rows")
