"""All figures of the study in one table, computed from one stored enriched table."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cutpoint.plans import models, study
from cutpoint.plans.cohort import StoredStudy, with_stored_visits
from cutpoint.plans.enrich import add_new_rows, enrich_inspections, enriched_plan, load_tables, store_by_year
from cutpoint.sources.shared import materialize, shared_dir

#: Jobs of the report and the columns that name their rows.
EXACT = (
    (study.dataset_summary, ()),
    (study.polynomial_excess, ()),
    (study.flat_bump_by_borough, ("borough",)),
    (study.boundary_clustering, ()),
    (study.rate_by_year_borough, ("year", "borough")),
    (study.trend_slope, ()),
    (study.grade_trajectory_summary, ("prior_grade",)),
    (study.ols_score_model, ("term",)),
    (study.ols_fit_stats, ()),
    (study.kruskal_wallis_by_borough, ()),
    (study.chi2_category_borough, ()),
)
#: Jobs whose figures depend on random draws or on where an optimiser stops.
ESTIMATED = (
    (study.bootstrap_excess_interval, ()),
    (models.violation_model, ()),
    (models.model_comparison, ("model",)),
)


def figures(result: DataFrame, section: str, keys: tuple[str, ...], estimated: bool) -> DataFrame:
    """One row per result row and numeric column that isn't a key; a NULL figure keeps its row."""
    numbers = [f.name for f in result.schema.fields if isinstance(f.dataType, NumericType) and f.name not in keys]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("figure")) for c in numbers]))
    item = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
    none = F.lit(None).cast("double")
    value, estimate = (none, F.col("cell.figure")) if estimated else (F.col("cell.figure"), none)
    return result.select(F.lit(section).alias("section"), item.alias("item"), cells.alias("cell")).select("section", "item", "cell.measure", value.alias("value"), estimate.alias("estimate"))


def _sections(spark: SparkSession, stored: StoredStudy, jobs: tuple, estimated: bool) -> DataFrame:
    return reduce(DataFrame.unionByName, [figures(job(spark, stored), job.__name__, keys, estimated) for job, keys in jobs])


def study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw export once, run the study on the stored rows, and gather its figures."""
    stored = StoredStudy(shared_dir(spark, "enriched"), data_dir)
    enrich_inspections(spark, data_dir, stored.enriched)
    stored = with_stored_visits(spark, stored)
    return _sections(spark, stored, EXACT, False).unionByName(_sections(spark, stored, ESTIMATED, True))


def study_changes(spark: SparkSession, earlier: DataFrame, data_dir: str, since: str | None = None) -> DataFrame:
    """How every exact figure of the study moves from an earlier export to the one under ``data_dir``.

    The earlier rows are enriched and stored by year.  Then only what the newer
    export adds is enriched, and the later figures come from the updated table.
    A figure that one of the two exports doesn't give is NULL there.  ``since``
    is as in :func:`~cutpoint.plans.enrich.add_new_rows`.
    """
    tables = load_tables(spark, data_dir)
    stored = StoredStudy(shared_dir(spark, "enriched-by-year"), data_dir)
    store_by_year(enriched_plan(replace(tables, rows=earlier)), stored.enriched)
    key = ["section", "item", "measure"]
    before = materialize(_sections(spark, with_stored_visits(spark, stored), EXACT, False).select(*key, F.col("value").alias("value_before")))
    add_new_rows(tables, stored.enriched, since)
    after = _sections(spark, with_stored_visits(spark, stored), EXACT, False).select(*key, F.col("value").alias("value_after"))
    return before.join(after, key, "full")
