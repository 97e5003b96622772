"""The Spark jobs against their DuckDB statements, row for row, on the sf0.01 tables."""

import datetime
import math
import os

import duckdb
import pytest

from cutpoint.plans import cohort, enrich, freshness, study

TABLES = ("inspection_rows", "violation_codes", "area_shapes", "area_demographics", "area_economics", "cuisine_groups")

def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.date()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def con(sf01):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf01, t + '.parquet')}'")
    return c


def _compare(con, df, sql):
    want = _rows(con.execute(sql).fetchall())
    got = _rows(df.collect())
    assert len(got) == len(want)
    assert got == want


def test_enrichment(spark, sf01, con):
    _compare(con, enrich.enriched_plan(enrich.load_tables(spark, sf01)), enrich.ENRICHED_INSPECTIONS_SQL)


def test_cohort(spark, sf01, con):
    _compare(con, cohort.clean_cohort(spark, sf01), cohort.CLEAN_COHORT_SQL)


@pytest.mark.parametrize(
    "job, sql",
    [
        (study.flat_bump_by_borough, study.FLAT_BUMP_BY_BOROUGH_SQL),
        (study.flat_bump_overall, study.FLAT_BUMP_OVERALL_SQL),
        (study.missing_mass, study.MISSING_MASS_SQL),
        (study.score_histogram, study.SCORE_HISTOGRAM_SQL),
        (study.densified_histogram, study.DENSIFIED_HISTOGRAM_SQL),
        (study.grade_band_counts, study.GRADE_BAND_COUNTS_SQL),
        (study.cuisine_group_counts, study.CUISINE_GROUP_COUNTS_SQL),
        (study.rate_by_year_borough, study.RATE_BY_YEAR_BOROUGH_SQL),
        (study.trend_summary, study.TREND_SUMMARY_SQL),
        (study.crosstab_cuisine_borough, study.CROSSTAB_CUISINE_BOROUGH_SQL),
        (study.category_share_by_borough, study.CATEGORY_SHARE_BY_BOROUGH_SQL),
        (study.top_violation_codes, study.TOP_VIOLATION_CODES_SQL),
        (study.sample_rows, study.SAMPLE_ROWS_SQL),
        (study.consecutive_visit_pairs, study.CONSECUTIVE_VISIT_PAIRS_SQL),
        (study.roc_auc, study.ROC_AUC_SQL),
        (study.reinspection_lag, study.REINSPECTION_LAG_SQL),
        (freshness.arrival_delay_by_month, freshness.ARRIVAL_DELAY_BY_MONTH_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_study_jobs(spark, sf01, con, job, sql):
    _compare(con, job(spark, sf01), sql)
