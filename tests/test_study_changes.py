"""An updated table and its figures against the same made from the newer export at once."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cutpoint.plans import report, study
from cutpoint.plans.enrich import YEAR_FOLDER, add_new_rows, enriched_plan, load_tables, store_by_year
from cutpoint.sources.shared import shared_dir

CUT = "2025-06-01 00:00:00+00:00"


def before(rows, cut=CUT):
    return rows.where(F.col("extracted_at") < F.lit(cut).cast("timestamp"))


def files(spark, path):
    return {(r[0], r[1]) for r in spark.read.parquet(path).select(F.col(YEAR_FOLDER), F.input_file_name()).distinct().collect()}


@pytest.mark.parametrize("since", [None, CUT])
def test_updated_table_equals_the_newer_export(spark, odd_dir, since):
    tables = load_tables(spark, odd_dir)
    path = shared_dir(spark, "by-year")
    store_by_year(enriched_plan(replace(tables, rows=before(tables.rows))), path)
    first = files(spark, path)
    for _ in range(2):  # the second update has nothing to add
        add_new_rows(tables, path, since)
        got, want = spark.read.parquet(path).drop(YEAR_FOLDER), enriched_plan(tables)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    new = tables.rows.where(F.col("extracted_at") >= F.lit(CUT).cast("timestamp"))
    touched = {r[0] for r in enriched_plan(replace(tables, rows=new)).select(F.year("inspection_date")).distinct().collect()}
    added = files(spark, path) - first
    assert first <= files(spark, path) and {year for year, _ in added} == touched
    assert {year for year, _ in first} - touched


@pytest.mark.parametrize("early", ["2018-01-01 00:00:00+00:00", "2023-01-01 00:00:00+00:00"], ids=["nothing exported yet", "half"])
def test_changes_hold_the_figures_of_both_exports(spark, sf001, monkeypatch, early):
    jobs = ((study.dataset_summary, ()), (study.flat_bump_by_borough, ("borough",)), (study.rate_by_year_borough, ("year", "borough")))
    monkeypatch.setattr(report, "EXACT", jobs)
    rows = load_tables(spark, sf001).rows
    got = {tuple(r)[:3]: tuple(r)[3:] for r in report.study_changes(spark, before(rows, early), sf001, early).collect()}
    later = {(r.section, r.item, r.measure): r.value for job, keys in jobs for r in report.figures(job(spark, sf001), job.__name__, keys, False).collect()}
    assert {k: v[1] for k, v in got.items()} == pytest.approx(later, rel=1e-9)
    moved = {k[1]: v for k, v in got.items() if k[0] == "rate_by_year_borough" and k[2] == "n"}
    assert moved["2024|Queens"][0] is None
    assert early < "2019" or moved["2020|Queens"][0] == moved["2020|Queens"][1] > 0
