import math

import pytest
from cutpoint.operators import inference
from cutpoint.operators.inference import ttest_two_sample
from cutpoint.plans import study
from cutpoint.plans.cohort import StoredStudy, clean_cohort, cohort_initial_visits, with_stored_visits
from cutpoint.plans.enrich import enrich_inspections, raw_export_roundtrip
from cutpoint.plans.report import figures
from cutpoint.sources import shared
from cutpoint.sources.csv import read_csv, write_csv


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_jobs_give_the_same_from_the_stored_table(spark, sf01):
    stored = StoredStudy(shared.shared_dir(spark, "enriched"), sf01)
    enrich_inspections(spark, sf01, stored.enriched)
    assert same(clean_cohort(spark, stored), clean_cohort(spark, sf01))
    assert study.polynomial_excess(spark, stored).collect() == study.polynomial_excess(spark, sf01).collect()
    by_borough = study.flat_bump_by_borough(spark, stored)
    rows = {(r.item, r.measure): r.value for r in figures(by_borough, "bump", ("borough",), False).collect()}
    assert rows == {(r.borough, c): r[c] for r in by_borough.collect() for c in by_borough.columns if c != "borough"}


def test_stored_visits_are_read_not_collapsed_again(spark, sf001):
    stored = StoredStudy(shared.shared_dir(spark, "enriched"), sf001)
    enrich_inspections(spark, sf001, stored.enriched)
    kept = with_stored_visits(spark, stored)
    assert same(cohort_initial_visits(spark, kept), cohort_initial_visits(spark, stored))
    for job in (study.rate_by_year_borough, study.grade_trajectory_summary):
        found = job(spark, kept)
        assert all(kept.visits in f for f in found.inputFiles())
        assert same(found, job(spark, sf001))


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_export_reads_back_row_for_row(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert same(raw_export_roundtrip(spark, data_dir), enrich_inspections(spark, data_dir))


def test_csv_keeps_white_space(spark):
    rows = spark.createDataFrame([(1, " "), (2, "Pizza "), (3, '\t"a", b\n'), (4, None), (5, "")], "id int, text string")
    path = shared.shared_dir(spark, "csv")
    write_csv(rows, path)
    assert same(read_csv(spark, path, rows.schema), rows)


def test_independence_of_very_large_counts(spark, monkeypatch):
    # Four cells of two billion rows each, as counts: their margins' product passes 64 bits.
    n = 2_500_000_000
    cells = spark.createDataFrame([("a", "x", n + 100_000), ("a", "y", n), ("b", "x", n), ("b", "y", n)], "r string, c string, n long")
    monkeypatch.setattr(inference, "crosstab_long", lambda df, row, col, count: df.withColumnRenamed("n", count))
    found = inference.chi2_independence(cells, "r", "c").first()
    assert found.n == 4 * n + 100_000 and found.df == 1 and 0 < found.statistic < 2


def test_welch_degrees_with_one_constant_group(spark):
    rows = [("A", 1.0), ("A", 1.0), ("A", 1.0), ("B", 1.0), ("B", 3.0), ("C", 2.0)]
    found = {(r.prior_grade, r.method): r for r in ttest_two_sample(spark.createDataFrame(rows, "g string, v double"), "v", "g", "A", ["B", "C"]).collect()}
    assert found["B", "welch"].df == pytest.approx(1.0) and found["B", "welch"].t is None
    assert found["C", "welch"].df is None


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared._require_shared("file:/home/me/spark-warehouse", "spark://host:7077")
    shared._require_shared("file:/home/me/spark-warehouse", "local[8]")
    shared._require_shared("hdfs:///warehouse", "yarn")
