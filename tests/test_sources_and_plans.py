import os
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql import functions as F

from cutpoint.operators.spatial import EDGE_BYTES, index_size, polygon_cell_index, spatial_join
from cutpoint.plans import cohort, enrich, models, study
from cutpoint.sources.csv import read_csv, write_csv
from cutpoint.sources.shared import shared_dir, store
from cutpoint.sources.wkt import polygon_edges

SQUARE_WITH_HOLE = "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1)), ((10 10, 11 10, 11 11, 10 11, 10 10)))"


def test_polygon_edges_counts_rings_and_polygons(spark):
    shapes = spark.createDataFrame([("A", SQUARE_WITH_HOLE)], "nta_code string, the_geom string")
    edges = polygon_edges(shapes).collect()
    assert len(edges) == 12
    assert {(e.polygon_no, e.ring_no) for e in edges} == {(1, 1), (1, 2), (2, 1)}
    first = [e for e in edges if (e.polygon_no, e.ring_no, e.edge_no) == (1, 1, 1)][0]
    assert (first.x1, first.y1, first.x2, first.y2) == (0.0, 0.0, 4.0, 0.0)


@pytest.mark.parametrize("cell_size", [0.5, 3.0])
def test_spatial_join_holes_edges_and_misses(spark, cell_size):
    shapes = spark.createDataFrame([("A", SQUARE_WITH_HOLE)], "nta_code string, the_geom string")
    index = polygon_cell_index(polygon_edges(shapes), "nta_code", cell_size)
    pts = spark.createDataFrame([(1, 3.0, 3.0), (2, 1.5, 1.5), (3, 5.0, 1.0), (4, 0.0, 3.0), (5, 10.5, 10.5)], "id int, x double, y double")
    got = {r.id: r.nta_code for r in spatial_join(pts, index, "x", "y", cell_size=cell_size).collect()}
    assert got == {1: "A", 2: None, 3: None, 4: None, 5: "A"}


def test_spatial_join_overlap_gives_two_rows(spark):
    shapes = spark.createDataFrame(
        [("A", "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"), ("B", "POLYGON ((1 0, 3 0, 3 2, 1 2, 1 0))")], "nta_code string, the_geom string"
    )
    index = polygon_cell_index(polygon_edges(shapes), "nta_code", 0.7)
    pts = spark.createDataFrame([(1, 1.5, 1.0), (2, 0.5, 1.0)], "id int, x double, y double")
    got = sorted((r.id, r.nta_code) for r in spatial_join(pts, index, "x", "y", cell_size=0.7).collect())
    assert got == [(1, "A"), (1, "B"), (2, "A")]


def test_cells_hold_only_edges_that_decide(spark):
    # An octagon around (5, 5), cut into cells of side 1.
    shapes = spark.createDataFrame([("A", "POLYGON ((3 0, 7 0, 10 3, 10 7, 7 10, 3 10, 0 7, 0 3, 3 0))")], "nta_code string, the_geom string")
    index = polygon_cell_index(polygon_edges(shapes), "nta_code", 1.0)
    edges = {(r.cx, r.cy): sum(len(p) for p in r.polys) for r in index.collect()}
    assert edges[(5, 5)] == 1 and max(edges.values()) < 8
    pts = spark.range(121 * 4).selectExpr("id % 22 / 2.0D - 0.25D AS x", "floor(id / 22) / 2.0D - 0.25D AS y")
    for r in spatial_join(pts, index, "x", "y", cell_size=1.0).collect():
        inside = 0 < r.x < 10 and 0 < r.y < 10 and 3 < r.x + r.y < 17 and abs(r.x - r.y) < 7
        assert (r.nta_code == "A") == inside, r


def test_index_size_grows_with_edges(spark):
    small = spark.createDataFrame([("A", "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))")], "nta_code string, the_geom string")
    ring = ", ".join(f"{x} 0" for x in range(0, 100)) + ", 99 1, 0 1, 0 0"
    large = spark.createDataFrame([("A", f"POLYGON (({ring}))")], "nta_code string, the_geom string")

    def size(shapes):
        idx = polygon_cell_index(polygon_edges(shapes), "nta_code", 1000.0)
        return index_size(idx.withColumnRenamed("polys", "__polys"))

    (n_small, b_small), (n_large, b_large) = size(small), size(large)
    assert n_small == n_large == 1
    assert b_large - b_small >= (101 - 4) * EDGE_BYTES


@pytest.mark.parametrize("max_index_bytes", [0, 1 << 30])
def test_spatial_join_shuffled_or_broadcast_agree(spark, capsys, max_index_bytes):
    shapes = spark.createDataFrame(
        [("A", "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"), ("B", "POLYGON ((1 0, 3 0, 3 2, 1 2, 1 0))")], "nta_code string, the_geom string"
    )
    index = polygon_cell_index(polygon_edges(shapes), "nta_code", 0.7)
    pts = spark.createDataFrame([(1, 1.5, 1.0), (2, 0.5, 1.0), (3, 9.0, 9.0), (4, None, 1.0)], "id int, x double, y double")
    joined = spatial_join(pts, index, "x", "y", cell_size=0.7, max_index_bytes=max_index_bytes)
    capsys.readouterr()
    joined.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (max_index_bytes > 0)
    got = sorted((r.id, r.nta_code) for r in joined.collect())
    assert got == [(1, "A"), (1, "B"), (2, "A"), (3, None), (4, None)]


def test_csv_round_trip_keeps_nulls_unicode_and_commas(spark):
    # Made-up rows for the test: text with commas, quotes, a line break, empty text and Unicode.
    rows = [(1, "Café, Señor", 'say "hi"', None), (2, "N/A", "line\nbreak", 2.5), (3, "", None, -1.0)]
    schema = "id bigint, a string, b string, c double"
    df = spark.createDataFrame(rows, schema)
    path = shared_dir(spark, "csv-test")
    write_csv(df, path)
    back = sorted(read_csv(spark, path, schema).collect())
    assert back == sorted(df.collect())


def test_csv_text_na_reads_as_missing(spark):
    # In a CSV that writes NA for missing values, the text NA cannot be told apart from a missing value.
    df = spark.createDataFrame([(1, "NA")], "id bigint, a string")
    path = shared_dir(spark, "csv-na")
    write_csv(df, path)
    assert read_csv(spark, path, "id bigint, a string").first().a is None


@pytest.fixture(scope="module")
def enriched_small(spark, sf001):
    return enrich.enriched_plan(enrich.load_tables(spark, sf001)).collect()


def test_enriched_rows_are_unique_per_row_and_area(enriched_small):
    keys = [(r.row_id, r.nta2020) for r in enriched_small]
    assert len(keys) == len(set(keys))
    assert all(r.inspection_date is not None and str(r.inspection_date) > "1990-01-01" for r in enriched_small)


def test_enriched_row_ids_match_brute_force(enriched_small, sf001):
    con = duckdb.connect()
    path = os.path.join(sf001, "inspection_rows.parquet")
    want = con.execute(
        f"""
        select count(distinct row_id) from '{path}'
        where latitude is not null and longitude is not null and latitude <> 0 and longitude <> 0
          and try_strptime(trim(inspection_date), '%m/%d/%Y') > date '1990-01-01'
          and regexp_full_match(trim(inspection_date), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        """
    ).fetchall()[0][0]
    assert len({r.row_id for r in enriched_small}) == want


def test_cohort_filters(spark, sf001):
    rows = cohort.clean_cohort(spark, sf001).collect()
    assert rows
    assert {r.borough for r in rows} <= set(cohort.COHORT_BOROUGHS)
    assert all(r.score is not None and r.grade_binary == int(r.score <= 13) for r in rows)
    assert not {r.hypercategory for r in rows} & set(cohort.EXCLUDED_GROUPS)


def test_flat_bump_agrees_with_histogram(spark, sf001):
    hist = {r.score: r.n for r in study.score_histogram(spark, sf001).collect()}
    bump = study.flat_bump_overall(spark, sf001).first()
    assert bump.observed == hist.get(12, 0) + hist.get(13, 0)
    control = [hist[s] for s in range(14, 22) if s in hist]
    assert bump.baseline == pytest.approx(sum(control) / len(control))


def test_visit_rollup_is_one_row_per_visit(spark, sf001):
    v = cohort.visit_rollup(spark, sf001)
    assert v.count() == v.select("restaurant_id", "inspection_date").distinct().count()
    c = cohort.clean_cohort(spark, sf001)
    assert v.agg(F.sum("n_rows")).first()[0] == c.count()


def test_odd_tables_run_through_enrichment(spark, odd_dir):
    out = enrich.enriched_plan(enrich.load_tables(spark, odd_dir))
    keys = out.select("row_id", "nta2020")
    assert keys.count() == keys.distinct().count()
    reasons = enrich.quarantine_reasons(enrich.load_tables(spark, odd_dir).rows)
    assert set(r.reason for r in reasons.select("reason").distinct().collect()) <= {"bad_date", "old_date", "no_coordinates", "bad_score"}


def test_yearly_excess_adds_up_to_borough_totals(spark, sf001):
    yearly = study.yearly_excess_by_borough(spark, sf001).groupBy("borough").agg(F.sum("observed").alias("o"))
    total = {r.borough: r.observed for r in study.flat_bump_by_borough(spark, sf001).collect()}
    assert {r.borough: r.o for r in yearly.collect()} == total


def test_score_change_counts_match_pairs(spark, sf001):
    per = {(r.borough, r.prior_grade): r.n for r in study.score_change_by_borough(spark, sf001).collect()}
    pairs = study.prior_score_predictions(spark, sf001).count()
    assert sum(per.values()) == pairs


def test_follow_up_lags_on_hand_built_visits(spark):
    rows = [
        # restaurant 1: B at initial, re-inspected 30 days later, then a new initial visit.
        (1, "2023-01-10", "Bronx", 20, "Cycle Inspection / Initial Inspection"),
        (1, "2023-02-09", "Bronx", 10, "Cycle Inspection / Re-inspection"),
        (1, "2023-08-01", "Bronx", 30, "Cycle Inspection / Initial Inspection"),
        # restaurant 2: C at initial, next initial comes before any re-inspection.
        (2, "2023-01-01", "Queens", 40, "Cycle Inspection / Initial Inspection"),
        (2, "2023-03-01", "Queens", 12, "Cycle Inspection / Initial Inspection"),
        (2, "2023-04-01", "Queens", 12, "Cycle Inspection / Re-inspection"),
        # restaurant 3: A at initial (not due), NULL type visit ignored.
        (3, "2023-01-01", "Bronx", 9, "Cycle Inspection / Initial Inspection"),
        (3, "2023-01-20", "Bronx", 9, None),
    ]
    visits = spark.createDataFrame(rows, "restaurant_id long, d string, borough string, score int, inspection_type string").select(
        "restaurant_id", F.to_date("d").alias("inspection_date"), "borough", "score", "inspection_type"
    )
    got = {(r.restaurant_id, str(r.inspection_date)): (r.grade, r.lag_days) for r in study.follow_up_lags(visits).collect()}
    assert got == {(1, "2023-01-10"): ("B", 30), (1, "2023-08-01"): ("C", None), (2, "2023-01-01"): ("C", None)}


def test_reinspection_lag_matches_brute_force(spark, sf001):
    visits = cohort.collapse_visits(cohort.cohort(spark, sf001), cols=("score", "borough", "inspection_type")).collect()
    by_r: dict = {}
    for v in visits:
        by_r.setdefault(v.restaurant_id, []).append(v)
    expected: dict = {}
    for vs in by_r.values():
        vs.sort(key=lambda v: v.inspection_date)
        for i, v in enumerate(vs):
            initial = v.inspection_type is not None and "Initial" in v.inspection_type
            if not initial or v.score is None or v.score < 14:
                continue
            lag = None
            for u in vs[i + 1:]:
                t = u.inspection_type or ""
                if "Initial" in t:
                    break
                if "Re-inspection" in t:
                    lag = (u.inspection_date - v.inspection_date).days
                    break
            key = (v.borough, "B" if v.score <= 27 else "C")
            expected.setdefault(key, []).append(lag)
    got = {(r.borough, r.grade): r for r in study.reinspection_lag(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for key, lags in expected.items():
        r = got[key]
        done = sorted(x for x in lags if x is not None)
        assert r.n_visits == len(lags) and r.n_reinspected == len(done)
        if done:
            assert r.mean_lag_days == pytest.approx(sum(done) / len(done))
            mid = (len(done) - 1) / 2
            assert r.median_lag_days == pytest.approx((done[int(mid)] + done[int(mid + 0.5)]) / 2)
            assert (r.min_lag_days, r.max_lag_days) == (done[0], done[-1])


def test_csv_files_are_compressed(spark):
    path = shared_dir(spark, "csv-gzip")
    df = spark.createDataFrame([(1, "NA"), (2, None)], "id bigint, a string")
    write_csv(df, path)
    assert all(f.endswith(".csv.gz") for f in read_csv(spark, path, "id bigint, a string").inputFiles())
    assert read_csv(spark, path, "id bigint, a string").count() == 2


def test_stored_table_is_read_from_its_own_files(spark):
    df = spark.createDataFrame([(1, None, ["a"]), (2, "", [])], "id bigint, a string, b array<string>")
    stored = store(df)
    assert stored.schema == df.schema and sorted(stored.collect()) == sorted(df.collect())
    assert stored.inputFiles() and all(f.endswith(".parquet") for f in stored.inputFiles())


def test_violation_indicators_enrich_the_export_once(spark, sf001):
    out = models.restaurant_violation_indicators(spark, sf001)
    assert out.count() > 0 and not any("inspection_rows" in f for f in out.inputFiles())


def test_visits_need_no_shuffle_to_drop_copies(spark, sf001):
    tables = enrich.load_tables(spark, sf001)
    twice = replace(tables, rows=tables.rows.unionByName(tables.rows))
    kept = cohort.cohort_plan(twice, keep_copies=True)
    assert "Exchange hashpartitioning(row_id" not in kept._jdf.queryExecution().executedPlan().toString()
    got, want = cohort.initial_visits(kept), cohort.initial_visits(cohort.cohort_plan(tables))
    assert want.count() > 0 and sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
