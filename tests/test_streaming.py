import datetime

from pyspark.sql import functions as F

from cutpoint.plans import enrich
from cutpoint.sources.shared import shared_dir
from cutpoint.streaming import ingest

# Made-up export rows for the test: a visit in two arrivals, a copy of a row, a row arriving
# years late, a row with an unparseable date and one without coordinates.
T = datetime.datetime
ROWS_FIRST = [
    (1, 10, "A", "Queens", "1", "Thai", "01/05/2023", "cited", "V1", None, None, "12", "Cycle Inspection / Initial Inspection", 0.5, 0.5, T(2023, 1, 8)),
    (2, 10, "A", "Queens", "1", "Thai", "1/5/2023", "cited", "V2", None, None, "12", "Cycle Inspection / Initial Inspection", 0.5, 0.5, T(2023, 1, 8)),
    (3, 11, "B", "Bronx", "1", "Pizza", "02/30/2023", "cited", "V1", None, None, "20", None, 0.5, 0.5, T(2023, 3, 1)),
    (4, 12, "C", "Bronx", "1", "Pizza", "03/01/2023", "cited", None, None, None, "x", None, None, None, T(2023, 3, 2)),
]
ROWS_SECOND = [
    (2, 10, "A", "Queens", "1", "Thai", "1/5/2023", "cited", "V2", None, None, "12", "Cycle Inspection / Initial Inspection", 0.5, 0.5, T(2023, 1, 8)),
    (5, 10, "A", "Queens", "1", "Thai", "01/05/2023", "cited", "V1", None, None, " 12 ", "Cycle Inspection / Initial Inspection", 0.5, 0.5, T(2023, 2, 1)),
    (6, 13, "D", "Brooklyn", "1", "Thai", "6/1/2019", "cited", "V1", None, None, "9", None, 1.5, 0.5, T(2024, 6, 1)),
]


def _side(spark):
    codes = spark.createDataFrame([(1, "V1", None, None, "COLD"), (2, "V2", None, None, "HOT")], "line_no long, violation_code string, condition_level string, violation_summary string, category_description string")
    shapes = spark.createDataFrame([("A1", "Area", "Queens", "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))", 1.0)], "nta_code string, nta_name string, boro_name string, the_geom string, shape_area double")
    demo = spark.createDataFrame([("A1", "Area", 100.0, 1.0)], "geo_id string, geo_name string, pop_1e double, pop_1m double")
    econ = spark.createDataFrame([("A1", 50000.0, 1.0)], "geo_id string, mdewrke double, mdewrkm double")
    cuisines = spark.createDataFrame([("Thai", "South & Southeast Asian")], "cuisine string, cuisine_group string")
    return codes, shapes, demo, econ, cuisines


def _land(spark, rows, landing):
    spark.createDataFrame(rows, ingest.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_stream_enrichment_survives_restart_and_equals_batch(spark):
    codes, shapes, demo, econ, cuisines = _side(spark)
    landing, sink, ckpt = shared_dir(spark, "t-landing"), shared_dir(spark, "t-sink"), shared_dir(spark, "t-ckpt")
    _land(spark, ROWS_FIRST, landing)
    side = enrich.InspectionTables(spark.createDataFrame([], ingest.RAW_SCHEMA), codes, shapes, demo, econ, cuisines)
    ingest.run_until_idle(ingest.start_enrichment(spark, landing, side, sink, ckpt))
    _land(spark, ROWS_SECOND, landing)
    ingest.run_until_idle(ingest.start_enrichment(spark, landing, side, sink, ckpt))
    streamed = ingest.read_enriched(spark, sink)
    raw = spark.createDataFrame(ROWS_FIRST + ROWS_SECOND, ingest.RAW_SCHEMA)
    batch = enrich.enriched_plan(enrich.InspectionTables(raw, codes, shapes, demo, econ, cuisines))
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert sorted(r.row_id for r in streamed.collect()) == [1, 2, 5, 6]
    assert {r.row_id: r.nta2020 for r in streamed.collect()} == {1: "A1", 2: "A1", 5: "A1", 6: None}


def test_visit_upserts_count_rows_once_and_update_months(spark):
    landing, table, ckpt = shared_dir(spark, "v-landing"), shared_dir(spark, "v-table"), shared_dir(spark, "v-ckpt")
    _land(spark, ROWS_FIRST, landing)
    ingest.run_until_idle(ingest.start_visit_upserts(spark, landing, table, ckpt))
    _land(spark, ROWS_SECOND, landing)
    ingest.run_until_idle(ingest.start_visit_upserts(spark, landing, table, ckpt))
    visits = {(r.restaurant_id, r.inspection_date): r for r in ingest.read_visits(spark, table).collect()}
    v = visits[(10, datetime.date(2023, 1, 5))]
    assert (v.score, v.boro, v.n_rows, v.last_extracted_at) == (12, "Queens", 3, T(2023, 2, 1))
    assert (12, datetime.date(2023, 3, 1)) in visits and visits[(12, datetime.date(2023, 3, 1))].score is None
    assert (11, datetime.date(2023, 2, 28)) not in visits
    months = {(r.month, r.boro): (r.n_visits, r.a_rate) for r in ingest.monthly_grade_rates(ingest.read_month_counts(spark, table)).collect()}
    assert months == {(datetime.date(2023, 1, 1), "Queens"): (1, 1.0), (datetime.date(2019, 6, 1), "Brooklyn"): (1, 1.0)}
    share = {r.boro: (r.n_visits, r.boundary_share) for r in ingest.boundary_share(ingest.read_month_counts(spark, table)).collect()}
    assert share == {"Queens": (1, 1.0), "Brooklyn": (1, 0.0)}
    assert ingest.read_visits(spark, table).where(F.col("restaurant_id") == 10).count() == 1


def test_visit_snapshots_equal_the_full_change_log(spark):
    landing, table, ckpt = shared_dir(spark, "c-landing"), shared_dir(spark, "c-table"), shared_dir(spark, "c-ckpt")
    _land(spark, ROWS_FIRST, landing)
    ingest.run_until_idle(ingest.start_visit_upserts(spark, landing, table, ckpt, compact_every=1))
    _land(spark, ROWS_SECOND, landing)
    ingest.run_until_idle(ingest.start_visit_upserts(spark, landing, table, ckpt, compact_every=1))
    newest = ingest.latest_snapshot(spark, table)
    assert newest is not None and newest >= 1
    full_log = spark.read.parquet(f"{table}/visits")
    expected = sorted(ingest.latest_visits(full_log).collect())
    assert sorted(ingest.read_visits(spark, table).collect()) == expected
    # The snapshot alone already holds every visit, and later batches add nothing it lacks.
    snapshot = spark.read.parquet(f"{table}/visit_snapshots/through_batch={newest}")
    assert sorted(snapshot.select(*ingest.VISIT_COLUMNS).collect()) == expected
    # Compacting a recorded batch again leaves its snapshot and the index as they are.
    index_rows = spark.read.parquet(f"{table}/visit_snapshot_index").count()
    assert ingest.compact_visits(spark, table, newest) == newest
    assert spark.read.parquet(f"{table}/visit_snapshot_index").count() == index_rows
    assert sorted(ingest.read_visits(spark, table).collect()) == expected
    months = {(r.month, r.boro): (r.n_visits, r.a_rate) for r in ingest.monthly_grade_rates(ingest.read_month_counts(spark, table)).collect()}
    assert months == {(datetime.date(2023, 1, 1), "Queens"): (1, 1.0), (datetime.date(2019, 6, 1), "Brooklyn"): (1, 1.0)}
    full_months = ingest.latest_months(spark.read.parquet(f"{table}/months")).select(*ingest.MONTH_COLUMNS)
    assert sorted(ingest.read_month_counts(spark, table).collect()) == sorted(full_months.collect())
    assert spark.read.parquet(f"{table}/month_snapshots/through_batch={newest}").count() == full_months.count()


def test_compaction_of_an_empty_table_does_nothing(spark):
    table = shared_dir(spark, "e-table")
    assert ingest.compact_visits(spark, table) is None
    assert ingest.latest_snapshot(spark, table) is None
    assert ingest.read_month_counts(spark, table).count() == 0


def test_unrecorded_snapshot_left_by_a_crash_is_written_again(spark):
    landing, table, ckpt = shared_dir(spark, "r-landing"), shared_dir(spark, "r-table"), shared_dir(spark, "r-ckpt")
    _land(spark, ROWS_FIRST + ROWS_SECOND, landing)
    ingest.run_until_idle(ingest.start_visit_upserts(spark, landing, table, ckpt))
    newest = spark.read.parquet(f"{table}/visits").agg(F.max("batch_id")).first()[0]
    # A made-up leftover of a compaction that stopped before recording its snapshot.
    junk = spark.createDataFrame([(999, datetime.date(2000, 1, 1), 1, "Nowhere", 1, T(2000, 1, 1), 0, datetime.date(2000, 1, 1))],
                                 "restaurant_id long, inspection_date date, score int, boro string, n_rows long, last_extracted_at timestamp, batch_id long, month date")
    junk.write.partitionBy("month").parquet(f"{table}/visit_snapshots/through_batch={newest}")
    assert ingest.latest_snapshot(spark, table) is None
    expected = sorted(ingest.latest_visits(spark.read.parquet(f"{table}/visits")).collect())
    assert sorted(ingest.read_visits(spark, table).collect()) == expected
    assert ingest.compact_visits(spark, table) == newest
    assert ingest.latest_snapshot(spark, table) == newest
    assert sorted(ingest.read_visits(spark, table).collect()) == expected


def test_files_per_batch_do_not_grow_with_months(spark):
    landing, table, ckpt = shared_dir(spark, "f-landing"), shared_dir(spark, "f-table"), shared_dir(spark, "f-ckpt")
    # Made-up visits: four restaurants on the first day of each of 36 months.
    days = [f"{m % 12 + 1:02d}/01/{2020 + m // 12}" for m in range(36)]
    _land(spark, [(i * 36 + m, i, "A", "Queens", "1", "Thai", day, "cited", "V1", None, None, "12", None, 0.5, 0.5, T(2023, 1, 8)) for i in range(4) for m, day in enumerate(days)], landing)
    ingest.run_until_idle(ingest.start_visit_upserts(spark, landing, table, ckpt, compact_every=1))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(spark.read.parquet(f"{table}/visits/batch_id=0").inputFiles()) <= tasks
    assert len(spark.read.parquet(f"{table}/visit_snapshots/through_batch=0").inputFiles()) <= 36 + tasks
    assert ingest.read_visits(spark, table).count() == 144
    settings = "".join(r.value for r in spark.read.text(f"{ckpt}/offsets/0").collect())
    assert ingest.ROCKSDB in settings and spark.conf.get(ingest.STATE_STORE, None) is None


def test_files_that_wait_share_a_micro_batch(spark):
    landing, table, ckpt = shared_dir(spark, "w-landing"), shared_dir(spark, "w-table"), shared_dir(spark, "w-ckpt")
    for row in ROWS_FIRST + ROWS_SECOND:
        _land(spark, [row], landing)
    ingest.run_until_idle(ingest.start_visit_upserts(spark, landing, table, ckpt))
    assert [r[0] for r in spark.read.parquet(f"{table}/visits").select("batch_id").distinct().collect()] == [0]
    assert ingest.read_visits(spark, table).count() == 3


def test_state_partitions_follow_the_cores(spark):
    landing, table, ckpt = shared_dir(spark, "p-landing"), shared_dir(spark, "p-table"), shared_dir(spark, "p-ckpt")
    _land(spark, ROWS_FIRST, landing)
    before = spark.conf.get(ingest.SHUFFLE_PARTITIONS)
    spark.conf.set(ingest.SHUFFLE_PARTITIONS, 10_000)
    try:
        ingest.run_until_idle(ingest.start_visit_upserts(spark, landing, table, ckpt))
        assert spark.conf.get(ingest.SHUFFLE_PARTITIONS) == "10000"
    finally:
        spark.conf.set(ingest.SHUFFLE_PARTITIONS, before)
    settings = "".join(r.value for r in spark.read.text(f"{ckpt}/offsets/0").collect())
    assert f'"{ingest.SHUFFLE_PARTITIONS}":"{ingest.STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism}"' in settings


def test_snapshots_are_recorded_one_row_each(spark):
    landing, table, ckpt = shared_dir(spark, "i-landing"), shared_dir(spark, "i-table"), shared_dir(spark, "i-ckpt")
    _land(spark, ROWS_FIRST, landing)
    ingest.run_until_idle(ingest.start_visit_upserts(spark, landing, table, ckpt, compact_every=1))
    index = spark.read.parquet(f"{table}/visit_snapshot_index")
    assert [r.through_batch for r in index.collect()] == [0] and len(index.inputFiles()) == 1


def test_state_is_looked_up_once_for_each_row(spark):
    landing, table, ckpt = shared_dir(spark, "g-landing"), shared_dir(spark, "g-table"), shared_dir(spark, "g-ckpt")
    _land(spark, ROWS_FIRST, landing)
    query = ingest.start_visit_upserts(spark, landing, table, ckpt)
    ingest.run_until_idle(query)
    dated = 3  # rows whose date can be parsed
    lookups = [state.customMetrics["rocksdbGetCount"] for p in query.recentProgress if p.numInputRows for state in p.stateOperators]
    assert len(lookups) == 2 and max(int(n) for n in lookups) <= dated
    assert spark.conf.get(ingest.COUNT_KEYS, None) is None
