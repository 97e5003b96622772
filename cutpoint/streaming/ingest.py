"""Structured Streaming ingest of the inspection export as its rows arrive.

Two jobs read the export as a file stream (new Parquet files in a landing
folder, all that have arrived in one micro-batch, up to a size in bytes):

* :func:`start_enrichment` appends each row to the enriched table exactly
  once.  Copies of a row_id are dropped by streaming de-duplication (its state
  keeps every row_id seen, with no watermark, so no row is dropped however
  late it arrives); the side tables are static and joined per micro-batch;
  the Parquet file sink and the checkpoint make the output exactly-once across
  stops and restarts.

* :func:`start_visit_upserts` keeps a visit table and monthly visit counts up
  to date.  A streaming aggregation per (restaurant, date) holds each visit's
  state; every micro-batch emits the visits it changed, and ``foreachBatch``
  writes them to a change log sorted by month, in a folder named by the
  batch id.  Rewriting a batch after a restart replaces that folder, so a
  replayed batch never adds rows twice.  The same micro-batch then recomputes
  the (month, borough) counts of the months it touched from the change log
  (whose row groups are skipped by month), so late rows update their month.

Readers take the latest version of every key from those change logs.
:func:`compact_visits` (run by the stream every ``compact_every`` batches,
or on its own) writes a snapshot holding the latest version of every visit
up to a batch and records it in a small index only once it is complete;
the month counts are snapshotted with it.  Readers and the month
recomputation then read the newest snapshot plus the batches after it, so the
rows they read stop growing with the number of micro-batches.

Both jobs keep state for every row_id, so they start with the RocksDB state
store, which holds it on the executors' disks, unless the session names another.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from cutpoint.functions.parse import parse_int, parse_mdy_date
from cutpoint.plans.enrich import ENRICHED_COLUMNS, InspectionTables, enrich_rows, typed_rows, valid_row

# Schema of the raw export, declared so the stream needs no inference.
RAW_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("camis", LongType()),
        StructField("dba", StringType()),
        StructField("boro", StringType()),
        StructField("zipcode", StringType()),
        StructField("cuisine_description", StringType()),
        StructField("inspection_date", StringType()),
        StructField("action", StringType()),
        StructField("violation_code", StringType()),
        StructField("violation_description", StringType()),
        StructField("critical_flag", StringType()),
        StructField("score", StringType()),
        StructField("inspection_type", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("extracted_at", TimestampType()),
    ]
)

# Scores counted as "at the boundary" by the bunching monitor, and the A cutoff.
BOUNDARY_SCORES = (12, 13)
A_CUTOFF = 13

# Columns of one visit version in the change log and in snapshots.
VISIT_COLUMNS = ("restaurant_id", "inspection_date", "score", "boro", "n_rows", "last_extracted_at")

# Most bytes of waiting files that one micro-batch takes.
BATCH_BYTES = 1024**3

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Whether the store counts its keys, for which it looks up every key again before writing it.
COUNT_KEYS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# State partitions per core of the cluster.
STATE_PARTITIONS_PER_CORE = 2


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with state on disk; a query takes its settings from the session as it starts.

    Every micro-batch opens and commits each state partition, even one without
    new rows, so there are no more of them than keep all cores busy.  A restarted
    query keeps the number that its checkpoint names.
    """
    partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    named, counted = spark.conf.get(STATE_STORE, None), spark.conf.get(COUNT_KEYS, None)
    spark.conf.set(COUNT_KEYS, counted or "false")
    spark.conf.set(SHUFFLE_PARTITIONS, min(partitions, STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism))
    spark.conf.set(STATE_STORE, named or ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, partitions)
        if not named:
            spark.conf.unset(STATE_STORE)
        if not counted:
            spark.conf.unset(COUNT_KEYS)


def read_export_stream(spark: SparkSession, landing_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The raw export as a stream of the Parquet files arriving in ``landing_dir``.

    A micro-batch takes waiting files, oldest first, up to ``batch_bytes``.  Every
    micro-batch opens and commits all state, so their number must follow the
    amount of data, not the number of files that its writer cut it into.
    """
    return spark.readStream.schema(RAW_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(landing_dir)


def start_enrichment(
    spark: SparkSession,
    landing_dir: str,
    side: InspectionTables,
    sink_dir: str,
    checkpoint_dir: str,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start the streaming enrichment into a Parquet table at ``sink_dir``."""
    raw = read_export_stream(spark, landing_dir, batch_bytes)
    kept = typed_rows(raw).where(valid_row()).dropDuplicates(["row_id"])
    enriched = enrich_rows(kept, side)
    writer = enriched.writeStream.format("parquet").outputMode("append")
    return _start(spark, writer.option("checkpointLocation", checkpoint_dir).option("path", sink_dir))


def read_enriched(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The enriched rows written so far by :func:`start_enrichment` (committed batches only)."""
    return spark.read.parquet(sink_dir).select(*ENRICHED_COLUMNS)


def visit_state(raw: DataFrame) -> DataFrame:
    """Per (restaurant, date) state: first score and borough in row_id order, rows, latest arrival.

    Copies of a row are dropped first by streaming de-duplication on row_id,
    whose state is spread over the cluster by row_id; the per-visit state is
    then a few values of fixed size, however many rows a visit has, and
    ``n_rows`` is a plain count.
    """
    rows = raw.select(
        F.col("row_id"),
        F.col("camis").alias("restaurant_id"),
        parse_mdy_date("inspection_date").alias("inspection_date"),
        parse_int("score").alias("score"),
        F.col("boro"),
        F.col("extracted_at"),
    ).where(F.col("inspection_date") > F.lit("1990-01-01").cast("date"))
    return rows.dropDuplicates(["row_id"]).groupBy("restaurant_id", "inspection_date").agg(
        F.min_by("score", F.when(F.col("score").isNotNull(), F.col("row_id"))).alias("score"),
        F.min_by("boro", F.when(F.col("boro").isNotNull(), F.col("row_id"))).alias("boro"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("extracted_at").alias("last_extracted_at"),
    )


def latest_versions(visit_log: DataFrame) -> DataFrame:
    """Latest version of each visit (highest batch id wins), keeping its batch id and month."""
    payload = F.struct(*VISIT_COLUMNS[2:], "batch_id", "month")
    return (
        visit_log.groupBy("restaurant_id", "inspection_date")
        .agg(F.max_by(payload, F.col("batch_id")).alias("v"))
        .select("restaurant_id", "inspection_date", "v.*")
    )


def latest_visits(visit_log: DataFrame) -> DataFrame:
    """Latest version of each visit in a change log (highest batch id wins)."""
    return latest_versions(visit_log).select(*VISIT_COLUMNS)


def _log_rows(df: DataFrame) -> DataFrame:
    return df.select(*VISIT_COLUMNS, F.col("batch_id").cast("long"), "month")


def latest_snapshot(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """Batch id up to which the newest complete snapshot reaches (below ``before`` when given)."""
    try:
        index = spark.read.parquet(f"{table_dir}/visit_snapshot_index")
    except AnalysisException:
        return None
    if before is not None:
        index = index.where(F.col("through_batch") < before)
    # One row: the index holds a row per finished compaction.
    through = index.agg(F.max("through_batch")).first()[0]
    return None if through is None else int(through)


def visit_log(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """Every visit version still needed: the newest complete snapshot and the batches after it.

    ``before`` ignores snapshots reaching ``before`` or later, which a
    compaction replayed after a restart needs so it never reads the folder it
    rewrites.
    """
    log = _log_rows(spark.read.parquet(f"{table_dir}/visits"))
    through = latest_snapshot(spark, table_dir, before)
    if through is None:
        return log
    snapshot = _log_rows(spark.read.parquet(f"{table_dir}/visit_snapshots/through_batch={through}"))
    return snapshot.unionByName(log.where(F.col("batch_id") > through))


def compact_visits(spark: SparkSession, table_dir: str, through_batch: int | None = None) -> int | None:
    """Write the latest version of every visit up to ``through_batch`` as a snapshot.

    The latest (month, borough) counts up to that batch are written beside it.
    Defaults to the newest batch in the change log.  The snapshot is built
    from the previous snapshot and the batches after it, written partitioned
    by month, and only then recorded in the index, so a reader never sees a
    half-written snapshot.  A batch already recorded is left as it is (a
    replayed micro-batch never rewrites a snapshot readers may be using); an
    unrecorded, half-written one is written again.  Returns the batch id
    covered, or None for an empty log.
    """
    if through_batch is None:
        try:
            log = spark.read.parquet(f"{table_dir}/visits")
        except AnalysisException:
            return None
        newest = log.agg(F.max("batch_id")).first()[0]
        if newest is None:
            return None
        through_batch = int(newest)
    if latest_snapshot(spark, table_dir, before=through_batch + 1) == through_batch:
        return through_batch
    rows = visit_log(spark, table_dir, before=through_batch).where(F.col("batch_id") <= through_batch)
    # Ranges are of like size whatever a month holds, and each touches few months, so few files are written.
    ranges = latest_versions(rows).repartitionByRange("month", "restaurant_id", "inspection_date")
    ranges.write.mode("overwrite").partitionBy("month").parquet(
        f"{table_dir}/visit_snapshots/through_batch={through_batch}"
    )
    months = month_log(spark, table_dir, before=through_batch)
    if months is not None:
        latest_months(months.where(F.col("batch_id") <= through_batch)).write.mode("overwrite").parquet(
            f"{table_dir}/month_snapshots/through_batch={through_batch}"
        )
    covered = spark.range(through_batch, through_batch + 1, numPartitions=1).withColumnRenamed("id", "through_batch")
    covered.write.mode("append").parquet(f"{table_dir}/visit_snapshot_index")
    return through_batch


def month_counts(visits: DataFrame) -> DataFrame:
    """Visits with a score per (month, borough): count, A grades, boundary scores."""
    scored = visits.where(F.col("score").isNotNull())
    return scored.groupBy(F.trunc("inspection_date", "month").alias("month"), "boro").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_if(F.col("score") <= A_CUTOFF).alias("n_a"),
        F.count_if(F.col("score").isin(*BOUNDARY_SCORES)).alias("n_boundary"),
    )


def _visit_batch_writer(table_dir: str, compact_every: int | None):
    visits_dir, months_dir = f"{table_dir}/visits", f"{table_dir}/months"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.withColumn("month", F.trunc("inspection_date", "month"))
        batch_dir = f"{visits_dir}/batch_id={batch_id}"
        changed.sortWithinPartitions("month").write.mode("overwrite").parquet(batch_dir)
        # Read the batch back rather than recomputing the stateful micro-batch.
        touched = [r["month"] for r in spark.read.parquet(batch_dir).select("month").distinct().collect()]
        if touched:
            log = visit_log(spark, table_dir).where(F.col("month").isin(touched))
            counts = month_counts(latest_visits(log))
            counts.write.mode("overwrite").parquet(f"{months_dir}/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_visits(spark, table_dir, batch_id)

    return write


def start_visit_upserts(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    batch_bytes: int = BATCH_BYTES,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start the visit upsert stream writing change logs under ``table_dir``.

    With ``compact_every`` set, every that many micro-batches the stream also
    writes a snapshot of the visit table (:func:`compact_visits`).
    """
    raw = read_export_stream(spark, landing_dir, batch_bytes)
    writer = visit_state(raw).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    return _start(spark, writer.foreachBatch(_visit_batch_writer(table_dir, compact_every)))


def read_visits(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current visit table: one row per visit, latest state."""
    return latest_visits(visit_log(spark, table_dir))


MONTH_COLUMNS = ("month", "boro", "n_visits", "n_a", "n_boundary")


def _month_rows(df: DataFrame) -> DataFrame:
    return df.select(*MONTH_COLUMNS, F.col("batch_id").cast("long"))


def month_log(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """Month-count recomputations still needed: the newest snapshot and the batches after it.

    None while no micro-batch has touched a month.
    """
    through = latest_snapshot(spark, table_dir, before)
    snapshot = None
    if through is not None:
        try:
            snapshot = _month_rows(spark.read.parquet(f"{table_dir}/month_snapshots/through_batch={through}"))
        except AnalysisException:
            snapshot = None
    try:
        log = _month_rows(spark.read.parquet(f"{table_dir}/months"))
    except AnalysisException:
        return snapshot
    if snapshot is None:
        return log
    return snapshot.unionByName(log.where(F.col("batch_id") > through))


def latest_months(log: DataFrame) -> DataFrame:
    """Rows of the latest recomputation of every month, with its batch id."""
    w = Window.partitionBy("month")
    return log.withColumn("_last", F.max("batch_id").over(w)).where(F.col("batch_id") == F.col("_last")).drop("_last")


def read_month_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current (month, borough) counts: latest recomputation of every month."""
    log = month_log(spark, table_dir)
    if log is None:
        return spark.createDataFrame([], "month date, boro string, n_visits bigint, n_a bigint, n_boundary bigint")
    return latest_months(log).select(*MONTH_COLUMNS)


def monthly_grade_rates(month_counts_df: DataFrame) -> DataFrame:
    """A-grade rate per (month, borough) for visits with a score and a borough."""
    m = month_counts_df.where(F.col("boro").isNotNull())
    return m.select("month", "boro", F.col("n_visits").cast("bigint"), (F.col("n_a") / F.col("n_visits")).alias("a_rate"))


def boundary_share(month_counts_df: DataFrame) -> DataFrame:
    """Share of scored visits at 12 or 13 per borough (NULL borough its own group)."""
    return month_counts_df.groupBy("boro").agg(
        F.sum("n_visits").cast("bigint").alias("n_visits"), (F.sum("n_boundary") / F.sum("n_visits")).alias("boundary_share")
    )


def run_until_idle(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
