"""Contiguous shards of near equal size in bytes, from prefix sums of per-partition totals.

Documents are put in order of their id over many partitions.  Only each
partition's totals are summed across partitions; a document's place in the
whole table is its partition's start plus its place inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutpoint.operators.joins import with_constants
from cutpoint.sources.shared import shared_dir


def assign_shards(docs: DataFrame, n_shards: int, row_overhead: int = 8) -> DataFrame:
    """Cut ``docs`` (doc_id, text; other columns ignored) into ``n_shards`` runs of near equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus ``row_overhead``),
    text_crc32, shard (from 0) and slot (gapless from 0 within the shard), in
    ascending doc_id order over the shards.  A document belongs to the shard in
    which its middle byte falls, so sizes differ by less than one document.  A
    missing text has no bytes; missing ids come first; rows that repeat an id
    follow one another; with fewer documents than shards some shards stay
    empty; an empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + F.lit(row_overhead)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    folder = shared_dir(spark, "sizes")
    # Written once, so that every later read sees the same partitions.
    sized.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()).write.parquet(folder)
    sized = spark.read.schema("doc_id long, size long, text_crc32 long, part int").parquet(folder)

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    parts = sized.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"))

    inside = Window.partitionBy("part").orderBy("doc_id", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        with_constants(sized, sized.agg(F.sum("size").alias("total")))
        .withColumns({"end": F.sum("size").over(inside), "rank": F.count("*").over(inside)})
        .join(F.broadcast(parts), "part")
        .select(
            "doc_id", "size", "text_crc32",
            (F.col("rows_before") + F.col("rank") - 1).alias("row"),
            # The middle byte, doubled to stay whole; decimals, as bytes times shards can pass 64 bits.
            F.floor((2 * (F.col("bytes_before") + F.col("end")) - F.col("size")).cast("decimal(25,0)") * n_shards / (2 * F.col("total")).cast("decimal(25,0)")).cast("int").alias("shard"),
        )
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write ``docs`` below ``path`` with one folder ``shard=N`` per shard of :func:`assign_shards`; ids must be unique."""
    placed = docs.join(shards.select("doc_id", "shard", "slot"), "doc_id")
    placed.repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
