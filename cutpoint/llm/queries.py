"""The operators applied to whole tables, one function ``(spark, data_dir) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutpoint.llm import decontamination, main_text, near_duplicates, packing, quality, reputation, sharding, simhash, token_files, toxicity, whitening
from cutpoint.sources.shared import shared_dir
from cutpoint.sources.tables import read_table

#: The tokenizer of the token files and packed sequences, its number of ids, and the id that ends a document.
TOKENIZER, VOCABULARY, END_ID = "word_bpe_49k.json", 49_408, 2


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_files_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place, length and checksum."""
    path = shared_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path(), END_ID, VOCABULARY)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 ids: one row per piece with its place and checksum."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(), END_ID)
    return pieces.withColumn("length", F.col("length").cast("long"))


def quality_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of all documents with the verdict of the base rules and of the full policy."""
    entries = quality.ledger(read_table(spark, data_dir, "documents"))
    bits = F.col("failed_rules")
    return entries.withColumns({"base_failed": ~quality.passes(bits, "base"), "kept": quality.passes(bits, "v2")})


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 24 contiguous shards of near equal bytes."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), 24)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


URL_RULES = [
    reputation.Rule("allow", "org", "/"),
    reputation.Rule("block", "example.org", "/es/"),
    reputation.Rule("block", "example.org", "/en/1"),
    reputation.Rule("allow", "com", "/fr/"),
    reputation.Rule("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the url rules, else by its host's share of pages labelled as good.

    A page's label is the quality label that carries its id.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    outcomes = pages.join(labels, "page_id").select(reputation.host_of("url").alias("host"), "good")
    return reputation.judge_urls(pages, outcomes, URL_RULES)


def main_text_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page, with its length in code points."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_passages_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words repeat ten-word windows of the benchmark, and from which items."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(
        "doc_id", "n_words",
        decontamination.covered_words("matches").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Marks the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model fitted on labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = docs.select("doc_id", toxicity.scores("text", toxicity.fit(docs, labels)).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their eight leading principal components, scaled to unit variance.

    ``deviation`` is null where it exceeds a long, from some 600,000 vectors on.
    """
    whitened = whitening.whiten_embeddings(read_table(spark, data_dir, "embeddings"), 8)
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, in hexadecimal, and the group that near fingerprints link."""
    groups = simhash.group_by_fingerprint(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
