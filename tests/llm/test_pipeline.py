"""The stages from raw documents to packed sequences, on made-up rows, and digests of whole-table queries."""

import hashlib
import os
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cutpoint.llm import queries

PASSAGE = "which of the seven rivers that cross the old plain reaches the sea first and why"
CLEAN = [
    "The harbour keeps a small workshop where boats are mended each winter. Visitors may watch the work from a wooden bridge, and the owner explains every tool to children who ask.",
    "Our garden club meets on the first Monday of the month. Members bring seeds, trade advice about soil and water, and plan the beds that the town will see in spring.",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with few labels and one benchmark item."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, i % 2) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_filtering_stages_return_rows_of_their_input(spark, documents, folder, stage):
    kept = stage(spark, documents, folder)
    assert kept.columns == documents.columns
    assert kept.exceptAll(documents).count() == 0
    assert stage(spark, documents.limit(0), folder).count() == 0


def test_stages_drop_what_they_are_for(spark, folder):
    texts = [*CLEAN, CLEAN[0], f"{CLEAN[1]} Someone then asked {PASSAGE}, and nobody knew.", "too short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = [{r.doc_id for r in stage(spark, docs, folder).collect()} for _, stage in corpus_pipeline.STAGES[1:4]]
    assert left == [{0, 1, 2, 3}, {0, 1, 3, 4}, {0, 1, 2, 4}]


def test_packing_places_every_document_it_is_given(spark, documents, folder, tokenizer_path):
    pieces = corpus_pipeline.pack(spark, documents, folder)
    ends = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert ends.count() == documents.count() and ends.where("n <> all").count() == 0
    assert corpus_pipeline.pack(spark, documents.limit(0), folder).count() == 0


def test_benchmark_digests_equal_a_search_of_all_windows(spark, odd_dir):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    docs = {r.doc_id: words(r.text) for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).collect()}
    windows = {}
    for r in spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet")).collect():
        w = words(r.text)
        for i in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(r.item_id))
    lengths = {len(w) for w in windows}
    found = queries.benchmark_passages_by_document(spark, odd_dir).collect()
    assert len(found) == len(docs)
    for r in found:
        text, hit, items = docs[r.doc_id], set(), set()
        for n in lengths:
            for i in range(len(text) - n + 1):
                own = windows.get(tuple(text[i : i + n]))
                if own:
                    hit.update(range(i, i + n))
                    items |= own
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(text), len(hit), len(items), digest, bool(hit))


def test_held_out_documents_are_those_of_a_checksum(spark):
    ids = spark.range(200).select(F.col("id").alias("doc_id"), queries.held_out().alias("out"))
    assert all(r.out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in ids.collect())
