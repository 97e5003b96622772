import struct
import uuid
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cutpoint.llm import packing, token_files
from cutpoint.llm.tokens import TokenEncoder
from cutpoint.sources.shared import shared_dir

END = 2


@pytest.fixture(scope="module")
def expected(documents, tokenizer_path):
    """Each document's ids from the tokenizer run over its whole text."""
    plain = Tokenizer.from_file(tokenizer_path)
    ids = {r.doc_id: [*plain.encode(r.text or "", add_special_tokens=False).ids, END] for r in documents.collect()}
    return {doc_id: struct.pack(f"<{len(x)}I", *x) for doc_id, x in sorted(ids.items())}


def test_words_encode_as_whole_texts(documents, tokenizer_path, expected):
    words = TokenEncoder(tokenizer_path, max_words=50)  # so small that it is emptied many times
    assert words.by_word and words.by_letter
    for r in documents.collect():
        assert words.encode(r.text) + struct.pack("<I", END) == expected[r.doc_id]


def test_letters_that_normalise_to_a_letter_and_a_mark(tokenizer_path):
    words, plain = TokenEncoder(tokenizer_path), Tokenizer.from_file(tokenizer_path)
    for text in ("İstanbul", "a \u0958b, x\u0958. İ.", "\ufb4c! é."):
        ids = plain.encode(text, add_special_tokens=False).ids
        assert words.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_token_files_round_trip(spark, documents, tokenizer_path, expected):
    path = shared_dir(spark, f"files-{uuid.uuid4().hex}")
    token_files.write_token_files(documents, path, tokenizer_path, END, 49_408, block_bytes=2000)
    start = 0
    for r in sorted(token_files.read_token_files(spark, path).collect()):
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(expected[r.doc_id]) // 4, expected[r.doc_id])
        start += r.n_tokens
    assert start == sum(map(len, expected.values())) // 4
    some = {r.doc_id: bytes(r.ids) for r in token_files.read_token_files(spark, path, [3, 10]).collect()}
    assert some == {3: expected[3], 10: expected[10]}


def test_a_search_reads_few_row_groups(spark, tokenizer_path):
    """Made-up documents, one without an id; the file's row groups tell apart their ranges of ids."""
    path = shared_dir(spark, "searched")
    docs = spark.createDataFrame([(i if i else None, " ".join(str((i * k) ** 3) for k in range(60))) for i in range(2000)], "doc_id long, text string").coalesce(1)
    token_files.write_token_files(docs, path, tokenizer_path, END, 49_408, block_bytes=5000)
    groups = [f.metadata.row_group(i) for f in map(pq.ParquetFile, Path(path.removeprefix("file:"), "blocks").glob("*.parquet")) for i in range(f.metadata.num_row_groups)]
    names = groups[0].to_dict()["columns"]
    first, last = (next(i for i, c in enumerate(names) if c["path_in_schema"] == n) for n in ("first_id", "last_id"))
    holding = [g for g in groups if g.column(first).statistics.min <= 1234 <= g.column(last).statistics.max]
    assert len(groups) > 20 and len(holding) == 1
    search = token_files.read_token_files(spark, path, [1234])
    assert "LessThanOrEqual(first_id,1234)" in search._jdf.queryExecution().executedPlan().toString()
    everything = {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_token_files(spark, path).collect()}
    assert [(r.doc_id, r.start, bytes(r.ids)) for r in search.collect()] == [(1234, *everything[1234])]
    assert len(everything) == 2000 and token_files.read_token_files(spark, path, []).count() == 0
    assert token_files.read_token_files(spark, path, list(range(1, 2000, 3))).count() == 667


def test_empty_table(spark, documents, tokenizer_path):
    path, none = shared_dir(spark, "no-files"), documents.limit(0)
    token_files.write_token_files(none, path, tokenizer_path, END, 49_408)
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack_documents(none, tokenizer_path, END).count() == 0


def test_packing_places_every_id_once(documents, tokenizer_path, expected):
    capacity = 512
    pieces = packing.pack_documents(documents, tokenizer_path, END, capacity, with_ids=True).collect()
    whole, sequences = {i: {} for i in expected}, {}
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length and p.doc_tokens == len(expected[p.doc_id]) // 4
        whole[p.doc_id][p.start] = bytes(p.ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {i: b"".join(parts[s] for s in sorted(parts)) for i, parts in whole.items()} == expected
    assert sorted(sequences) == list(range(len(sequences)))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_plan_packs_uses_every_length_and_little_room():
    histogram = {n: (n * 37) % 11 + 1 for n in range(1, 101)} | {7: 5000}
    plan = packing.plan_packs(histogram, 100)
    used = {}
    for pattern, packs in plan:
        assert sum(pattern) <= 100
        for length in pattern:
            used[length] = used.get(length, 0) + packs
    assert used == histogram
    assert sum(packs for _, packs in plan) * 100 <= 1.03 * sum(n * c for n, c in histogram.items())
