"""Token files: each document's ids compressed on their own under one shared dictionary.

A file is a run of blocks in ascending document order.  A block holds the
compressed frames of its documents end to end, the offset index that finds any
one of them, the hash of the dictionary they need, and the number of ids that
stand before it in its file.  Blocks are rows of Parquet files, so any store
that Spark reaches can hold them.  Every few blocks are a row group of their
own, whose first and last doc_id tell a search whether to read it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutpoint.llm.tokens import encoder

BLOCK_SCHEMA = "shard int, block int, first_token long, all_tokens long, first_id long, last_id long, dictionary string, width int, doc_ids array<long>, n_tokens array<int>, offsets array<int>, frames binary"
_BLOCK = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("all_tokens", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("dictionary", pa.string()), ("width", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32())), ("frames", pa.binary()),
])


def _packed(ids: bytes, width: int) -> bytes:
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def train_dictionary(docs: DataFrame, tokenizer_path: str, width: int, max_docs: int = 1000, pieces: int = 4, piece_chars: int = 1000, size: int = 64 << 10) -> bytes:
    """A zstandard dictionary from the ids of at most ``max_docs`` documents, picked by hash, with ``pieces`` from all over each.

    It only makes frames smaller; every text is encoded whole.  Too few or too
    short documents give an empty dictionary.
    """
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    part = F.ceil(F.length("text") / pieces).cast("int")
    spread = [F.substr(F.col("text"), part * i + 1, F.least(part, F.lit(piece_chars))) for i in range(pieces)]
    rows = docs.join(F.broadcast(picked), "doc_id").select(F.concat_ws("", *spread).alias("text")).limit(max_docs).collect()
    words = encoder(tokenizer_path)
    samples = [_packed(words.encode(r.text), width) for r in rows]
    try:
        return zstandard.train_dictionary(size, [s for s in samples if len(s) >= 8]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _writer(tokenizer_path: str, end_id: int, dictionary: bytes, width: int, block_bytes: int) -> Callable:
    digest = hashlib.sha256(dictionary).hexdigest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None, write_content_size=True)
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        ids, counts, offsets, frames = [], [], [0], []

        def made() -> pa.RecordBatch:
            known = [i for i in ids if i is not None] or [None]
            row = {"shard": shard, "block": block, "first_token": before, "all_tokens": sum(counts), "first_id": known[0], "last_id": known[-1], "dictionary": digest, "width": width, "doc_ids": ids, "n_tokens": counts, "offsets": offsets, "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = words.encode(text.as_py()) + end
                frames.append(squeeze.compress(_packed(tokens, width)))
                ids.append(doc_id)
                counts.append(len(tokens) // 4)
                offsets.append(offsets[-1] + len(frames[-1]))
                if offsets[-1] >= block_bytes:
                    yield made()
                    block, before = block + 1, before + sum(counts)
                    ids, counts, offsets, frames = [], [], [0], []
        if ids:
            yield made()

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, vocabulary: int, block_bytes: int = 1 << 20) -> None:
    """Encode ``docs`` (doc_id, text; other columns are ignored) and write them below ``path``, ascending in doc_id.

    Each document's ids are those of its whole text and then ``end_id``; a
    missing or empty text has that id alone.  Rows that repeat a doc_id are
    kept, and a missing doc_id comes first.  ``vocabulary`` is the number of
    ids the tokenizer has: up to 65,536, ids take two bytes before compression.
    An empty table writes no blocks.
    """
    docs = docs.select("doc_id", "text")
    width = 2 if vocabulary <= 1 << 16 else 4
    dictionary = train_dictionary(docs, tokenizer_path, width)
    docs.sparkSession.createDataFrame([(bytearray(dictionary),)], "dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    blocks = ordered.mapInArrow(_writer(tokenizer_path, end_id, dictionary, width, block_bytes), BLOCK_SCHEMA)
    # Blocks are long rows, so the size of a row group is checked after each of them.
    small = {"parquet.block.size": 4 * block_bytes, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
    blocks.write.options(**small).parquet(f"{path}/blocks")


def _frames(block: dict, unpack: zstandard.ZstdDecompressor) -> Iterator[bytes]:
    view = memoryview(block["frames"])
    for start, end in zip(block["offsets"], block["offsets"][1:]):
        raw = unpack.decompress(view[start:end])
        yield raw if block["width"] == 4 else np.frombuffer(raw, "<u2").astype("<u4").tobytes()


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of :func:`write_token_files`: doc_id, start, n_tokens, ids (little-endian unsigned 32-bit).

    ``start`` counts the ids of all documents before this one.  With
    ``doc_ids``, only row groups whose range holds one of them are read, and
    only the frames of these documents are decompressed.
    """
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first().dictionary)
    digest, wanted = hashlib.sha256(dictionary).hexdigest(), None if doc_ids is None else frozenset(doc_ids)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    # One row per file, so it is small however many documents there are.
    ends = blocks.groupBy("shard").agg(F.max(F.col("first_token") + F.col("all_tokens")).alias("n"))
    starts = dict(_running((r.shard, r.n) for r in ends.orderBy("shard").collect()))
    if wanted is not None:
        ordered = sorted(wanted)
        size = max(1, len(ordered) // 100)  # at most 101 ranges, however many documents are asked for
        ranges = [(part[0], part[-1]) for part in (ordered[i : i + size] for i in range(0, len(ordered), size))]
        near = [(F.col("first_id") <= high) & (F.col("last_id") >= low) for low, high in ranges]
        blocks = blocks.where(reduce(or_, near, F.lit(False)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                if block["dictionary"] != digest:
                    raise ValueError(f"block {block['block']} of file {block['shard']} needs dictionary {block['dictionary']}")
                counts = np.array(block["n_tokens"], np.int64)
                first = starts[block["shard"]] + block["first_token"] + np.cumsum(counts) - counts
                rows = zip(block["doc_ids"], first.tolist(), block["n_tokens"])
                if wanted is None:
                    rows = [(*row, ids) for row, ids in zip(rows, _frames(block, unpack))]
                else:
                    rows = [
                        (*row, next(_frames(block | {"offsets": block["offsets"][k : k + 2]}, unpack)))
                        for k, row in enumerate(rows) if row[0] in wanted
                    ]
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(read, "doc_id long, start long, n_tokens int, ids binary")


def _running(sizes: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    total = 0
    for shard, n in sizes:
        yield shard, total
        total += n
