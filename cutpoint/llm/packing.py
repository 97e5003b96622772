"""Packs tokenized documents into training sequences of one length with little padding.

Documents longer than a sequence are cut into full pieces and a rest.  The
pieces' lengths form a histogram with one bin per possible length, and packing
is planned on that histogram alone: lengths are placed longest first, each into
the shortest open packs that still have room, as counts of packing patterns.
Pieces then find their place by their rank among the pieces of their length, so
planning costs the same for any number of documents.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutpoint.llm.tokens import encoder
from cutpoint.sources.shared import shared_dir

_PIECES = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long, part int, place long, ids binary"
_RANK_BITS = 40


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths in a pack, longest first) and how many packs follow each.

    Shortest pack first: every length, from the longest down, goes to the open
    packs with the most room, and opens new packs only when none has room.
    """
    open_packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)  # room left -> pattern -> packs
    for length in sorted((n for n, c in histogram.items() if c), reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r in open_packs if r >= length), default=None)
            if room is None:
                # Packs that hold this length alone; as many per pack as fit, so that a frequent short length needs few steps.
                each = capacity // length
                packs, rest = divmod(left, each)
                for pattern, n in (((length,) * each, packs), ((length,) * rest, 1)):
                    if pattern and n:
                        group = open_packs[capacity - sum(pattern)]
                        group[pattern] = group.get(pattern, 0) + n
                break
            pattern, packs = open_packs[room].popitem()
            used = min(packs, left)
            if used < packs:
                open_packs[room][pattern] = packs - used
            if not open_packs[room]:
                del open_packs[room]
            group = open_packs[room - length]
            group[(*pattern, length)] = group.get((*pattern, length), 0) + used
            left -= used
    return [(pattern, n) for room in sorted(open_packs) for pattern, n in sorted(open_packs[room].items(), reverse=True)]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For ranges of ranks of each length: their first key, and the first sequence and the offset they go to."""
    ranks, rows, sequence = defaultdict(int), [], 0
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            rows.append(((length << _RANK_BITS) + ranks[length], sequence, offset))
            ranks[length] += packs
            offset += length
        sequence += packs
    return tuple(np.array(column, np.int64) for column in zip(*sorted(rows))) if rows else (np.zeros(0, np.int64),) * 3


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document's whole text, ``end_id`` last; see :func:`pack_documents`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, part = encoder(tokenizer_path), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        places: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = words.encode(text.as_py()) + end
                for start in range(0, len(tokens), 4 * capacity):
                    ids = tokens[start : start + 4 * capacity]
                    length = len(ids) // 4
                    rows.append((doc_id, start // 4, length, zlib.crc32(ids), len(tokens) // 4, part, places[length], ids if with_ids else None))
                    places[length] += 1
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
            names = [field.split()[0] for field in _PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate(types)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """Place every id of every document in a sequence of at most ``capacity`` ids.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids_crc32 (of its little-endian unsigned 32-bit ids), doc_tokens,
    sequence_id, offset (sequences fill gapless from 0), and ids when
    ``with_ids`` is set.  ``docs`` needs doc_id and text; other columns are
    ignored.  A missing or empty text has only ``end_id``; repeated rows are
    packed as often as they occur; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = shared_dir(spark, "pieces")
    cut_documents(docs, tokenizer_path, end_id, capacity, with_ids).write.parquet(folder)
    pieces = spark.read.schema(_PIECES).parquet(folder)
    pieces = pieces if with_ids else pieces.drop("ids")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    slots = spark.sparkContext.broadcast(_slots(plan_packs(histogram, capacity)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "part"]).withColumn("place", F.col("place") + F.col("base")).drop("part", "base")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sequences, offsets = slots.value
        for batch in batches:
            key = (batch.column("length").to_numpy().astype(np.int64) << _RANK_BITS) + batch.column("place").to_numpy()
            slot = np.searchsorted(keys, key, "right") - 1
            placed = {"sequence_id": sequences[slot] + key - keys[slot], "offset": offsets[slot]}
            columns = {name: batch.column(name) for name in names if name in batch.schema.names} | {k: pa.array(v) for k, v in placed.items()}
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    schema = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + (", ids binary" if with_ids else "")
    names = [field.split()[0] for field in schema.split(", ")]
    return ranked.mapInArrow(settle, schema)
