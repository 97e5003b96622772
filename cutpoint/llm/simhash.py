"""Groups of documents whose SimHash fingerprints differ in a few bits.

To find fingerprints at most ``distance`` bits apart, each is cut into so few
segments that in one of them two such fingerprints differ by at most one bit.
A fingerprint is therefore indexed under each of its segments as it is, and
under every variant of a segment with one bit deleted.  Fingerprints that meet
under an equal entry are verified on all 64 bits.  Equal fingerprints count
once, and a crowded entry yields links that join its members, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutpoint.llm.near_duplicates import connected_components
from cutpoint.sources.shared import materialize, shared_dir

SHINGLE, SEED = 4, 42


def fingerprint(text: bytes | None) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles.

    Words are split at ASCII white space and A-Z lower-cased.  Fewer words than
    a shingle make one shorter shingle; no words give zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(SHINGLE, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    hashes, total, counts = map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), len(words) - size + 1, np.zeros(64, np.int64)
    while len(some := np.fromiter(islice(hashes, 50_000), np.uint64)):
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((fingerprint(t.as_py()) for t in batch.column("text")), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def _segments(distance: int) -> list[tuple[int, int]]:
    """First and last-plus-one bit of each segment: more than half as many as differing bits."""
    cuts = np.linspace(0, 64, max(2, distance // 2 + 1) + 1).astype(int).tolist()
    return list(zip(cuts, cuts[1:]))


def _entries(prints: np.ndarray, distance: int) -> np.ndarray:
    """Index entries of each fingerprint, one row each: its segments, then each of them with every bit deleted.

    An entry holds the deleted bit's place (64 or more: none) above the segment's other bits.
    """
    columns = []
    for i, (low, high) in enumerate(_segments(distance)):
        segment = (prints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
        columns.append(segment | np.uint64((64 + i) << 32))
        columns += [segment & ~np.uint64(1 << (bit - low)) | np.uint64(bit << 32) for bit in range(low, high)]
    return np.stack(columns, 1).view(np.int64)


def _joining_links(entry: int, prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join the members of one entry wherever a chain of links within it does; no link closes a cycle.

    Where a bit was deleted, only members that differ in it are compared: the others meet under the whole segment.
    """
    place = entry >> 32
    side = (prints >> np.uint64(place)) & np.uint64(1) if place < 64 else None
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[i]) <= distance
            if side is not None:
                near &= side[left] != side[i]
            yield from ((i, j) for j in left[near].tolist())
            reached += left[near].tolist()
            left = left[~near]


def _verify(distance: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by (entry, part); the last group of a batch waits for the rest of it."""
        waiting = [np.zeros((3, 0), np.int64)]

        def links(rows: np.ndarray) -> pa.RecordBatch:
            entries, _, prints = rows
            starts = np.flatnonzero(np.any(rows[:2, 1:] != rows[:2, :-1], 0)) + 1
            starts = np.concatenate([[0], starts, [rows.shape[1]]])
            sizes, unsigned = np.diff(starts), prints.view(np.uint64)
            twos = starts[:-1][sizes == 2]
            twos = twos[np.bitwise_count(unsigned[twos] ^ unsigned[twos + 1]) <= distance]
            pairs = [(twos, twos + 1)]
            for g in np.flatnonzero(sizes > 2):
                start = starts[g]
                found = list(_joining_links(int(entries[start]), unsigned[start : starts[g + 1]], distance))
                if found:
                    pairs.append(tuple(np.array(found).T + start))
            return pa.RecordBatch.from_arrays([pa.array(prints[np.concatenate(p)]) for p in zip(*pairs)], ["a", "b"])

        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("entry", "part", "fingerprint")])
            if not rows.shape[1]:
                continue
            last = np.flatnonzero(np.any(rows[:2] != rows[:2, -1:], 0))
            done = last[-1] + 1 if len(last) else 0
            if done or (waiting[0].shape[1] and (waiting[0][:2, 0] != rows[:2, 0]).any()):
                yield links(np.concatenate([*waiting, rows[:, :done]], 1))
                waiting = []
            waiting.append(rows[:, done:])
        yield links(np.concatenate(waiting, 1))

    return verify


def near_fingerprints(prints: DataFrame, distance: int = 4, part_rows: int = 200_000) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``distance`` bits apart, directly or through others.

    ``prints`` holds each ``fingerprint`` (long) once.  Entries with more than
    ``part_rows`` members are divided into blocks, and every two blocks are
    verified together as a part of their own, so no task holds more than that.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            entries = _entries(values.view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(entries.ravel()), pa.array(np.repeat(values, entries.shape[1]))], ["entry", "fingerprint"])

    # A fingerprint grows into some 70 entries, so the few bytes of all fingerprints are worth many tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indexed = prints.select("fingerprint").repartition(tasks, "fingerprint").mapInArrow(index, "entry long, fingerprint long")
    crowded = indexed.groupBy("entry").count().where(F.col("count") > part_rows)
    crowded = crowded.select("entry", F.ceil(2 * F.col("count") / part_rows).alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda o: o != block)
    parts = F.transform(others, lambda o: F.least(o, block) * F.col("blocks") + F.greatest(o, block))
    placed = indexed.join(crowded, "entry", "left")
    placed = placed.select("entry", "fingerprint", F.explode(F.coalesce(parts, F.array(F.lit(0).cast("long")))).alias("part"))
    placed = placed.repartition("entry", "part").sortWithinPartitions("entry", "part")
    return placed.mapInArrow(_verify(distance), "a long, b long").distinct()


def group_by_fingerprint(docs: DataFrame, distance: int = 4) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``distance`` bits.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row
    per row of ``docs``: doc_id, fingerprint (long, its bits as in
    :func:`fingerprint`) and component_id, the smallest doc_id that links reach.
    Texts that are missing or have no words share the fingerprint zero and link
    like any other.  Rows without a doc_id link too, but never name a group.
    """
    spark = docs.sparkSession
    folder = shared_dir(spark, "fingerprints")
    docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_fingerprints, "doc_id long, fingerprint long").write.parquet(folder)
    marked = spark.read.schema("doc_id long, fingerprint long").parquet(folder)
    classes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = materialize(near_fingerprints(classes, distance))
    reached = connected_components(links).withColumnRenamed("node", "fingerprint")
    classes = classes.join(reached, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    named = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(classes.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
