"""Groups of near-duplicate documents, by an inverted join on MinHash signature coordinates.

Documents with equal shingle sets are one class and searched once.  Each class
is posted under every (coordinate, value) pair of its signature.  Similar sets
agree on many coordinates, so two classes can only match if they meet under one
of the rarest postings of both (the prefix); postings that hold one class alone
are skipped, and with them most documents.  Where classes meet, coordinates they
agree on are counted, pairs above the match threshold are confirmed on their full
shingle sets, and pairs already joined through others are skipped, so a large
group yields one link per member, not all pairs.

Very many classes that meet at one place are mostly copies of one text.  They
are dealt into blocks, each with the same few members of the place, which join
nearly all copies.  Only classes that are still apart from the largest group
then meet the blocks of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutpoint.sources.shared import materialize, shared_dir

COORDINATES = 64
SHINGLE = 5

_ODD = np.random.default_rng(7).integers(0, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = "doc_id long, n_shingles long, digest binary, signature array<int>"


def least_matches(percent: int) -> int:
    """Coordinates on which two signatures must agree, so that at most one pair in a million with that similarity falls below.

    Each coordinate agrees with a chance equal to the similarity of the sets.
    """
    share, below = percent / 100, 0.0
    for n in range(COORDINATES):
        below += comb(COORDINATES, n) * share**n * (1 - share) ** (COORDINATES - n)
        if below > 1e-6:
            return max(n, 1)
    return COORDINATES


class _WordHashes(dict):
    """64-bit hash of each word, remembered for up to 100,000 words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 100_000:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


_hashes = _WordHashes()


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, A-Z lower-cased.

    Fewer words than a shingle make one shorter shingle; no words make none.
    """
    words = (text or "").encode().lower().split()  # bytes split at ASCII white space only
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest value of every coordinate's hash over each set, 32 bits each; no set may be empty."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    return np.stack([(np.minimum.reduceat(flat * odd, starts) >> np.uint64(32)).astype(np.uint32).view(np.int32) for odd in _ODD], 1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done, sets = 0, []
        for i, text in enumerate(batch.column(1), 1):
            sets.append(shingle_set(text.as_py()))
            if i == batch.num_rows or i - done >= 200:
                full = [s for s in sets if len(s)]
                rows = iter(_signatures(full)) if full else iter(())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[done:i],
                    pa.array(map(len, sets), pa.int64()),
                    pa.array((xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets), pa.binary()),
                    pa.array((next(rows) if len(s) else None for s in sets), pa.list_(pa.int32())),
                ], ["doc_id", "n_shingles", "digest", "signature"])
                done, sets = i, []


def _meetings(classes: DataFrame, matches: int) -> DataFrame:
    """(hub, rep): classes that share a prefix posting appear under the same hub, its smallest member."""
    postings = classes.select("rep", F.posexplode("signature").alias("at", "value"))
    postings = postings.select("rep", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("value")).alias("posting"))
    shared = postings.groupBy("posting").agg(F.count("*").alias("n"), F.min("rep").alias("hub")).where("n > 1")
    # At most one entry per coordinate is gathered for a class.
    lists = postings.join(shared, "posting").groupBy("rep").agg(F.array_sort(F.collect_list(F.struct("n", "posting", "hub"))).alias("postings"))
    prefix = F.slice("postings", F.lit(1), F.size("postings") - (matches - 1))
    return lists.where(F.size("postings") >= matches).select("rep", F.explode(F.array_distinct(F.transform(prefix, lambda p: p["hub"]))).alias("hub"))


def _links_within(sets: list[np.ndarray], signatures: np.ndarray, blocks: np.ndarray, joined: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Confirmed links that join the rows of one block, or those of two blocks with each other.

    Rows with equal ``joined`` are linked already; no link closes a cycle.
    """
    sizes, matches = np.array([len(s) for s in sets]), least_matches(percent)
    ends = np.cumsum(sizes)
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(int(ids.max()) + 1, bool)
    joined, links, two = joined.copy(), [], blocks.min() != blocks.max()
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        open_ = (joined[rest] != joined[i]) & (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))
        rest = rest[open_ & (blocks[rest] != blocks[i])] if two else rest[open_]
        rest = rest[(signatures[rest] == signatures[i]).sum(1) >= matches]
        if len(rest):
            own = ids[ends[i] - sizes[i] : ends[i]]
            marked[own] = True
            for j in rest.tolist():
                if joined[j] != joined[i]:
                    both = int(np.count_nonzero(marked[ids[ends[j] - sizes[j] : ends[j]]]))
                    if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                        links.append((i, j))
                        joined[joined == joined[j]] = joined[i]
            marked[own] = False
    return links


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by (hub, low, high); each such group is compared once it is complete."""
        waiting: list[tuple] = []

        def links() -> pa.RecordBatch:
            reps = [r[1] for r in waiting]
            found = _links_within([r[3] for r in waiting], np.stack([r[4] for r in waiting]), np.array([r[2] for r in waiting]), np.array([r[5] for r in waiting]), percent) if len(waiting) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([reps[pair[k]] for pair in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            groups = list(zip(*(batch.column(c).to_pylist() for c in ("hub", "low", "high"))))
            plain = (batch.column(c).to_pylist() for c in ("rep", "block", "joined"))
            for group, rep, block, joined, shingles, signature in zip(groups, *plain, batch.column("shingles"), batch.column("signature")):
                if waiting and waiting[0][0] != group:
                    yield links()
                    waiting = []
                waiting.append((group, rep, block, np.frombuffer(shingles.as_py(), np.uint64), signature.values.to_numpy(), joined))
        yield links()

    return compare


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): every node of ``links`` (a, b) with the smallest node it can reach.

    Alternates two steps that hang neighbours on smaller nodes until every
    component is a star; the number of rounds grows with the logarithm of the
    component's size, and only counts reach the driver.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v"), F.col("u"))).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = materialize(small.select("e.u", "e.v").where("u != v").distinct())
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = after


def group_near_duplicates(docs: DataFrame, percent: int = 85, block_rows: int = 1000, block_shingles: int = 2_000_000) -> DataFrame:
    """Link documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` or more (20 to 100).

    ``docs`` needs doc_id (identifying a text) and text; other columns are
    ignored.  Returns one row per row of ``docs``: doc_id, n_shingles,
    component_id (the smallest doc_id that links reach, itself included) and
    kept (whether it is that document).  Missing texts and texts without words
    link with nothing; texts of fewer than five words link with equal word
    sequences only.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    folder = shared_dir(spark, "sketches")
    docs.mapInArrow(_sketch, _SKETCH).write.parquet(folder)
    sketches = spark.read.schema(_SKETCH).parquet(folder)
    classes = sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    folder = shared_dir(spark, "classes")
    classes.write.parquet(folder)
    classes = spark.read.schema("digest binary, rep long, n_shingles long, signature array<int>").parquet(folder)

    meetings = materialize(_meetings(classes, least_matches(percent)))
    members = meetings.join(classes.select("rep", "n_shingles"), "rep")
    hubs = members.groupBy("hub").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size")).where("n > 1")

    def blocks(n: str, size: str) -> Column:
        return F.greatest(F.ceil(F.col(n) / block_rows), F.ceil(F.col(size) / block_shingles)).cast("int")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = pa.array((shingle_set(text.as_py()).tobytes() for text in batch.column("text")), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("rep"), batch.column("signature"), shingles], ["rep", "signature", "shingles"])

    def compared(placed: DataFrame) -> DataFrame:
        """Links within the groups (hub, low, high) of ``placed``, which has rep, block and joined besides."""
        met = classes.join(placed.select("rep").distinct(), "rep", "left_semi").select("rep", "signature")
        full = docs.join(met, docs["doc_id"] == met["rep"]).select("rep", "signature", "text").mapInArrow(sets, "rep long, signature array<int>, shingles binary")
        groups = placed.join(full, "rep").repartition("hub", "low", "high").sortWithinPartitions("hub", "low", "high", "rep")
        return materialize(groups.select("hub", "low", "high", "rep", "block", "joined", "signature", "shingles").mapInArrow(_compare(percent), "a long, b long"))

    hubs = materialize(hubs.select("hub", "n", blocks("n", "size").alias("blocks")))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    # About 16 members of a divided hub go to all of its blocks.
    everywhere = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("rep", F.lit(1)), F.ceil(F.col("n") / 16)) == 0)
    places = F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    placed = meetings.join(hubs, "hub").select("hub", "rep", F.explode(places).alias("low"))
    links = compared(placed.select("hub", "rep", "low", F.col("low").alias("high"), F.lit(0).alias("block"), F.col("rep").alias("joined")))

    divided = hubs.where("blocks > 1").select("hub")
    if not divided.isEmpty():
        apart = members.join(divided, "hub").join(connected_components(links), F.col("rep") == F.col("node"), "left")
        apart = materialize(apart.select("hub", "rep", "n_shingles", F.coalesce("component", "rep").alias("joined")))
        groups = apart.groupBy("hub", "joined").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
        largest = groups.groupBy("hub").agg(F.max(F.struct("n", "size", "joined")).alias("most"), F.sum("n").alias("n"), F.sum("size").alias("size"))
        rest = largest.select("hub", F.col("most.joined").alias("main"), F.col("most.n").alias("main_n"), F.col("most.size").alias("main_size"), (F.col("n") - F.col("most.n")).alias("n"), (F.col("size") - F.col("most.size")).alias("size"))
        rest = rest.where("n > 0").select("hub", "main", blocks("n", "size").alias("few"), blocks("main_n", "main_size").alias("many"))
        # The largest group's blocks come after those of the others, and meet these only.
        in_main = F.col("joined") == F.col("main")
        block = F.when(in_main, F.col("few") + F.pmod(F.xxhash64("rep"), F.col("many"))).otherwise(F.pmod(F.xxhash64("rep"), F.col("few"))).cast("int")
        others = F.sequence(F.lit(0), F.when(in_main, F.col("few")).otherwise(F.col("few") + F.col("many")) - 1)
        placed = apart.join(rest, "hub").select("hub", "rep", "joined", block.alias("block"), F.explode(others).alias("other"))
        links = links.union(compared(placed.select("hub", "rep", "joined", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))))

    components = connected_components(links)
    found = classes.select("digest", "rep").join(components, F.col("rep") == F.col("node"), "left").select("digest", F.coalesce("component", "rep").alias("component"))
    named = sketches.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
    component = F.coalesce("component", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``docs``, columns unchanged, without those whose group keeps another document.

    Rows that repeat a doc_id are one document, and stay or go together.
    """
    dropped = group_near_duplicates(docs, percent).where("not kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
