"""Removes documents that hold verbatim passages of a benchmark, by suffix arrays over the documents.

Every task builds the suffix array of its share of the documents: the positions
of their words, sorted by the words that follow.  All benchmark passages are
then found by binary search, and neighbouring finds are joined to the longest
verbatim match with its place.  Words that the benchmark lacks end a match, so
only suffixes that stay within the benchmark's vocabulary enter the array.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutpoint.sources.shared import shared_dir

#: Bytes of words: digits, letters with A-Z lower-cased, and all that is not ASCII; the rest separates words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; a missing text has none."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Passages:
    """The windows of a block of benchmark items, as sorted search keys over the items' vocabulary.

    A window is ``window`` consecutive words; an item with fewer words is one
    window, and an item without words has none.
    """

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.window, self.ids, self.names = window, {}, []
        places: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
        for name, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)]
            if words:
                for start in range(max(1, len(words) - window + 1)):
                    places[tuple(words[start : start + window])].append((len(self.names), start))
                self.names.append(name)
        self.lengths = np.array([len(w) for w in places], np.int64)
        self.shortest = int(self.lengths.min()) if places else 0
        padded = np.zeros((len(places), window), np.uint32)
        ends = np.full((len(places), window), 0xFFFFFFFF, np.uint32)
        for i, words in enumerate(places):
            padded[i, : len(words)] = ends[i, : len(words)] = words
        self.low, self.high = suffix_keys(padded), suffix_keys(ends)
        # Where each window stands in the items, as one run per window.
        self.runs = np.cumsum([0, *map(len, places.values())])
        self.item, self.start = np.array([p for run in places.values() for p in run], np.int64).reshape(-1, 2).T


def suffix_keys(words: np.ndarray) -> np.ndarray:
    """Rows of word ids as byte strings that sort as the rows do."""
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * words.shape[1]}").ravel() if len(words) else np.zeros(0, f"S{4 * words.shape[1]}")


def longest_matches(texts: list[list[int]], passages: Passages) -> np.ndarray:
    """Rows of (text, first word, number of words, item): each the longest match at its place, in that order."""
    none = np.zeros((0, 4), np.int64)
    if not passages.shortest:
        return none
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    begins = np.cumsum(lengths) - lengths
    corpus = np.zeros(int(lengths.sum()) + passages.window, np.int64)  # 0 ends every text
    for begin, text in zip(begins, texts):
        corpus[begin : begin + len(text)] = text
    breaks = np.flatnonzero(corpus == 0)
    run = breaks[np.searchsorted(breaks, np.arange(len(corpus) - passages.window))] - np.arange(len(corpus) - passages.window)
    suffixes = np.flatnonzero(run >= passages.shortest)
    if not len(suffixes):
        return none
    ahead = np.arange(passages.window)
    following = np.where(ahead < run[suffixes, None], corpus[suffixes[:, None] + ahead], 0)
    keys = suffix_keys(following)
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], suffixes[order]
    low = np.searchsorted(keys, passages.low, "left")
    high = np.where(passages.lengths == passages.window, np.searchsorted(keys, passages.low, "right"), np.searchsorted(keys, passages.high, "right"))
    found = np.flatnonzero(high > low)
    if not len(found):
        return none
    # One row per occurrence of a window and place of that window in an item.
    window = np.repeat(found, (high - low)[found])
    at = suffixes[_ranges(low[found], high[found])]
    per = np.diff(passages.runs)[window]
    place = _ranges(passages.runs[window], passages.runs[window + 1])
    at, size = np.repeat(at, per), np.repeat(passages.lengths[window], per)
    item, start = passages.item[place], passages.start[place]
    # Occurrences that follow one another in both text and item are one longer match.
    order = np.lexsort((at, at - start, item))
    at, size, item, start = at[order], size[order], item[order], start[order]
    first = np.ones(len(at), bool)
    first[1:] = (item[1:] != item[:-1]) | (at[1:] - start[1:] != at[:-1] - start[:-1]) | (at[1:] != at[:-1] + 1)
    firsts = np.flatnonzero(first)
    lasts = np.append(firsts[1:], len(at)) - 1
    text = np.searchsorted(begins, at[firsts], "right") - 1
    matches = np.stack([text, at[firsts] - begins[text], at[lasts] + size[lasts] - at[firsts], item[firsts]], 1)
    return matches[np.lexsort(matches.T[::-1])]


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after another."""
    sizes = ends - begins
    return np.arange(sizes.sum()) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)


_MATCHES = pa.list_(pa.struct([("start", pa.int32()), ("n_words", pa.int32()), ("item_id", pa.string())]))


def _search(docs: DataFrame, passages: Passages, share_words: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = shared.value
        for batch in batches:
            done, doc_ids, texts, counts = 0, batch.column(0), [], []
            for i, text in enumerate(batch.column(1), 1):
                words = words_of(text.as_py())
                counts.append(len(words))
                texts.append(np.fromiter(map(passages.ids.get, words, repeat(0)), np.int64, len(words)))
                if i == batch.num_rows or sum(counts) >= share_words:
                    matches = [[] for _ in texts]
                    for text, start, n, item in longest_matches(texts, passages).tolist():
                        matches[text].append({"start": start, "n_words": n, "item_id": passages.names[item]})
                    yield pa.RecordBatch.from_arrays([doc_ids[done:i], pa.array(counts, pa.int64()), pa.array(matches, _MATCHES)], ["doc_id", "n_words", "matches"])
                    done, texts, counts = i, [], []

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, n_words long, matches array<struct<start:int,n_words:int,item_id:string>>")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 32 << 20, share_words: int = 2_000_000) -> DataFrame:
    """Longest verbatim matches of ``benchmark`` (item_id, text) in every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words and matches, an array of (start, n_words, item_id)
    that holds every match of at least ``window`` words, or of a whole shorter
    item.  Missing and empty texts have no words and no matches; other columns
    are ignored; a missing item_id is the empty name.

    The benchmark is searched in blocks of about ``block_bytes``, each one pass
    over the documents, so what a task holds of it stays bounded.  For several
    blocks the documents are stored with a key per row, by which the finds are joined.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    if blocks > 1:
        folder = shared_dir(docs.sparkSession, "searched")
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").write.parquet(folder)
        stored = docs.sparkSession.read.parquet(folder)
        docs = stored.select(F.col("row").alias("doc_id"), "text")
    searched = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()
        searched.append(_search(docs, Passages(sorted((r.name, r.text or "") for r in rows), window), share_words))
    if blocks == 1:
        return searched[0]
    union = searched[0]
    for more in searched[1:]:
        union = union.unionByName(more)
    found = union.groupBy(F.col("doc_id").alias("row"), "n_words").agg(F.array_sort(F.flatten(F.collect_list("matches"))).alias("matches"))
    return found.join(stored.select("row", "doc_id"), "row").select("doc_id", "n_words", "matches")


def covered_words(matches: str) -> Column:
    """Number of words that lie in any of the matches, which are in order of their start."""
    state = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(s: Column, m: Column) -> Column:
        end = m["start"] + m["n_words"]
        return F.struct(F.greatest(s["end"], end).alias("end"), (s["n"] + F.greatest(end - F.greatest(s["end"], m["start"]), F.lit(0))).alias("n"))

    return F.aggregate(F.col(matches), state, add, lambda s: s["n"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose doc_id has no passage of the benchmark."""
    found = find_passages(docs, benchmark, window).where(F.size("matches") > 0).select("doc_id").distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")
