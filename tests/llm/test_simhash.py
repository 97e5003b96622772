import random
import re

import numpy as np
import pytest
import xxhash

from cutpoint.llm import simhash


def groups(prints, distance):
    """The smallest member that each fingerprint reaches, by comparing all pairs."""
    prints = np.array(sorted(prints), np.int64)
    group = np.arange(len(prints))
    for i, p in enumerate(prints.view(np.uint64)):
        for j in np.flatnonzero(np.bitwise_count(prints.view(np.uint64) ^ p) <= distance):
            group[group == max(group[i], group[j])] = min(group[i], group[j])
    return {int(p): int(prints[g]) for p, g in zip(prints, group)}


@pytest.mark.parametrize("distance, part_rows", [(4, 200_000), (4, 8), (3, 50), (1, 200_000), (0, 8)])
def test_links_join_the_same_fingerprints_as_all_pairs(spark, distance, part_rows):
    """Made-up fingerprints: dense clusters, chains of few bits, and lone ones."""
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for _ in range(8):
        p = rng.getrandbits(64)
        for _ in range(60):
            q = p
            for _ in range(rng.randrange(1, 6)):
                q ^= 1 << rng.randrange(64)
            prints.add(q)
            p = q if rng.random() < 0.2 else p
    prints = {p - (1 << 64) if p >> 63 else p for p in prints}
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [tuple(r) for r in simhash.near_fingerprints(frame, distance, part_rows).collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= distance for a, b in links)
    group = {p: p for p in prints}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {p: low if g == high else g for p, g in group.items()}
    assert group == groups(prints, distance)


def bits(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i : i + 4]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_are_grouped_by_their_fingerprints(spark, documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    found = {r.doc_id: r for r in simhash.group_by_fingerprint(documents).collect()}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == {i: bits(t) for i, t in texts.items()}
    assert [found[i].component_id for i in (0, 1, 2, 5, 6)] == [0, 0, 0, 5, 5]
    assert simhash.group_by_fingerprint(documents.limit(0)).count() == 0


def test_rows_without_an_id_link_but_name_no_group(spark):
    rows = [(None, "a b"), (7, "a b"), (7, "a b"), (None, "c d e")]  # made up for the test
    found = simhash.group_by_fingerprint(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]
