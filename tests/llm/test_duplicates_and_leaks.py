import random
from itertools import combinations

import pytest

import corpus_pipeline
from cutpoint.llm import decontamination, near_duplicates


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up groups of exact copies, near copies at many distances, chains, a shared passage, and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    shared, rows = " ".join(word() for _ in range(40)), [None, "", "  ", "a b", "a b", "a b c"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice((8, 60, 200)))]
        rows += [" ".join(base)] * 2
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
            if rng.random() < 0.5:
                base = copy
    rows += [shared + " " + " ".join(word() for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    rng.shuffle(rows)
    return spark.createDataFrame([(i * 3, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, component_id int")


def components(texts, percent):
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("block_rows", [1000, 25, 3])
def test_groups_equal_all_pairs(copies, block_rows):
    texts = {r.doc_id: r.text for r in copies.collect()}
    found = near_duplicates.group_near_duplicates(copies, 85, block_rows=block_rows).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(texts, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_rows_that_repeat_an_id_stay_together(spark):
    text = "one two three four five six"  # made up for the test
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, None), (3, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect()) == [1, 1, 3, 3]


def test_one_of_each_group_stays(copies):
    kept = near_duplicates.keep_one_of_each(copies)
    texts = {r.doc_id: r.text for r in copies.collect()}
    assert kept.columns == copies.columns
    assert {r.doc_id for r in kept.collect()} == {group for _, group in components(texts, 85).values()}
    assert near_duplicates.group_near_duplicates(copies.limit(0)).count() == 0


def test_training_data_keeps_no_copies_from_80_percent(spark, copies):
    texts = {r.doc_id: r.text for r in copies.collect()}
    expected = {group for _, group in components(texts, 80).values()}
    assert len(expected) < len({group for _, group in components(texts, 85).values()})
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, copies, "").collect()} == expected


def test_fewer_matches_are_asked_of_less_similar_sets():
    assert [near_duplicates.least_matches(p) for p in (80, 85, 100)] == [34, 39, 64]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 2000), (2000, 1500), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in near_duplicates.connected_components(links).collect()}
    assert found == {i: 0 for i in range(301)} | {1000: 1000, 1500: 1000, 2000: 1000}


def test_passages_equal_brute_force(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("the of and to in is it on as be at by or we an a1 é".split())
    items = [" ".join(word() for _ in range(n)) for n in (30, 14, 10, 10, 4, 12)] + [None, "", "...", "One-of. THE"]
    texts = [None, "", "short"] + [" ".join(word() for _ in range(rng.randrange(200))) for _ in range(40)]
    for item in items[:4]:
        words = item.split()
        texts += [f"x {item.upper()}! y {item}", "z " + ", ".join(words[2:12]) + " z", " ".join(words[:9]) + " q"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], "item_id int, text string, doc_id int")
    windows = {}
    for i, item in enumerate(items):
        words = decontamination.words_of(item)
        for start in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[start : start + 10]), set()).add(str(i))
    for blocks in (1 << 25, 100):
        found = decontamination.find_passages(docs, benchmark, block_bytes=blocks, share_words=300)
        found = found.withColumn("n_hit", decontamination.covered_words("matches")).collect()
        assert len(found) == len(texts)
        for r in found:
            words, hit, names = decontamination.words_of(texts[r.doc_id]), set(), set()
            for window, own in windows.items():
                for start in range(len(words) - len(window) + 1):
                    if tuple(words[start : start + len(window)]) == window:
                        hit.update(range(start, start + len(window)))
                        names |= own
            assert (r.n_words, r.n_hit, {m.item_id for m in r.matches}) == (len(words), len(hit), names)
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in found if not r.matches}
    assert decontamination.find_passages(docs, benchmark.limit(0)).where("size(matches) > 0").count() == 0


def test_the_longest_match_is_one_match(spark):
    words = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, "before " + " ".join(words[3:30]) + " after")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("item", " ".join(words))], "item_id string, text string")
    assert [tuple(m) for m in decontamination.find_passages(docs, benchmark).first().matches] == [(1, 27, "item")]


def test_rows_that_repeat_a_doc_id_stay_apart(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "x y z"), (None, "a b c")], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([("i", "a b"), ("j", "y z")], "item_id string, text string")
    for block_bytes in (1 << 25, 4):
        found = decontamination.find_passages(docs, benchmark, block_bytes=block_bytes).collect()
        assert sorted((r.doc_id or 0, [m.item_id for m in r.matches]) for r in found) == [(0, ["i"]), (1, ["i"]), (1, ["j"])]
