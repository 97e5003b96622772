"""Marked pairs against every possible deal of the marks, listed one by one."""

import itertools
import os
import statistics

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cutpoint.operators.persistence import marked_pairs
from cutpoint.plans.cohort import INITIAL_VISITS_SQL
from cutpoint.plans.panel import boundary_persistence
from cutpoint.sources.tables import INSPECTION_TABLES

CASES = {
    "one stratum": [("a", "x", 1), ("a", "x", 1), ("a", "x", 0), ("b", "x", 1), ("b", "x", 0), ("c", "x", 0), ("c", "x", 0)],
    "entities across strata": [("a", "x", 1), ("a", "x", 0), ("a", "y", 1), ("b", "x", 1), ("b", "y", 0), ("b", "y", 1), ("c", "y", 0), ("c", "x", 0), ("c", None, 1), ("a", None, 0), ("a", "x", 0)],
    "tiny strata": [("a", "x", 1), ("a", "y", 1), ("a", "y", 0), ("b", "z", 0), ("b", "z", 1), ("b", "z", 0), ("b", "y", None)],
    "one entity": [("a", "x", 1), ("a", "x", 1), ("a", "x", 0), ("a", "x", 0), ("a", "x", 0)],
    "no pairs": [("a", "x", 1), ("b", "x", 0), ("c", "x", 1)],
}


def pairs(rows, marks):
    return sum(u[0] == v[0] and i and j for (u, i), (v, j) in itertools.combinations(zip(rows, marks), 2))


def deals(rows):
    """The number of marked pairs under every deal within strata."""
    strata = {s: [i for i, r in enumerate(rows) if r[1] == s] for s in {r[1] for r in rows}}
    picks = [itertools.combinations(places, sum(rows[i][2] or 0 for i in places)) for places in strata.values()]
    for pick in itertools.product(*picks):
        chosen = set(itertools.chain(*pick))
        yield pairs(rows, [i in chosen for i in range(len(rows))])


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES.keys())
def test_equals_all_deals(spark, rows):
    got = marked_pairs(spark.createDataFrame(rows, "e string, s string, m int"), "e", ["s"], F.col("m") == 1).first()
    every = list(deals(rows))
    mean, sd = statistics.fmean(every), statistics.pstdev(every)
    observed = pairs(rows, [r[2] or 0 for r in rows])
    assert (got.n_rows, got.n_pairs, got.observed) == (len(rows), pairs(rows, [1] * len(rows)), observed)
    assert (got.expected, got.null_sd) == pytest.approx((mean, sd), rel=1e-9, abs=1e-12)
    assert got.ratio == (pytest.approx(observed / mean) if mean else None)
    assert got.z == (pytest.approx((observed - mean) / sd) if sd else None)


def test_an_empty_table_gives_zeros(spark):
    got = marked_pairs(spark.createDataFrame([], "e string, s string, m int"), "e", ["s"], F.col("m") == 1).first()
    assert tuple(got) == (0, 0, 0, 0.0, None, 0.0, None)


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_visits_under_the_cutoff_against_random_deals(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = duckdb.connect()
    for t in INSPECTION_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t + '.parquet')}'")
    visits = con.execute(f"WITH v AS ({INITIAL_VISITS_SQL}) SELECT restaurant_id, borough || hypercategory || year AS s, score BETWEEN 12 AND 13 AS marked FROM v").df()
    who, stratum, marks = visits.restaurant_id.factorize()[0], visits.s.factorize()[0], visits.marked.to_numpy(int)

    def marked(m):
        k = np.bincount(who, m)
        return (k * (k - 1) / 2).sum()

    rng = np.random.default_rng(6)
    places = np.argsort(stratum, kind="stable")
    dealt = []
    for _ in range(1500):
        shuffled = np.empty_like(marks)
        # Rows of a stratum in random order take the marks that the stratum has in its own order.
        shuffled[np.lexsort((rng.random(len(marks)), stratum))] = marks[places]
        dealt.append(marked(shuffled))
    got = boundary_persistence(spark, folder).first()
    assert (got.n_visits, got.n_pairs, got.observed) == (len(visits), marked(np.ones(len(visits))), marked(marks))
    assert got.null_sd == pytest.approx(np.std(dealt), rel=0.08)
    assert got.expected == pytest.approx(np.mean(dealt), abs=5 * np.std(dealt) / 1500**0.5)
