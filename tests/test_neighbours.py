"""Nearest neighbours and what is made of them, against a comparison of all pairs."""

import math
import os

import duckdb
import numpy as np
import pytest

from cutpoint.operators.neighbours import with_neighbours
from cutpoint.plans import places
from cutpoint.plans.cohort import CLEAN_COHORT_SQL
from cutpoint.sources.tables import INSPECTION_TABLES


def distance(a, b):
    (p, q), (r, s) = [[math.radians(v) for v in x] for x in (a, b)]
    return 2 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def brute(rows, k):
    return {i: [j for _, j in sorted((distance((a, b), (c, d)), j) for j, c, d in rows if j != i)[:k]] for i, a, b in rows}


def made_up_places():
    """A dense town, a crowd at one point, scattered farms, both sides of the date line, and a pole."""
    rng = np.random.default_rng(5)
    spots = [(40.7 + a, -73.9 + b) for a, b in rng.normal(0, 0.01, (150, 2))] + [(40.75, -73.95)] * 40
    spots += [(float(a), float(b)) for a, b in zip(rng.uniform(-80, 80, 40), rng.uniform(-180, 180, 40))]
    spots += [(10.0, 179.9), (10.1, -179.9), (89.9, 10.0), (89.9, -170.0)]
    ids = rng.permutation(len(spots))
    return [(int(i), float(a), float(b)) for i, (a, b) in zip(ids, spots)]


def test_neighbours_equal_all_pairs(spark):
    rows = made_up_places()
    missing = [(9001, None, None), (9002, float("nan"), 1.0)]
    df = spark.createDataFrame(rows + missing, "id int, lat double, lon double").selectExpr("*", "id * 2 as rank")
    out = with_neighbours(df, "id", "lat", "lon", ["rank"]).collect()
    got = {r.id: [n.id for n in r.neighbours] for r in out}
    assert got == brute(rows, 5) | {9001: [], 9002: []}
    assert all(n["rank"] == 2 * n.id for r in out for n in r.neighbours)


@pytest.mark.parametrize("n", [0, 1, 4])
def test_fewer_entities_than_neighbours_asked_for(spark, n):
    rows = [(i, 40.0 + 30 * (i % 2), -74.0 + 50 * i) for i in range(n)]
    out = with_neighbours(spark.createDataFrame(rows, "id int, lat double, lon double"), "id", "lat", "lon")
    assert {r.id: [m.id for m in r.neighbours] for r in out.collect()} == brute(rows, 5)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_citations_among_neighbours_equal_all_pairs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = duckdb.connect()
    for t in INSPECTION_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t + '.parquet')}'")
    rows = con.execute(
        f"""WITH c AS ({CLEAN_COHORT_SQL}), f AS (SELECT restaurant_id, min(row_id) AS row_id, list(DISTINCT violation_category) FILTER (WHERE violation_category IS NOT NULL) AS cited FROM c GROUP BY restaurant_id)
        SELECT DISTINCT f.restaurant_id, latitude, longitude, coalesce(cited, []) FROM f JOIN inspection_rows USING (row_id)"""
    ).fetchall()
    cited = {r[0]: set(r[3]) for r in rows}
    near = brute([r[:3] for r in rows], 5)
    want = {}
    for c in set().union(*cited.values()):
        share = {True: [], False: []}
        for r, others in near.items():
            share[c in cited[r]].append(sum(c in cited[o] for o in others) / len(others))
        inside, outside = (sum(v) / len(v) if v else None for v in (share[True], share[False]))
        want[c] = (len(share[True]), inside, outside, inside / outside if inside is not None and outside else None)
    got = {r.violation_category: tuple(r)[1:] for r in places.violation_neighbours(spark, folder).collect()}
    assert got.keys() == want.keys() and len(got) > 5
    for c, values in want.items():
        assert got[c] == tuple(None if v is None else pytest.approx(v, rel=1e-9) for v in values), c
