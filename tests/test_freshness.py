import datetime

from cutpoint.plans import freshness
from cutpoint.streaming.ingest import RAW_SCHEMA

T = datetime.datetime
D = datetime.date


def _row(row_id, camis, boro, date, extracted):
    return (row_id, camis, "X", boro, "1", "Thai", date, None, None, None, None, "10", None, 0.5, 0.5, extracted)


# Made-up export rows for the test: restaurant 1 has one visit whose rows arrive on three days,
# row 2 has a copy arriving later than the row itself, and its lowest row has no borough;
# restaurant 2 has a visit in the same month; junk and pre-floor dates are left out.
ROWS = [
    _row(1, 1, None, "01/10/2023", T(2023, 1, 12, 6)),
    _row(2, 1, "Queens", "1/10/2023", T(2023, 1, 15, 6)),
    _row(2, 1, "Queens", "1/10/2023", T(2023, 3, 1, 6)),
    _row(3, 1, "Bronx", "01/10/2023", T(2023, 2, 9, 6)),
    _row(4, 2, "Queens", "01/20/2023", T(2023, 1, 21, 6)),
    _row(5, 3, "Queens", "13/45/2023", T(2023, 1, 21, 6)),
    _row(6, 3, "Queens", "01/01/1900", T(2023, 1, 21, 6)),
]


def test_visit_arrivals(spark):
    visits = {(r.restaurant_id, r.inspection_date): r for r in freshness.visit_arrivals(spark.createDataFrame(ROWS, RAW_SCHEMA)).collect()}
    assert set(visits) == {(1, D(2023, 1, 10)), (2, D(2023, 1, 20))}
    v = visits[(1, D(2023, 1, 10))]
    # The copy of row 2 arriving in March does not delay completion: row 3 (9 February) is the last to arrive.
    assert (v.borough, v.first_arrival, v.complete_on) == ("Queens", D(2023, 1, 12), D(2023, 2, 9))


def test_delay_by_month(spark):
    out = freshness.delay_by_month(freshness.visit_arrivals(spark.createDataFrame(ROWS, RAW_SCHEMA))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.month, r.borough, r.n_visits) == (D(2023, 1, 1), "Queens", 2)
    # First delays 2 and 1 days; completion delays 30 and 1 days.
    assert r.median_first_delay_days == 1.5 and abs(r.p90_first_delay_days - 1.9) < 1e-9
    assert r.median_complete_delay_days == 15.5 and abs(r.p90_complete_delay_days - 27.1) < 1e-9
    assert (r.max_complete_delay_days, r.last_arrival) == (30, D(2023, 2, 9))


def test_empty_export(spark):
    assert freshness.delay_by_month(freshness.visit_arrivals(spark.createDataFrame([], RAW_SCHEMA))).count() == 0
