"""How late the rows of the inspection export arrive.

The export is extracted again and again, and a visit's rows can land days or
months after the visit took place.  Any report per visit month -- above all a
streaming one -- has to know how long a month keeps changing.  This job
measures that from the export itself.

For every visit (restaurant and date, dates after the floor) it takes the day
the visit's first row arrived (earliest ``extracted_at`` day of its rows) and
the day the visit was complete (the latest first arrival among its rows; the
copies of a row count once, at their earliest arrival).  Per visit month and
borough it reports the number of visits, exact median and 90th percentile of
both delays in days, the longest delay and the last day a row of the month
arrived.  Days follow the session time zone.

Both steps are aggregations with partial aggregation before their shuffle:
rows per (visit, row) first, so copies collapse where they are read, then
per visit, so a visit or month holding a large share of the rows reaches the
shuffle as one partial row per task.  Exact percentiles keep one count per
distinct delay, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutpoint.functions.parse import parse_mdy_date
from cutpoint.plans.enrich import DATE_FLOOR
from cutpoint.sources.tables import read_table

# The delay quantiles reported per visit month and borough.
MEDIAN, UPPER = 0.5, 0.9


def visit_arrivals(raw: DataFrame, floor: str = DATE_FLOOR) -> DataFrame:
    """One row per visit: borough, first-arrival day and completion day."""
    rows = raw.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("camis").cast("bigint").alias("restaurant_id"),
        parse_mdy_date("inspection_date").alias("inspection_date"),
        F.col("boro").alias("borough"),
        F.to_date("extracted_at").alias("arrived"),
    ).where(F.col("inspection_date") > F.lit(floor).cast("date"))
    # Copies of a row are equal, so grouping on the row's own columns keeps one row with its first arrival.
    per_row = rows.groupBy("restaurant_id", "inspection_date", "row_id", "borough").agg(F.min("arrived").alias("arrived"))
    return per_row.groupBy("restaurant_id", "inspection_date").agg(
        F.min_by("borough", F.when(F.col("borough").isNotNull(), F.col("row_id"))).alias("borough"),
        F.min("arrived").alias("first_arrival"),
        F.max("arrived").alias("complete_on"),
    )


def delay_by_month(visits: DataFrame) -> DataFrame:
    """Visit count and delay quantiles per (visit month, borough)."""
    first = F.datediff("first_arrival", "inspection_date")
    complete = F.datediff("complete_on", "inspection_date")
    return visits.groupBy(F.trunc("inspection_date", "month").alias("month"), "borough").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.percentile(first, F.lit(MEDIAN)).alias("median_first_delay_days"),
        F.percentile(first, F.lit(UPPER)).alias("p90_first_delay_days"),
        F.percentile(complete, F.lit(MEDIAN)).alias("median_complete_delay_days"),
        F.percentile(complete, F.lit(UPPER)).alias("p90_complete_delay_days"),
        F.max(complete).alias("max_complete_delay_days"),
        F.max("complete_on").alias("last_arrival"),
    )


def arrival_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a visit to the arrival of its rows, per visit month and borough."""
    return delay_by_month(visit_arrivals(read_table(spark, data_dir, "inspection_rows")))


# The same result in DuckDB SQL over the raw table, days in UTC.
ARRIVAL_DELAY_BY_MONTH_SQL = r"""
WITH r AS (
    SELECT CAST(row_id AS BIGINT) AS row_id, CAST(camis AS BIGINT) AS restaurant_id,
           CASE WHEN regexp_full_match(trim(inspection_date, E' \t\n\r'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(inspection_date, E' \t\n\r'), '%m/%d/%Y') AS DATE) END AS inspection_date,
           boro AS borough, CAST(timezone('UTC', extracted_at) AS DATE) AS arrived
    FROM inspection_rows
),
k AS (
    SELECT restaurant_id, inspection_date, row_id, borough, min(arrived) AS arrived
    FROM r WHERE inspection_date > DATE '1990-01-01'
    GROUP BY restaurant_id, inspection_date, row_id, borough
),
v AS (
    SELECT restaurant_id, inspection_date,
           arg_min(borough, row_id) FILTER (WHERE borough IS NOT NULL) AS borough,
           date_diff('day', inspection_date, min(arrived)) AS first_delay,
           date_diff('day', inspection_date, max(arrived)) AS complete_delay,
           max(arrived) AS complete_on
    FROM k GROUP BY restaurant_id, inspection_date
)
SELECT CAST(date_trunc('month', inspection_date) AS DATE) AS month, borough, count(*) AS n_visits,
       quantile_cont(first_delay, 0.5) AS median_first_delay_days,
       quantile_cont(first_delay, 0.9) AS p90_first_delay_days,
       quantile_cont(complete_delay, 0.5) AS median_complete_delay_days,
       quantile_cont(complete_delay, 0.9) AS p90_complete_delay_days,
       max(complete_delay) AS max_complete_delay_days,
       max(complete_on) AS last_arrival
FROM v GROUP BY 1, 2
"""
