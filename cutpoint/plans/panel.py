"""Jobs that follow restaurants from one initial inspection to the next.

Visits are unique per restaurant and date, so a window over one restaurant's
visits holds at most one row per calendar day.  All that crosses restaurants is
aggregated first: running totals go over months or lengths, not over visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutpoint.functions.distributions import t_two_sided_p
from cutpoint.functions.grades import grade_band
from cutpoint.operators import linear
from cutpoint.operators.joins import with_constants
from cutpoint.operators.persistence import marked_pairs
from cutpoint.plans.cohort import A_CUTOFF, CLEAN_COHORT_SQL, INITIAL_VISITS_SQL, StoredStudy, cohort, initial_visits, is_initial
from cutpoint.sources.shared import materialize

GRADES = ("A", "B", "C")

# What the jobs return, in DuckDB SQL over views named as the tables; tests compare the jobs with them.
TREND_WITHIN_RESTAURANTS_SQL = f"""
WITH v AS ({INITIAL_VISITS_SQL}),
x AS (SELECT borough, restaurant_id, year - 2015 AS x, score AS y FROM v WHERE year BETWEEN 2015 AND 2025),
d AS (
    SELECT *, x - avg(x) OVER (PARTITION BY borough, restaurant_id) AS dx, y - avg(y) OVER (PARTITION BY borough, restaurant_id) AS dy
    FROM x
),
s AS (
    SELECT borough, count(*) AS n_visits, count(DISTINCT restaurant_id) AS n_restaurants,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS overall_slope, sum(dx * dy) / nullif(sum(dx * dx), 0) AS within_slope,
           sum(dx * dx) AS sxx, sum(dy * dy) AS syy, sum(dx * dy) AS sxy
    FROM d GROUP BY borough
)
SELECT borough, n_visits, n_restaurants, overall_slope, within_slope,
       CASE WHEN n_visits - n_restaurants > 1 THEN sqrt((syy - within_slope * sxy) / (n_visits - n_restaurants - 1) / sxx) END AS std_error
FROM s
"""

STANDING_GRADES_BY_MONTH_SQL = f"""
WITH v AS ({INITIAL_VISITS_SQL}),
m AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(inspection_date)), date_trunc('month', max(inspection_date)), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM v
),
latest AS (
    SELECT m.month, v.restaurant_id, arg_max(v.score, v.inspection_date) AS score, arg_max(v.borough, v.inspection_date) AS borough
    FROM m JOIN v ON v.inspection_date <= last_day(m.month) GROUP BY m.month, v.restaurant_id
)
SELECT month, borough, count(*) AS n_restaurants, count(*) FILTER (WHERE score <= 13) AS n_a,
       count(*) FILTER (WHERE score BETWEEN 14 AND 27) AS n_b, count(*) FILTER (WHERE score >= 28) AS n_c,
       count(*) FILTER (WHERE score <= 13) / count(*) AS a_share
FROM latest GROUP BY month, borough
"""

REPEAT_VIOLATIONS_SQL = f"""
WITH c AS ({CLEAN_COHORT_SQL}),
r AS (SELECT restaurant_id, inspection_date, violation_category FROM c WHERE inspection_type LIKE '%Initial%'),
v AS (SELECT DISTINCT restaurant_id, inspection_date FROM r),
p AS (SELECT * FROM (SELECT *, lead(inspection_date) OVER (PARTITION BY restaurant_id ORDER BY inspection_date) AS next_date FROM v) WHERE next_date IS NOT NULL),
cited AS (SELECT DISTINCT restaurant_id, inspection_date, violation_category FROM r WHERE violation_category IS NOT NULL),
flags AS (
    SELECT k.violation_category, bool_or(k.inspection_date = p.inspection_date) AS before, bool_or(k.inspection_date = p.next_date) AS after
    FROM p JOIN cited k ON k.restaurant_id = p.restaurant_id AND k.inspection_date IN (p.inspection_date, p.next_date)
    GROUP BY k.violation_category, p.restaurant_id, p.inspection_date
),
n AS (
    SELECT violation_category, count(*) FILTER (WHERE before) AS n_cited, count(*) FILTER (WHERE before AND after) AS n_repeated,
           count(*) FILTER (WHERE NOT before) AS n_new, (SELECT count(*) FROM p) AS pairs
    FROM flags GROUP BY violation_category
)
SELECT violation_category, n_cited, n_repeated, n_new, n_repeated / nullif(n_cited, 0) AS repeat_rate, n_new / nullif(pairs - n_cited, 0) AS new_rate,
       (n_repeated / nullif(n_cited, 0)) / nullif(n_new / nullif(pairs - n_cited, 0), 0) AS ratio
FROM n
"""

A_GRADE_SURVIVAL_SQL = f"""
WITH v AS ({INITIAL_VISITS_SQL}),
s AS (
    SELECT restaurant_id, borough, inspection_date FROM (SELECT *, lag(score) OVER (PARTITION BY restaurant_id ORDER BY inspection_date) AS before FROM v)
    WHERE score <= 13 AND (before IS NULL OR before > 13)
),
e AS (
    SELECT s.borough, min(v.inspection_date) AS lost_on, s.inspection_date
    FROM s LEFT JOIN v ON v.restaurant_id = s.restaurant_id AND v.inspection_date > s.inspection_date AND v.score > 13
    GROUP BY s.restaurant_id, s.borough, s.inspection_date
),
l AS (SELECT borough, lost_on IS NOT NULL AS lost, date_diff('day', inspection_date, coalesce(lost_on, (SELECT max(inspection_date) FROM v))) AS days FROM e),
d AS (SELECT DISTINCT borough, days FROM l WHERE lost),
n AS (
    SELECT d.borough, d.days, count(*) AS n_at_risk, count(*) FILTER (WHERE l.lost AND l.days = d.days) AS n_lost
    FROM d JOIN l ON l.borough = d.borough AND l.days >= d.days GROUP BY d.borough, d.days
),
p AS (
    SELECT a.borough, a.days, a.n_at_risk, a.n_lost, product(1 - b.n_lost / b.n_at_risk) AS survival,
           sum(b.n_lost / nullif(CAST(b.n_at_risk AS DOUBLE) * (b.n_at_risk - b.n_lost), 0)) AS spread
    FROM n a JOIN n b ON b.borough = a.borough AND b.days <= a.days GROUP BY ALL
)
SELECT borough, CAST(days AS INTEGER) AS days, n_at_risk, n_lost, survival, CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error FROM p
"""


def _visits(spark: SparkSession, data_dir: str | StoredStudy) -> DataFrame:
    return initial_visits(cohort(spark, data_dir))


def trend_within_restaurants(spark: SparkSession, data_dir: str | StoredStudy, years: tuple[int, int] = (2015, 2025)) -> DataFrame:
    """Yearly score change per borough, overall and within restaurants.

    The overall slope also moves when the mix of restaurants does; the slope
    within restaurants has an intercept for each of them and does not.
    """
    visits = _visits(spark, data_dir).where(F.col("year").between(*years)).withColumn("year", F.col("year") - years[0])
    out = linear.absorbed_slope(visits, "score", "year", "restaurant_id", ["borough"])
    p = F.when((F.col("std_error") > 0) & (F.col("df") >= 1), t_two_sided_p(F.col("within_slope") / F.col("std_error"), F.col("df")))
    return out.select("borough", F.col("n").alias("n_visits"), F.col("n_entities").alias("n_restaurants"), "overall_slope", "within_slope", "std_error", p.alias("p_value"))


def standing_counts(visits: DataFrame) -> DataFrame:
    """Restaurants standing at each grade at every month's end: month, borough, n_a, n_b, n_c.

    A visit adds its restaurant to its borough and grade in its month, and
    takes it away in the month of the next visit.  These changes are summed per
    month, and running totals over the months give what stands.
    """
    w = Window.partitionBy("restaurant_id").orderBy("inspection_date")
    spans = visits.select(
        "borough", grade_band("score").alias("grade"), F.trunc("inspection_date", "month").alias("since"), F.trunc(F.lead("inspection_date").over(w), "month").alias("until")
    )
    moves = F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("n")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("n")))
    moves = spans.where("until is null or since < until").select("borough", "grade", F.inline(moves)).where("month is not null")
    changes = materialize(moves.groupBy("borough", "month").agg(*[F.sum(F.when(F.col("grade") == g, F.col("n")).otherwise(0)).alias(f"n_{g.lower()}") for g in GRADES]))
    # A month whose visits were all followed by others within it has no change, so the bounds come from the visits.
    bounds = visits.agg(F.trunc(F.min("inspection_date"), "month").alias("first"), F.trunc(F.max("inspection_date"), "month").alias("last"))
    months = F.explode(F.sequence("first", "last", F.expr("interval 1 month")))
    spine = with_constants(changes.select("borough").distinct(), bounds).select("borough", months.alias("month"))
    to_date = Window.partitionBy("borough").orderBy("month")
    counts = [f"n_{g.lower()}" for g in GRADES]
    return spine.join(changes, ["borough", "month"], "left").select("month", "borough", *[F.coalesce(F.sum(c).over(to_date), F.lit(0)).alias(c) for c in counts])


def standing_grades_by_month(spark: SparkSession, data_dir: str | StoredStudy) -> DataFrame:
    """Restaurants standing at each grade at every month's end, per borough: what diners see over time."""
    standing = standing_counts(materialize(_visits(spark, data_dir).select("restaurant_id", "inspection_date", "borough", "score")))
    total = F.col("n_a") + F.col("n_b") + F.col("n_c")
    return standing.where(total > 0).select("month", "borough", total.alias("n_restaurants"), "n_a", "n_b", "n_c", (F.col("n_a") / total).alias("a_share"))


def repeat_violations(spark: SparkSession, data_dir: str | StoredStudy) -> DataFrame:
    """How often each violation category comes back at the next initial visit, against how often it newly appears."""
    cited = cohort(spark, data_dir).where(is_initial()).groupBy("restaurant_id", "inspection_date").agg(F.collect_set("violation_category").alias("first"))
    w = Window.partitionBy("restaurant_id").orderBy("inspection_date")
    pairs = materialize(cited.select("first", F.lead("first").over(w).alias("next")).where("next is not null"))
    either = pairs.select("first", "next", F.explode(F.array_union("first", "next")).alias("violation_category"))
    before, after = (F.array_contains(c, F.col("violation_category")) for c in ("first", "next"))
    counts = either.groupBy("violation_category").agg(
        F.count_if(before).alias("n_cited"), F.count_if(before & after).alias("n_repeated"), F.count_if(~before).alias("n_new")
    )
    counts = with_constants(counts, pairs.agg(F.count(F.lit(1)).alias("pairs")))
    rates = counts.withColumns({"repeat_rate": F.try_divide("n_repeated", "n_cited"), "new_rate": F.try_divide(F.col("n_new"), F.col("pairs") - F.col("n_cited"))})
    return rates.withColumn("ratio", F.try_divide("repeat_rate", "new_rate")).drop("pairs")


def grade_spells(visits: DataFrame, cutoff: int = A_CUTOFF) -> DataFrame:
    """Spells of scores up to ``cutoff``: borough, days they lasted, and whether they were lost.

    A spell that no later visit ended runs until the latest visit of all.
    """
    w = Window.partitionBy("restaurant_id").orderBy("inspection_date")
    ahead = w.rowsBetween(1, Window.unboundedFollowing)
    seen = visits.select(
        "borough", "score", "inspection_date", F.lag("score").over(w).alias("before"),
        F.min(F.when(F.col("score") > cutoff, F.col("inspection_date"))).over(ahead).alias("lost_on"),
    )
    starts = seen.where((F.col("score") <= cutoff) & (F.col("before").isNull() | (F.col("before") > cutoff)))
    starts = with_constants(starts, visits.agg(F.max("inspection_date").alias("latest")))
    return starts.select("borough", F.datediff(F.coalesce("lost_on", "latest"), "inspection_date").alias("days"), F.col("lost_on").isNotNull().alias("lost"))


def survival_curve(spells: DataFrame, by: str) -> DataFrame:
    """Kaplan-Meier estimate per ``by`` and length at which a spell was lost, with Greenwood's standard error."""
    lengths = spells.groupBy(by, "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("lost").alias("n_lost"))
    longer = Window.partitionBy(by).orderBy(F.desc("days"))
    risk = lengths.withColumn("n_at_risk", F.sum("n").over(longer)).where("n_lost > 0")
    left = F.col("n_at_risk") - F.col("n_lost")
    so_far = Window.partitionBy(by).orderBy("days")
    # All are lost at the greatest length only, where the logarithm has no value.
    log_survival = F.sum(F.when(left > 0, F.log(left / F.col("n_at_risk")))).over(so_far)
    survival = F.when(left > 0, F.exp(log_survival)).otherwise(0.0)
    spread = F.sum(F.try_divide(F.col("n_lost"), F.col("n_at_risk").cast("double") * left)).over(so_far)
    return risk.select(by, "days", "n_at_risk", "n_lost", survival.alias("survival"), F.when(left > 0, survival * F.sqrt(spread)).alias("std_error"))


def a_grade_survival(spark: SparkSession, data_dir: str | StoredStudy) -> DataFrame:
    """How long restaurants keep an A once earned, per borough, those that still hold it included."""
    visits = materialize(_visits(spark, data_dir).select("restaurant_id", "inspection_date", "borough", "score"))
    return survival_curve(grade_spells(visits), "borough")


def boundary_persistence(spark: SparkSession, data_dir: str | StoredStudy, target: tuple[int, int] = (12, 13)) -> DataFrame:
    """Whether the same restaurants land just under the cutoff again and again.

    Counts pairs of initial visits of one restaurant that both score within
    ``target``, against what borough, cuisine group and year explain.
    """
    found = marked_pairs(initial_visits(cohort(spark, data_dir)), "restaurant_id", ["borough", "hypercategory", "year"], F.col("score").between(*target))
    return found.withColumnRenamed("n_rows", "n_visits")
