"""The study's jobs on the analysis cohort: bunching, summaries, tests, linear models.

Each job takes a session and the folder holding the tables and returns a
DataFrame; the study's settings (cutoff 13, target scores 12-13, control
window 14-21, degree 4, exclusion 8-16, 2,000 replicates, seeds) are the
defaults of the operators they call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutpoint.functions.distributions import chi2_upper_tail, normal_quantile, t_two_sided_p
from cutpoint.functions.grades import grade_band
from cutpoint.functions.hashing import hash52
from cutpoint.operators import bunching, inference, linear, sampling, summaries
from cutpoint.operators.collapse import first_non_null, order_key
from cutpoint.operators.joins import with_constants
from cutpoint.operators.metrics import accuracy, confusion_counts as confusion, majority_baseline as majority
from cutpoint.operators.metrics import roc_auc as auc, roc_points as roc
from cutpoint.operators.ranking import running_totals
from cutpoint.plans.cohort import (
    A_CUTOFF,
    CLEAN_COHORT_SQL,
    COHORT_BOROUGHS,
    INITIAL_VISITS_SQL,
    cohort,
    cohort_initial_visits,
    collapse_visits,
    initial_visits,
    is_initial,
    visit_order,
)
from cutpoint.sources.shared import materialize

# Scores just under the A cutoff where bunching shows.
TARGET = (12, 13)
# Rows per cell of the balanced two-way design.
CELL_SIZE = 30
# Size of the simple random sample behind the residual diagnostics.
SAMPLE_SIZE = 3000


# DuckDB SQL stating what several jobs return, over views named as the tables; tests compare the jobs with them.
FLAT_BUMP_BY_BOROUGH_SQL = f"""
WITH c AS ({CLEAN_COHORT_SQL}), h AS (SELECT borough, score, count(*) AS n FROM c GROUP BY ALL),
b AS (
    SELECT borough, CAST(sum(CASE WHEN score BETWEEN 12 AND 13 THEN n ELSE 0 END) AS BIGINT) AS observed,
           avg(CASE WHEN score BETWEEN 14 AND 21 THEN n END) AS baseline
    FROM h GROUP BY borough
)
SELECT borough, observed, baseline, 2 * baseline AS expected, observed - 2 * baseline AS excess,
       CASE WHEN baseline <> 0 THEN 100 * (observed - 2 * baseline) / (2 * baseline) END AS excess_pct
FROM b
"""

FLAT_BUMP_OVERALL_SQL = f"""
WITH c AS ({CLEAN_COHORT_SQL}), h AS (SELECT score, count(*) AS n FROM c GROUP BY ALL),
b AS (
    SELECT CAST(coalesce(sum(CASE WHEN score BETWEEN 12 AND 13 THEN n ELSE 0 END), 0) AS BIGINT) AS observed,
           avg(CASE WHEN score BETWEEN 14 AND 21 THEN n END) AS baseline
    FROM h
)
SELECT observed, baseline, 2 * baseline AS expected, observed - 2 * baseline AS excess,
       CASE WHEN baseline <> 0 THEN 100 * (observed - 2 * baseline) / (2 * baseline) END AS excess_pct
FROM b
"""

MISSING_MASS_SQL = f"""
WITH c AS ({CLEAN_COHORT_SQL}), h AS (SELECT score, count(*) AS n FROM c GROUP BY ALL),
b AS (
    SELECT avg(CASE WHEN score BETWEEN 12 AND 16 THEN n END) AS reference_mean,
           CAST(count(CASE WHEN score BETWEEN 14 AND 16 THEN 1 END) AS INTEGER) AS zone_bins,
           CAST(coalesce(sum(CASE WHEN score BETWEEN 14 AND 16 THEN n ELSE 0 END), 0) AS BIGINT) AS actual
    FROM h
)
SELECT reference_mean, zone_bins, reference_mean * zone_bins AS expected, actual,
       reference_mean * zone_bins - actual AS deficit,
       CASE WHEN reference_mean * zone_bins <> 0 THEN 100 * (reference_mean * zone_bins - actual) / (reference_mean * zone_bins) END AS deficit_pct
FROM b
"""

SCORE_HISTOGRAM_SQL = f"""
WITH c AS ({CLEAN_COHORT_SQL})
SELECT score, count(*) AS n, CASE WHEN score <= 13 THEN 'A' WHEN score <= 27 THEN 'B' ELSE 'C' END AS grade
FROM c WHERE score <= 50 GROUP BY score
"""

DENSIFIED_HISTOGRAM_SQL = f"""
WITH c AS ({CLEAN_COHORT_SQL}), s AS (SELECT CAST(range AS INTEGER) AS score FROM range(1, 51))
SELECT s.score, CAST(count(c.score) AS BIGINT) AS n FROM s LEFT JOIN c ON c.score = s.score GROUP BY s.score
"""

GRADE_BAND_COUNTS_SQL = f"""
WITH c AS ({CLEAN_COHORT_SQL}),
g AS (SELECT borough, CASE WHEN score <= 13 THEN 'A' WHEN score <= 27 THEN 'B' ELSE 'C' END AS grade, count(*) AS n FROM c GROUP BY ALL)
SELECT borough, grade, n, n / sum(n) OVER (PARTITION BY borough) AS share FROM g
"""

CUISINE_GROUP_COUNTS_SQL = f"""
WITH c AS ({CLEAN_COHORT_SQL})
SELECT hypercategory, count(*) AS n_rows, count(DISTINCT restaurant_id) AS n_restaurants FROM c GROUP BY hypercategory
"""

RATE_BY_YEAR_BOROUGH_SQL = f"""
WITH v AS ({INITIAL_VISITS_SQL}),
r AS (SELECT year, borough, count(grade_binary) AS n, avg(grade_binary) AS a_rate FROM v GROUP BY ALL)
SELECT year, borough, n, a_rate, sqrt(a_rate * (1 - a_rate) / n) AS se,
       a_rate - 1.96 * sqrt(a_rate * (1 - a_rate) / n) AS ci_low, a_rate + 1.96 * sqrt(a_rate * (1 - a_rate) / n) AS ci_high
FROM r
"""

TREND_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_COHORT_SQL}),
t AS (
    SELECT year, count(*) AS n, avg(score) AS mean_score, quantile_cont(score, 0.5) AS median_score, stddev_samp(score) AS sd
    FROM c WHERE inspection_type LIKE '%Initial%' AND year BETWEEN 2015 AND 2025 GROUP BY year
)
SELECT year, n, mean_score, median_score, CASE WHEN n > 1 THEN sd / sqrt(n) END AS sem,
       mean_score - 1.96 * CASE WHEN n > 1 THEN sd / sqrt(n) END AS ci_low, mean_score + 1.96 * CASE WHEN n > 1 THEN sd / sqrt(n) END AS ci_high
FROM t
"""

CROSSTAB_CUISINE_BOROUGH_SQL = f"""
WITH c AS ({CLEAN_COHORT_SQL}),
h AS (SELECT DISTINCT hypercategory FROM c), b AS (SELECT DISTINCT borough FROM c)
SELECT h.hypercategory, b.borough, CAST(count(c.row_id) AS BIGINT) AS n
FROM h CROSS JOIN b LEFT JOIN c ON c.hypercategory = h.hypercategory AND c.borough = b.borough
GROUP BY h.hypercategory, b.borough
"""

CATEGORY_SHARE_BY_BOROUGH_SQL = f"""
WITH c AS ({CLEAN_COHORT_SQL}),
g AS (SELECT borough, violation_category, count(*) AS n FROM c WHERE violation_category IS NOT NULL GROUP BY ALL)
SELECT borough, violation_category, n, 100.0 * n / sum(n) OVER (PARTITION BY borough) AS pct FROM g
"""

TOP_VIOLATION_CODES_SQL = f"""
WITH c AS ({CLEAN_COHORT_SQL}),
g AS (
    SELECT violation_code, count(*) AS n, count(DISTINCT restaurant_id) AS n_restaurants,
           arg_min(violation_category, (row_id, nta2020 IS NULL, nta2020)) FILTER (WHERE violation_category IS NOT NULL) AS violation_category
    FROM c WHERE violation_code IS NOT NULL GROUP BY violation_code
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, violation_code) AS INTEGER) AS rank, violation_code, violation_category, n, n_restaurants
FROM g ORDER BY n DESC, violation_code LIMIT 20
"""

SAMPLE_ROWS_SQL = f"""
WITH c AS ({CLEAN_COHORT_SQL})
SELECT row_id, restaurant_id, score, borough, hypercategory, inspection_date, violation_category, nta2020
FROM c ORDER BY ('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 13))::BIGINT, row_id, nta2020 NULLS FIRST
LIMIT 3000
"""

CONSECUTIVE_VISIT_PAIRS_SQL = f"""
WITH v AS ({INITIAL_VISITS_SQL}),
p AS (
    SELECT restaurant_id, inspection_date, score AS prior_score,
           lead(inspection_date) OVER w AS next_date, lead(score) OVER w AS next_score
    FROM v WINDOW w AS (PARTITION BY restaurant_id ORDER BY inspection_date)
)
SELECT restaurant_id, inspection_date, prior_score,
       CASE WHEN prior_score <= 13 THEN 'A' WHEN prior_score <= 27 THEN 'B' ELSE 'C' END AS prior_grade,
       next_date, next_score, CASE WHEN next_score <= 13 THEN 'A' WHEN next_score <= 27 THEN 'B' ELSE 'C' END AS next_grade,
       next_score - prior_score AS change
FROM p WHERE next_date IS NOT NULL
"""

# Re-inspection lags in DuckDB SQL: visits of every type collapsed in (row_id, area) order, then look-aheads.
REINSPECTION_LAG_SQL = f"""
WITH c AS ({CLEAN_COHORT_SQL}),
v AS (
    SELECT restaurant_id, inspection_date,
           arg_min(score, (row_id, nta2020 IS NULL, nta2020)) FILTER (WHERE score IS NOT NULL) AS score,
           arg_min(borough, (row_id, nta2020 IS NULL, nta2020)) FILTER (WHERE borough IS NOT NULL) AS borough,
           arg_min(inspection_type, (row_id, nta2020 IS NULL, nta2020)) FILTER (WHERE inspection_type IS NOT NULL) AS inspection_type
    FROM c GROUP BY restaurant_id, inspection_date
),
a AS (
    SELECT *, coalesce(inspection_type LIKE '%Initial%', false) AS initial,
           min(CASE WHEN inspection_type LIKE '%Initial%' THEN inspection_date END) OVER w AS next_initial,
           min(CASE WHEN inspection_type LIKE '%Re-inspection%' THEN inspection_date END) OVER w AS next_re
    FROM v WINDOW w AS (PARTITION BY restaurant_id ORDER BY inspection_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
d AS (
    SELECT borough, CASE WHEN score <= 27 THEN 'B' ELSE 'C' END AS grade,
           CASE WHEN next_re IS NOT NULL AND (next_initial IS NULL OR next_re < next_initial)
                THEN CAST(date_diff('day', inspection_date, next_re) AS DOUBLE) END AS lag
    FROM a WHERE initial AND score >= 14
)
SELECT borough, grade, count(*) AS n_visits, count(lag) AS n_reinspected, count(lag) / count(*) AS share_reinspected,
       avg(lag) AS mean_lag_days, quantile_cont(lag, 0.5) AS median_lag_days, min(lag) AS min_lag_days, max(lag) AS max_lag_days
FROM d GROUP BY borough, grade
"""

ROC_AUC_SQL = f"""
WITH v AS ({INITIAL_VISITS_SQL}),
p AS (
    SELECT CAST(lead(score) OVER w <= 13 AS INTEGER) AS label, -CAST(score AS DOUBLE) AS s, lead(inspection_date) OVER w AS nd
    FROM v WINDOW w AS (PARTITION BY restaurant_id ORDER BY inspection_date)
),
c AS (SELECT s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM p WHERE nd IS NOT NULL GROUP BY s),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM c),
t AS (SELECT sum(pos) AS n_pos, sum(neg) AS n_neg, sum(pos * (neg_below + neg / 2.0)) AS w FROM r)
SELECT CAST(coalesce(n_pos, 0) AS BIGINT) AS n_pos, CAST(coalesce(n_neg, 0) AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN w / (n_pos * n_neg) END AS auc
FROM t
"""


# --- bunching -------------------------------------------------------------------------------------


def _hist(spark: SparkSession, data_dir: str, by=()) -> DataFrame:
    return materialize(summaries.score_histogram(cohort(spark, data_dir), lo=None, hi=None, by=by, grades=False))


def flat_bump_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excess of rows at scores 12-13 over a flat baseline from the scores 14-21 that occur."""
    out = bunching.flat_excess(_hist(spark, data_dir))
    return out.select("observed", "baseline", "expected", "excess", "excess_pct")


def flat_bump_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat-baseline excess at 12-13 computed within each borough."""
    out = bunching.flat_excess(_hist(spark, data_dir, ["borough"]), by=["borough"])
    return out.select("borough", "observed", "baseline", "expected", "excess", "excess_pct")


def missing_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deficit of rows at 14-16 against the mean count of scores 12-16."""
    return bunching.missing_mass(_hist(spark, data_dir))


def counterfactual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and degree-4 counterfactual counts for every score 1-50."""
    dense = summaries.dense_histogram(cohort(spark, data_dir))
    w = bunching.weight_table(spark, [{"degree": 4, "exclude": (8, 16)}]).drop("degree")
    return bunching.counterfactual(dense, w).select("score", "n", "expected")


def polynomial_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excess of scores 12-13 over the degree-4 polynomial counterfactual."""
    return bunching.polynomial_excess(cohort(spark, data_dir)).select("observed", "expected", "excess", "excess_pct")


def bootstrap_excess_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """2,000 bootstrap replicates of the polynomial excess (rows scoring 1-50 resampled)."""
    return bunching.bootstrap_excess(cohort(spark, data_dir)).select("replicate", "observed", "expected", "excess", "excess_pct")


def bootstrap_excess_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polynomial excess percentage with its 95% bootstrap percentile interval."""
    rows = cohort(spark, data_dir)
    # One pass over the rows: the point estimate and the replicates share the histogram.
    hist = summaries.dense_histogram(rows, "score", 1, 50)
    point = bunching.polynomial_excess(rows, histogram=hist).select("excess_pct")
    reps = bunching.bootstrap_excess(rows, histogram=hist)
    # percentile skips replicates without an estimate; n_boot counts them all.
    ci = reps.agg(
        F.percentile("excess_pct", F.array(F.lit(0.025), F.lit(0.975))).alias("_p"),
        F.count(F.lit(1)).cast("int").alias("n_boot"),
    )
    return with_constants(point, ci).select("excess_pct", F.col("_p")[0].alias("ci_low"), F.col("_p")[1].alias("ci_high"), "n_boot")


def _grouped_excess_interval(rows: DataFrame, group: str) -> DataFrame:
    """Polynomial excess at 12-13 per ``group`` with its 95% bootstrap percentile interval.

    One histogram pass per group serves both the point estimate and the
    2,000 within-group replicates, which are drawn from the histogram on the
    executors (seeded by group and replicate), so their cost does not grow
    with the rows.
    """
    hist = summaries.dense_histogram(rows, "score", 1, 50, [group])
    point = bunching.polynomial_excess(rows, by=[group], histogram=hist)
    reps = bunching.bootstrap_excess(rows, by=group, histogram=hist)
    ci = bunching.percentile_interval(reps, "excess_pct", by=[group])
    out = point.join(ci, group, "left")
    return out.select(group, "observed", "expected", "excess_pct", "ci_low", "ci_high", "n_boot")


def bootstrap_interval_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polynomial excess at 12-13 per borough with its 95% bootstrap percentile interval.

    Rows are resampled within each borough.
    """
    return _grouped_excess_interval(cohort(spark, data_dir), "borough")


def polynomial_excess_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polynomial excess at 12-13 per inspection year with its 95% bootstrap interval.

    Follows bunching at the cutoff over time against a fitted counterfactual;
    rows are resampled within each year.
    """
    return _grouped_excess_interval(cohort(spark, data_dir), "year")


def excess_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polynomial excess at 12-13 for degrees 2-5 and exclusion half-widths 6 and 8."""
    out = bunching.excess_sensitivity(cohort(spark, data_dir))
    return out.select(
        F.col("degree").cast("int"), F.col("half_width").cast("int"), "observed", "expected", "excess", "excess_pct"
    )


def excess_sensitivity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The excess at 12-13 for every degree and exclusion window, each with a 95% bootstrap interval.

    Every resample of the rows is evaluated under all specifications, so their
    intervals can be compared.
    """
    rows = cohort(spark, data_dir)
    hist = materialize(summaries.dense_histogram(rows, "score", 1, 50))
    point = bunching.excess_sensitivity(rows, histogram=hist).select("degree", "half_width", "excess")
    ci = bunching.percentile_interval(bunching.bootstrap_sensitivity(hist), "excess", by=["degree", "half_width"])
    return point.join(ci, ["degree", "half_width"])


def chi2_uniform_near_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test that the scores 12-21 occur equally often."""
    out = bunching.chi2_uniform_stats(_hist(spark, data_dir))
    return out.select("k", "statistic", "df", F.when(F.col("statistic").isNotNull(), chi2_upper_tail("statistic", "df")).alias("p_value"))


def yearly_excess_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-baseline excess at 12-13 per year and borough: how bunching at the cutoff moves over time."""
    hist = materialize(summaries.score_histogram(cohort(spark, data_dir), lo=None, hi=None, by=["year", "borough"], grades=False))
    out = bunching.flat_excess(hist, by=["year", "borough"])
    return out.select("year", "borough", "observed", "baseline", "expected", "excess", "excess_pct")


# --- summaries ------------------------------------------------------------------------------------


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line describing the cohort."""
    return summaries.dataset_summary(cohort(spark, data_dir), "restaurant_id", "score", "grade_binary", "borough", "hypercategory", "year")


def cuisine_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows and distinct restaurants per cuisine group."""
    return cohort(spark, data_dir).groupBy("hypercategory").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("restaurant_id").alias("n_restaurants")
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per observed score up to 50 with the grade band of the score."""
    return summaries.score_histogram(cohort(spark, data_dir), lo=None, hi=50).select("score", "n", "grade")


def densified_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per score for every integer 1-50, zero where absent."""
    return summaries.dense_histogram(cohort(spark, data_dir)).select(F.col("score").cast("int"), "n")


def grade_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per grade band and borough with the band's share of the borough."""
    return summaries.band_counts(cohort(spark, data_dir), "borough").select("borough", "grade", "n", "share")


def rate_by_year_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """A-grade rate of initial visits per year and borough with a normal interval."""
    visits = cohort_initial_visits(spark, data_dir)
    return summaries.rate_summary(visits, "grade_binary", ["year", "borough"]).select("year", "borough", "n", "a_rate", "se", "ci_low", "ci_high")


def trend_summary(spark: SparkSession, data_dir: str, years: tuple[int, int] = (2015, 2025)) -> DataFrame:
    """Yearly mean, median and interval of initial-inspection row scores."""
    rows = cohort(spark, data_dir).where(is_initial() & F.col("year").between(*years))
    return summaries.mean_summary(rows, "score", ["year"]).select("year", "n", "mean_score", "median_score", "sem", "ci_low", "ci_high")


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line through the yearly mean scores: slope, intercept, R squared, p."""
    t = trend_summary(spark, data_dir)
    x, y = F.col("year").cast("double"), F.col("mean_score")
    agg = t.agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.var_pop(y).alias("_vy"),
        F.corr(x, y).alias("_r"),
    )
    n = F.col("n_years")
    r2 = F.when((n >= 3) & (F.col("_vy") > 0), F.pow(F.col("_r"), 2))
    tstat = F.when(r2 < 1, F.col("_r") * F.sqrt((n - 2) / (1 - r2)))
    p = F.when(r2.isNotNull(), F.when(r2 >= 1, F.lit(0.0)).otherwise(t_two_sided_p(tstat, n - 2)))
    return agg.select(
        n.cast("bigint").alias("n_years"),
        F.when(n >= 2, F.col("slope")).alias("slope"),
        F.when(n >= 2, F.col("intercept")).alias("intercept"),
        r2.alias("r2"),
        p.alias("p_value"),
    )


def binned_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort scores in 50 equal-width bins over their observed range."""
    return summaries.binned_histogram(cohort(spark, data_dir), "score", 50)


def box_stats_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of scores 0-60 per borough."""
    return summaries.box_stats(cohort(spark, data_dir), "score", ["borough"], lo=0, hi=60)


def score_density_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of scores 0-60 per cuisine group on a 100-point grid."""
    return summaries.density_curve(cohort(spark, data_dir), "score", ["hypercategory"], 100, lo=0, hi=60)


def rank_cuisines_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuisine groups ranked by median score."""
    return summaries.rank_by_median(cohort(spark, data_dir), "hypercategory", "score").select("hypercategory", "n", "median_score", "rank")


def category_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of each violation category among a borough's categorised rows."""
    return summaries.group_shares(cohort(spark, data_dir), "borough", "violation_category").select("borough", "violation_category", "n", "pct")


def crosstab_cuisine_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cuisine group and borough, empty cells as 0."""
    return summaries.crosstab_long(cohort(spark, data_dir), "hypercategory", "borough")


def sparse_cells(spark: SparkSession, data_dir: str, n_per_cell: int = CELL_SIZE) -> DataFrame:
    """Cuisine-group by borough cells with fewer rows than a balanced design needs."""
    return sampling.sparse_cells(cohort(spark, data_dir), "hypercategory", "borough", n_per_cell)


def top_violation_codes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most cited violation codes with their category and number of restaurants."""
    rows = cohort(spark, data_dir).where(F.col("violation_code").isNotNull())
    per = rows.groupBy("violation_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("restaurant_id").alias("n_restaurants"),
        first_non_null("violation_category", order_key("row_id", "nta2020", nulls_last=("nta2020",))),
    )
    top = per.orderBy(F.col("n").desc(), F.col("violation_code").asc()).limit(k)
    # The ranking window runs over at most k rows.
    w = Window.orderBy(F.col("n").desc(), F.col("violation_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "violation_code", "violation_category", "n", "n_restaurants")


def _sample_order():
    return [hash52("42", F.col("row_id")).asc(), F.col("row_id").asc(), F.col("nta2020").asc_nulls_first()]


def sample_rows(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """A reproducible simple random sample of n cohort rows."""
    rows = cohort(spark, data_dir).select("row_id", "restaurant_id", "score", "borough", "hypercategory", "inspection_date", "violation_category", "nta2020")
    return sampling.sample_n(rows, n, _sample_order(), hash52("42", F.col("row_id")))


def balanced_sample(spark: SparkSession, data_dir: str, n_per_cell: int = CELL_SIZE) -> DataFrame:
    """Exactly n rows per cuisine-group by borough cell; fails naming short cells."""
    out = sampling.balanced_sample(cohort(spark, data_dir), "hypercategory", "borough", n_per_cell, _sample_order())
    return out.select("row_id", "nta2020", "hypercategory", "borough", "score")


def balanced_anova(spark: SparkSession, data_dir: str, n_per_cell: int = CELL_SIZE) -> DataFrame:
    """Sequential two-way ANOVA of score on cuisine group, borough and their interaction."""
    sample = balanced_sample(spark, data_dir, n_per_cell)
    rows = linear.anova_sequential(sample, "score", "hypercategory", "borough")
    return spark.createDataFrame(rows, "source string, df int, sum_sq double, mean_sq double, f_value double, p_value double")


def approx_score_quantiles(spark: SparkSession, data_dir: str, probs=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate score quantiles per borough in one pass (rank error within n / accuracy)."""
    rows = cohort(spark, data_dir)
    agg = rows.groupBy("borough").agg(
        F.percentile_approx("score", list(probs), accuracy).alias("_v"), F.count(F.lit(1)).alias("n")
    )
    qs = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select("borough", F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))), "n").select(
        "borough", F.col("q").cast("double"), F.col("value").cast("int"), "n"
    )


def approx_distinct_restaurants(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct restaurants per year and borough."""
    return cohort(spark, data_dir).groupBy("year", "borough").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("restaurant_id", rsd).cast("double").alias("approx_restaurants")
    )


# --- tests ----------------------------------------------------------------------------------------


def chi2_category_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence of violation category and borough."""
    rows = cohort(spark, data_dir).where(F.col("violation_category").isNotNull())
    return inference.chi2_independence(rows, "violation_category", "borough").select("n", "statistic", F.col("df").cast("int"), "p_value")


def kruskal_wallis_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis rank test of scores across boroughs."""
    return inference.kruskal_wallis(cohort(spark, data_dir), "score", "borough")


def _entity_boundary_rates(rows: DataFrame, min_visits: int = 2) -> DataFrame:
    visits = initial_visits(rows)
    at = F.col("score").isin(*range(TARGET[0], TARGET[1] + 1))
    per = visits.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n_inspections"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
        F.avg(at.cast("double")).alias("pct_at_boundary"),
        F.bool_or(at).alias("ever_at_boundary"),
        F.min_by("borough", F.col("inspection_date")).alias("borough"),
    )
    return per.where(F.col("n_inspections") >= min_visits)


def entity_boundary_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant with two or more initial visits: how often it scored 12 or 13."""
    return _entity_boundary_rates(cohort(spark, data_dir))


def boundary_clustering(spark: SparkSession, data_dir: str, min_visits: int = 2) -> DataFrame:
    """t-test of repeat restaurants' boundary share against the overall row rate at 12-13.

    One pass over the cohort: rows are collapsed to visits once, carrying the
    row counts behind the overall rate and the first score among the visit's
    initial-inspection rows (the initial visit's score); visits are rolled up
    per restaurant, and one aggregate over restaurants gives both the
    repeat-restaurant statistics and the overall rate.  Every step combines
    partial results before its shuffle.
    """
    rows = cohort(spark, data_dir)
    targets = list(range(TARGET[0], TARGET[1] + 1))
    ini = is_initial()
    has_keys = F.col("restaurant_id").isNotNull() & F.col("inspection_date").isNotNull()
    visits = rows.groupBy("restaurant_id", "inspection_date").agg(
        F.count("score").alias("n_scored"),
        F.count_if(F.col("score").isin(*targets)).alias("n_at"),
        F.bool_or(ini).alias("_initial"),
        F.min_by("score", F.when(ini & F.col("score").isNotNull(), visit_order())).alias("score"),
    ).withColumn("_initial", F.col("_initial") & has_keys)
    at = F.col("score").isin(*targets)
    per = visits.groupBy("restaurant_id").agg(
        F.sum("n_scored").alias("n_scored"),
        F.sum("n_at").alias("n_at"),
        F.count_if("_initial").alias("n_inspections"),
        F.avg(F.when(F.col("_initial"), at.cast("double"))).alias("pct_at_boundary"),
        F.bool_or(F.when(F.col("_initial"), at)).alias("ever_at_boundary"),
    )
    repeat = F.col("n_inspections") >= min_visits
    s = per.agg(
        F.count_if(repeat).alias("n_restaurants"),
        F.avg(F.when(repeat, F.col("pct_at_boundary"))).alias("mean_pct_at_boundary"),
        F.avg(F.when(repeat, F.col("ever_at_boundary").cast("double"))).alias("share_ever_at_boundary"),
        F.stddev_samp(F.when(repeat, F.col("pct_at_boundary"))).alias("_sd"),
        F.try_divide(F.sum("n_at").cast("double"), F.sum("n_scored")).alias("marginal_rate"),
    )
    t, dof = inference.ttest_one_sample_stats(F.col("n_restaurants"), F.col("mean_pct_at_boundary"), F.col("_sd"), F.col("marginal_rate"))
    out = s.select("n_restaurants", "mean_pct_at_boundary", "share_ever_at_boundary", "marginal_rate", t.alias("t"), dof.cast("bigint").alias("df"))
    return out.withColumn("p_value", F.when(F.col("t").isNotNull(), t_two_sided_p("t", "df")))


# --- visit panel ----------------------------------------------------------------------------------


def pairs_from_visits(visits: DataFrame) -> DataFrame:
    """Each visit paired with the restaurant's next visit by date.

    Visits are unique per (restaurant, date), so one restaurant's window
    holds at most one row per calendar day, however many rows it has.
    """
    w = Window.partitionBy("restaurant_id").orderBy("inspection_date")
    nxt = visits.select(
        "restaurant_id",
        "inspection_date",
        "borough",
        F.col("score").alias("prior_score"),
        F.lead("inspection_date").over(w).alias("next_date"),
        F.lead("score").over(w).alias("next_score"),
    ).where(F.col("next_date").isNotNull())
    return nxt.select(
        "restaurant_id",
        "inspection_date",
        "borough",
        "prior_score",
        grade_band("prior_score").alias("prior_grade"),
        "next_date",
        "next_score",
        grade_band("next_score").alias("next_grade"),
        (F.col("next_score") - F.col("prior_score")).alias("change"),
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs_from_visits(cohort_initial_visits(spark, data_dir))


def consecutive_visit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each initial visit with the restaurant's next initial visit: scores, grades, change."""
    return _pairs(spark, data_dir).drop("borough")


def grade_trajectory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the next score moves, by the grade of the previous visit."""
    p = _pairs(spark, data_dir)
    ch = F.col("change").cast("double")
    out = p.groupBy("prior_grade").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(ch).alias("mean_change"),
        F.stddev_samp(ch).alias("_sd"),
        F.median(F.col("next_score").cast("double")).alias("median_next"),
        F.mode("next_score", True).cast("int").alias("mode_next"),
        F.avg((F.col("next_grade") == "A").cast("double")).alias("p_next_a"),
    )
    half = F.when(F.col("n") > 1, 1.96 * F.col("_sd") / F.sqrt(F.col("n")))
    return out.select(
        "prior_grade", "n", "mean_change", (F.col("mean_change") - half).alias("ci_low"), (F.col("mean_change") + half).alias("ci_high"), "median_next", "mode_next", "p_next_a"
    )


def trajectory_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled and Welch t-tests of the change after a B or C against the change after an A."""
    return inference.ttest_two_sample(_pairs(spark, data_dir), "change", "prior_grade", "A", ["B", "C"])


def follow_up_lags(visits: DataFrame, min_score: int = A_CUTOFF + 1, word: str = "Re-inspection") -> DataFrame:
    """Initial visits scoring ``min_score`` or more with the days until their re-inspection.

    The re-inspection is the restaurant's first later visit whose type
    contains ``word``, if it comes before the restaurant's next initial
    visit; otherwise ``lag_days`` is NULL.  Both look-aheads share one window
    partitioned by restaurant, which holds at most one row per calendar day.
    """
    w = Window.partitionBy("restaurant_id").orderBy("inspection_date").rowsBetween(1, Window.unboundedFollowing)
    is_re = F.coalesce(F.col("inspection_type").contains(word), F.lit(False))
    ahead = visits.select(
        "restaurant_id",
        "inspection_date",
        "borough",
        "score",
        is_initial().alias("_initial"),
        F.min(F.when(is_initial(), F.col("inspection_date"))).over(w).alias("_next_initial"),
        F.min(F.when(is_re, F.col("inspection_date"))).over(w).alias("_next_re"),
    )
    due = ahead.where(F.col("_initial") & (F.col("score") >= min_score))
    followed = F.col("_next_re").isNotNull() & (F.col("_next_initial").isNull() | (F.col("_next_re") < F.col("_next_initial")))
    return due.select(
        "restaurant_id",
        "inspection_date",
        "borough",
        "score",
        grade_band("score").alias("grade"),
        F.when(followed, F.col("_next_re")).alias("reinspection_date"),
        F.when(followed, F.datediff(F.col("_next_re"), F.col("inspection_date"))).alias("lag_days"),
    )


def reinspection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from an initial visit scoring 14 or more to its re-inspection, by borough and grade band.

    Visits are collapsed from all cohort rows (initial and re-inspection);
    lags are counted per (borough, grade, lag) first, so the exact median
    and the mean come from that small table.
    """
    visits = collapse_visits(cohort(spark, data_dir), cols=("score", "borough", "inspection_type"))
    lags = follow_up_lags(visits)
    counts = lags.groupBy("borough", "grade", "lag_days").agg(F.count(F.lit(1)).alias("n"))
    lag = F.col("lag_days").cast("double")
    out = counts.groupBy("borough", "grade").agg(
        F.sum("n").cast("bigint").alias("n_visits"),
        F.coalesce(F.sum(F.when(lag.isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_reinspected"),
        F.sum(lag * F.col("n")).alias("_s"),
        F.percentile(lag, F.lit(0.5), F.col("n")).alias("median_lag_days"),
        F.min(lag).alias("min_lag_days"),
        F.max(lag).alias("max_lag_days"),
    )
    return out.select(
        "borough",
        "grade",
        "n_visits",
        "n_reinspected",
        (F.col("n_reinspected") / F.col("n_visits")).alias("share_reinspected"),
        F.when(F.col("n_reinspected") > 0, F.col("_s") / F.col("n_reinspected")).alias("mean_lag_days"),
        "median_lag_days",
        "min_lag_days",
        "max_lag_days",
    )


def score_change_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and interval of the score change at the next initial visit, by borough and prior grade."""
    p = _pairs(spark, data_dir)
    ch = F.col("change").cast("double")
    out = p.groupBy("borough", "prior_grade").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(ch).alias("mean_change"),
        F.median(ch).alias("median_change"),
        F.stddev_samp(ch).alias("_sd"),
    )
    half = F.when(F.col("n") > 1, 1.96 * F.col("_sd") / F.sqrt(F.col("n")))
    return out.select(
        "borough", "prior_grade", "n", "mean_change", "median_change",
        (F.col("mean_change") - half).alias("ci_low"), (F.col("mean_change") + half).alias("ci_high"),
    )


def prior_score_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an A at the next initial inspection from the previous score."""
    p = _pairs(spark, data_dir)
    return p.select(
        "restaurant_id",
        "inspection_date",
        "borough",
        (F.col("next_score") <= 13).cast("int").alias("label"),
        (-F.col("prior_score")).cast("double").alias("score"),
        (F.col("prior_score") <= 13).cast("int").alias("predicted"),
    )


def accuracy_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct next-visit predictions per borough."""
    return accuracy(prior_score_predictions(spark, data_dir), "label", "predicted", ["borough"])


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the next-visit predictions."""
    return confusion(prior_score_predictions(spark, data_dir), "label", "predicted")


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the next-visit prediction scores."""
    return roc(prior_score_predictions(spark, data_dir), "label", "score")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the next-visit prediction scores."""
    return auc(prior_score_predictions(spark, data_dir), "label", "score")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the more common next-visit label."""
    return majority(prior_score_predictions(spark, data_dir), "label")


# --- linear models --------------------------------------------------------------------------------


def _ols_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_initial_visits(spark, data_dir).withColumn("year_c", F.col("year") - 2015)


def _ols_fit(spark: SparkSession, data_dir: str):
    return linear.fit_ols(_ols_visits(spark, data_dir), "score", ["borough", "hypercategory"], ["year_c"], {"borough": "Bronx", "hypercategory": "African"})


def ols_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of initial-visit score on borough, cuisine group and year - 2015."""
    rows = linear.coefficient_rows(_ols_fit(spark, data_dir))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, p_value double, ci_low double, ci_high double")


def ols_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, parameters, residual df, residual sum of squares and R squared of that OLS."""
    fit = _ols_fit(spark, data_dir)
    r2 = 1 - fit.rss / fit.tss if fit.tss > 0 else None
    return spark.createDataFrame([(fit.n, fit.p, fit.df_resid, fit.rss, r2)], "n bigint, n_params int, df_resid bigint, rss double, r2 double")


def score_context_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial-visit score on exact date, area earnings and population, borough and cuisine group.

    Standard errors are clustered by restaurant, whose visits resemble each other.
    """
    years = F.datediff("inspection_date", F.lit("2015-01-01").cast("date")) / 365.25
    visits = materialize(initial_visits(cohort(spark, data_dir)).select("restaurant_id", "score", "borough", "hypercategory", years.alias("years"), "mdewrke", "pop_1e"))
    rows = linear.clustered_coefficients(visits, "score", ["borough", "hypercategory"], ["years", "mdewrke", "pop_1e"], "restaurant_id")
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, p_value double, ci_low double, ci_high double")


def interaction_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-factorial OLS of score on borough and cuisine group, Staten Island included."""
    rows = cohort(spark, data_dir, boroughs=(*COHORT_BOROUGHS, "Staten Island"))
    fit = linear.fit_ols(rows, "score", ["borough", "hypercategory"], interactions=[("borough", "hypercategory")])
    out = [(r["term"], r["estimate"], r["std_error"]) for r in linear.coefficient_rows(fit, with_tests=False)]
    return spark.createDataFrame(out, "term string, estimate double, std_error double")


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values and residuals of score ~ borough + cuisine group on the 3,000-row sample.

    The sample is read by the cell table and again for the fitted values, so
    it is checkpointed once (it holds at most the sample size in rows).
    """
    sample = materialize(sample_rows(spark, data_dir))
    cells = linear.cell_table(sample, "score", ["borough", "hypercategory"])
    design = linear.make_design(cells, ["borough", "hypercategory"])
    fit = linear.solve(linear.normal_equations(cells, design))
    fitted = linear.prediction(fit, design)
    return sample.select("row_id", "nta2020", "score", fitted.alias("fitted")).withColumn("residual", F.col("score") - F.col("fitted"))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal quantile-quantile points of the sample model's residuals with a reference line.

    The residual table (one row per sampled row) is ranked, counted and fitted
    against, so it is checkpointed once rather than recomputed for each.
    """
    res = materialize(residual_diagnostics(spark, data_dir)).withColumn("_one", F.lit(1))
    ranked = running_totals(res, [F.col("residual"), F.col("row_id"), F.col("nta2020").asc_nulls_first()], ["_one"], order_col="residual")
    n = res.agg(F.count(F.lit(1)).cast("double").alias("_n"))
    r = with_constants(ranked.select(F.col("below__one") + 1, "residual").toDF("i", "sample"), n)
    m = (
        F.when(F.col("i") == 1, 1 - F.pow(F.lit(0.5), 1 / F.col("_n")))
        .when(F.col("i") == F.col("_n"), F.pow(F.lit(0.5), 1 / F.col("_n")))
        .otherwise((F.col("i") - 0.3175) / (F.col("_n") + 0.365))
    )
    pts = r.select(F.col("i").cast("int"), normal_quantile(m).alias("theoretical"), "sample")
    line = pts.agg(F.regr_slope("sample", "theoretical").alias("_b"), F.regr_intercept("sample", "theoretical").alias("_a"))
    return with_constants(pts, line).select("i", "theoretical", "sample", (F.col("_a") + F.col("_b") * F.col("theoretical")).alias("line_value"))

