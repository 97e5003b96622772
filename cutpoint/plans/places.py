"""What the export says about each neighbourhood, and which of its rows the study loses on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutpoint.operators.collapse import first_non_null
from cutpoint.operators.joins import with_constants
from cutpoint.operators.neighbours import with_neighbours
from cutpoint.plans.cohort import A_CUTOFF, COHORT_BOROUGHS, EXCLUDED_GROUPS, is_initial, recode_cuisine
from cutpoint.plans.enrich import DATE_FLOOR, ENRICHED_INSPECTIONS_SQL, area_attributes, enriched_plan, load_tables, typed_rows, valid_row, with_areas, with_category
from cutpoint.sources.shared import materialize, store

# What the jobs return, in DuckDB SQL over views named as the tables; tests compare the jobs with them.
NEIGHBOURHOOD_PROFILE_SQL = f"""
WITH e AS ({ENRICHED_INSPECTIONS_SQL}),
v AS (
    SELECT nta2020, restaurant_id, inspection_date, arg_min(score, row_id) AS score
    FROM e WHERE inspection_type LIKE '%Initial%' AND score IS NOT NULL GROUP BY nta2020, restaurant_id, inspection_date
),
r AS (SELECT nta2020, count(DISTINCT restaurant_id) AS n FROM e GROUP BY nta2020),
g AS (SELECT nta2020, count(*) AS n, avg(score) AS mean_score, avg(CAST(score <= 13 AS INTEGER)) AS a_rate FROM v GROUP BY nta2020),
t AS (
    SELECT nta2020, violation_category, row_number() OVER (PARTITION BY nta2020 ORDER BY count(*) DESC, violation_category) AS place
    FROM e WHERE violation_category IS NOT NULL GROUP BY nta2020, violation_category
)
SELECT s.nta_code, s.nta_name, CAST(d.pop_1e AS DOUBLE) AS pop_1e, CAST(m.mdewrke AS DOUBLE) AS mdewrke, coalesce(r.n, 0) AS n_restaurants,
       1000 * coalesce(r.n, 0) / nullif(CAST(d.pop_1e AS DOUBLE), 0) AS restaurants_per_1000, coalesce(g.n, 0) AS n_visits, g.mean_score, g.a_rate,
       t.violation_category AS top_category
FROM area_shapes s
LEFT JOIN area_demographics d ON d.geo_id = s.nta_code
LEFT JOIN area_economics m ON m.geo_id = s.nta_code
LEFT JOIN r ON r.nta2020 = s.nta_code
LEFT JOIN g ON g.nta2020 = s.nta_code
LEFT JOIN t ON t.nta2020 = s.nta_code AND t.place = 1
"""

COHORT_ATTRITION_SQL = f"""
WITH e AS ({ENRICHED_INSPECTIONS_SQL}),
areas AS (SELECT row_id, bool_or(nta2020 IS NOT NULL) AS located, bool_or(pop_1e IS NOT NULL AND mdewrke IS NOT NULL) AS described, any_value(score) AS score FROM e GROUP BY row_id),
r AS (
    SELECT DISTINCT row_id, camis, boro, cuisine_description, latitude, longitude,
           CASE WHEN regexp_full_match(trim(inspection_date, ' \t\n\r'), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN CAST(try_strptime(trim(inspection_date, ' \t\n\r'), '%m/%d/%Y') AS DATE) END AS d
    FROM inspection_rows
),
o AS (
    SELECT CAST(year(r.d) AS INTEGER) AS year, r.camis,
           CASE WHEN r.d IS NULL THEN 'bad_date' WHEN r.d <= DATE '1990-01-01' THEN 'old_date'
                WHEN coalesce(r.latitude, 0) = 0 OR coalesce(r.longitude, 0) = 0 THEN 'no_coordinates'
                WHEN a.score IS NULL THEN 'no_score'
                WHEN coalesce(r.boro, '') NOT IN ('Bronx', 'Brooklyn', 'Manhattan', 'Queens') THEN 'other_borough'
                WHEN coalesce(g.cuisine_group, 'Dietary Style') IN ('Mixed/Uncategorized', 'Dietary Style') THEN 'other_cuisine'
                WHEN NOT a.located THEN 'no_area' WHEN NOT a.described THEN 'no_area_data' ELSE 'kept' END AS outcome
    FROM r LEFT JOIN areas a ON a.row_id = r.row_id LEFT JOIN cuisine_groups g ON g.cuisine = r.cuisine_description
)
SELECT year, outcome, count(*) AS n_rows, count(DISTINCT camis) AS n_restaurants, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM o GROUP BY year, outcome
"""


def neighbourhood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants, inspection results and leading violation category of every area, beside its population and earnings.

    Areas without restaurants keep their row.
    """
    tables = load_tables(spark, data_dir)
    columns = ("row_id", "restaurant_id", "inspection_date", "inspection_type", "score", "violation_category", "nta2020")
    rows = materialize(enriched_plan(tables, drop=("action", "cuisine", "borough")).select(*columns).where(F.col("nta2020").isNotNull()))

    scored = rows.where(is_initial()).groupBy("nta2020", "restaurant_id", "inspection_date").agg(first_non_null("score", F.col("row_id"))).where("score is not null")
    visits = scored.groupBy("nta2020").agg(
        F.count(F.lit(1)).alias("n_visits"), F.avg("score").alias("mean_score"), F.avg((F.col("score") <= A_CUTOFF).cast("double")).alias("a_rate")
    )
    restaurants = rows.groupBy("nta2020").agg(F.count_distinct("restaurant_id").alias("n_restaurants"))
    cited = rows.where("violation_category is not null").groupBy("nta2020", "violation_category").agg(F.count(F.lit(1)).alias("n"))
    leading = cited.groupBy("nta2020").agg(F.min_by("violation_category", F.struct(-F.col("n"), "violation_category")).alias("top_category"))

    out = area_attributes(tables.shapes, tables.demographics, tables.economics).withColumn("nta2020", F.col("nta_code"))
    for part in (restaurants, visits, leading):
        out = out.join(part, "nta2020", "left")
    out = out.fillna(0, ["n_restaurants", "n_visits"])
    density = F.when(F.col("pop_1e") != 0, 1000 * F.col("n_restaurants") / F.col("pop_1e"))
    return out.select("nta_code", "nta_name", "pop_1e", "mdewrke", "n_restaurants", density.alias("restaurants_per_1000"), "n_visits", "mean_score", "a_rate", "top_category")


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """At which step each year's source rows leave the study: one row per year and outcome.

    Copies of a row count once.  Rows take the first outcome that applies, in
    the order of the study's own steps.
    """
    tables = load_tables(spark, data_dir)
    rows = typed_rows(tables.rows).select("row_id", "restaurant_id", "inspection_date", "latitude", "longitude", "score", "borough", "cuisine").distinct()
    rows = recode_cuisine(with_areas(rows, tables), tables.cuisines)
    date, group = F.col("inspection_date"), F.col("hypercategory")
    outcomes = {
        "bad_date": date.isNull(),
        "old_date": date <= F.lit(DATE_FLOOR).cast("date"),
        "no_coordinates": (F.coalesce("latitude", F.lit(0.0)) == 0) | (F.coalesce("longitude", F.lit(0.0)) == 0),
        "no_score": F.col("score").isNull(),
        "other_borough": ~F.coalesce("borough", F.lit("")).isin(*COHORT_BOROUGHS),
        "other_cuisine": group.isNull() | group.isin(*EXCLUDED_GROUPS),
        "no_area": F.size("areas") == 0,
        "no_area_data": ~F.exists("areas", lambda a: a["pop_1e"].isNotNull() & a["mdewrke"].isNotNull()),
    }
    outcome = F.coalesce(*[F.when(applies, name) for name, applies in outcomes.items()], F.lit("kept"))
    counts = materialize(rows.groupBy(F.year(date).alias("year"), outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("restaurant_id").alias("n_restaurants")))
    years = counts.groupBy(F.col("year").alias("_year")).agg(F.sum("n_rows").alias("_all"))
    out = counts.join(years, F.col("year").eqNullSafe(F.col("_year")))
    return out.select("year", "outcome", "n_rows", "n_restaurants", (F.col("n_rows") / F.col("_all")).alias("share"))


def located_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every restaurant of the cohort: its location on its first row and the categories ever cited there.

    The areas around a location play no part here, so the rows are not joined to them.
    """
    tables = load_tables(spark, data_dir)
    rows = typed_rows(tables.rows).where(valid_row() & F.col("score").isNotNull() & F.col("borough").isin(*COHORT_BOROUGHS))
    rows = recode_cuisine(with_category(rows, tables.codes), tables.cuisines).where(~F.col("hypercategory").isin(*EXCLUDED_GROUPS))
    place = F.min_by(F.struct("latitude", "longitude"), F.col("row_id")).alias("place")
    return rows.groupBy("restaurant_id").agg(place, F.collect_set("violation_category").alias("cited")).select("restaurant_id", "place.*", "cited")


def violation_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Which violation categories cluster in space.

    Per category, the share of a restaurant's ``k`` nearest neighbours cited for
    it: the mean over restaurants cited for it themselves and over the others.
    """
    near = store(with_neighbours(store(located_restaurants(spark, data_dir)), "restaurant_id", "latitude", "longitude", ["cited"], k))
    # All restaurants have equally many neighbours, so whole numbers add up to the means.
    around = F.flatten(F.transform("neighbours", lambda n: n["cited"]))
    seen = near.select("cited", around.alias("around"), F.explode(F.array_distinct(F.concat("cited", around))).alias("violation_category"))
    own = F.array_contains("cited", F.col("violation_category"))
    hits = F.size(F.filter("around", lambda c: c == F.col("violation_category")))
    counts = seen.groupBy("violation_category").agg(F.count_if(own).alias("n_cited"), F.sum(F.when(own, hits).otherwise(0)).alias("_in"), F.sum(F.when(own, 0).otherwise(hits)).alias("_out"))
    sizes = near.agg(F.count(F.lit(1)).alias("_all"), F.max(F.size("neighbours")).alias("_k"))
    out = with_constants(counts, sizes).withColumns({"near_cited": F.expr("try_divide(_in, n_cited * _k)"), "near_uncited": F.expr("try_divide(_out, (_all - n_cited) * _k)")})
    return out.select("violation_category", "n_cited", "near_cited", "near_uncited", F.expr("try_divide(near_cited, near_uncited)").alias("ratio"))
