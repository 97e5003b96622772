"""Training tables of the model jobs against the tables they are built from."""

from pyspark.sql import functions as F

from cutpoint.plans import models


def test_visit_training_table_matches_split_and_levels(spark, sf001):
    feats = models.pre_inspection_model_features(spark, sf001)
    split = models.stratified_split(spark, sf001)
    keys = ["restaurant_id", "inspection_date"]
    per_visit = feats.groupBy(*keys, "label", "is_test").agg(F.count(F.lit(1)).alias("k"), F.sum(F.when(F.col("feature").startswith("borough_"), F.col("value"))).alias("b"))
    assert per_visit.select("k").distinct().count() == 1
    assert per_visit.where(F.col("b") > 1).count() == 0
    assert per_visit.count() == split.count()
    assert per_visit.select(*keys, "label", "is_test").exceptAll(split.select(*keys, "label", "is_test")).count() == 0
    names = {r.feature for r in feats.select("feature").distinct().collect()}
    assert {"mdewrke", "pop_1e", "year"} <= names
    assert not any(n == "borough_Bronx" for n in names)
    ind = feats.where(F.col("feature").startswith("borough_") | F.col("feature").startswith("hypercategory_"))
    assert ind.where(~F.col("value").isin(0.0, 1.0)).count() == 0


def test_entity_training_table_indicators_match_cited_sets(spark, sf001):
    feats = models.entity_model_features(spark, sf001)
    cited = {r.restaurant_id: set(r.cited_categories) for r in models.restaurant_features(spark, sf001).collect()}
    got: dict = {}
    for r in feats.where(F.col("feature").startswith("cited_")).collect():
        got.setdefault(r.restaurant_id, set())
        if r.value == 1.0:
            got[r.restaurant_id].add(r.feature[len("cited_"):])
    assert got.keys() == cited.keys()
    assert all(got[k] == cited[k] for k in cited)


def test_record_training_table_grouped_split_keeps_restaurants_whole(spark, sf001):
    feats = models.record_model_features(spark, sf001)
    rows = models.record_rows(spark, sf001)
    sides = rows.groupBy("restaurant_id").agg(F.count_distinct("is_test_grouped").alias("s"))
    assert sides.where(F.col("s") > 1).count() == 0
    n_rows = feats.select("row_id", "nta2020").distinct().count()
    assert n_rows == rows.count()
    assert set(feats.columns) == {"row_id", "nta2020", "label", "is_test_stratified", "is_test_grouped", "feature", "value"}


def test_violation_indicators_match_brute_force(spark, sf001):
    from cutpoint.plans import models
    from cutpoint.plans.cohort import cohort

    rows = cohort(spark, sf001).select("restaurant_id", "violation_category").collect()
    cited = {}
    for r in rows:
        cited.setdefault(r.restaurant_id, set())
        if r.violation_category is not None:
            cited[r.restaurant_id].add(r.violation_category)
    levels = sorted(set().union(*cited.values()))
    want = sorted((rid, c, int(c in cats)) for rid, cats in cited.items() for c in levels)
    got = sorted(tuple(r) for r in models.restaurant_violation_indicators(spark, sf001).collect())
    assert got == want
