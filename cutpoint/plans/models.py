"""Prediction jobs: splits, feature tables and classifiers of the pass label.

All splits are reproducible seeded-hash selections (see
:mod:`cutpoint.operators.sampling`).  Models are fitted and scored on counts of
distinct rows (see :mod:`cutpoint.operators.classify`).

A model table is read several times: class counts and thresholds for the
split, then the counts.  So its few columns are stored in the shared
folder as soon as it is built: later passes read those files instead of
re-running the enrichment, and a lost executor costs a re-read, not a re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutpoint.operators import classify, sampling
from cutpoint.operators.collapse import first_non_null, order_key
from cutpoint.operators.features import factor_levels, indicator_columns, long_format
from cutpoint.operators.metrics import confusion_counts, majority_baseline, roc_points
from cutpoint.operators.ranking import running_totals
from cutpoint.plans.cohort import A_CUTOFF, cohort, cohort_initial_visits, initial_visits, is_initial
from cutpoint.sources.shared import materialize, store

# Years of visits used by the visit models, and the recent window of the model comparison.
MODEL_YEARS = (2015, 2025)
RECENT_YEARS = (2022, 2025)
VISIT_CATEGORICAL = ("borough", "hypercategory")
VISIT_NUMERIC = ("mdewrke", "pop_1e", "year")


def visit_key(restaurant: str = "restaurant_id", date: str = "inspection_date") -> Column:
    """Text key of a visit: restaurant id, '|', date as yyyy-mm-dd."""
    return F.concat(F.col(restaurant).cast("string"), F.lit("|"), F.date_format(F.col(date), "yyyy-MM-dd"))


def model_visits(spark: SparkSession, data_dir: str, years: tuple[int, int] = MODEL_YEARS) -> DataFrame:
    """Initial visits of the given years with area data, their label and 80/20 stratified split."""
    visits = cohort_initial_visits(spark, data_dir, keep_copies=True)
    visits = visits.where(F.col("year").between(*years) & F.col("mdewrke").isNotNull() & F.col("pop_1e").isNotNull())
    visits = store(visits.select("restaurant_id", "inspection_date", *VISIT_CATEGORICAL, *VISIT_NUMERIC, F.col("grade_binary").alias("label")))
    return sampling.stratified_split(visits, "label", visit_key(), tag="42")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split of model visits, stratified by the pass label."""
    return model_visits(spark, data_dir).select("restaurant_id", "inspection_date", "label", "is_test")


def group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split of cohort restaurants; a restaurant is wholly on one side."""
    return sampling.group_split(cohort(spark, data_dir), "restaurant_id", tag="62")


def one_hot_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of borough and cuisine group for every model visit (levels before the split)."""
    visits = model_visits(spark, data_dir)
    ind = indicator_columns(factor_levels(visits, list(VISIT_CATEGORICAL)))
    wide = visits.select("restaurant_id", "inspection_date", *[e.alias(n) for n, e in ind])
    return long_format(wide, ["restaurant_id", "inspection_date"], [n for n, _ in ind], "int")


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model feature scaled with training-visit mean and population SD."""
    visits = model_visits(spark, data_dir)
    design = classify.encode(visits, ["restaurant_id", "inspection_date"], "label", VISIT_CATEGORICAL, VISIT_NUMERIC)
    scaled = classify.standardized(design, classify.training_scaling(_counted_visits(visits)))
    return long_format(scaled.table.select(*design.keys, "is_test", *design.features), [*design.keys, "is_test"], design.features).select(
        "restaurant_id", "inspection_date", "feature", "value", "is_test"
    )


def training_table(design: classify.DesignTable, splits: tuple[str, ...] = ("is_test",)) -> DataFrame:
    """A design table in long form: keys, label, split flags, then one row per feature.

    Values are as encoded (indicators and raw numeric values, before
    standardisation), so the table is what the model is trained and tested on.
    """
    table = design.table.withColumn("label", F.col("label").cast("int"))
    return long_format(table, [*design.keys, "label", *splits], design.features)


def _counted(rows: DataFrame, categorical: tuple[str, ...], numeric: tuple[str, ...]) -> classify.DesignTable:
    """Counts of the distinct rows of a model table, encoded."""
    return classify.encode(classify.count_rows(rows, [*categorical, *numeric]), [], "label", categorical, numeric, weight="weight")


def _counted_visits(visits: DataFrame) -> classify.DesignTable:
    return _counted(visits, VISIT_CATEGORICAL, VISIT_NUMERIC)


def pre_inspection_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table of the pre-inspection model: per visit, label, split and every feature value."""
    visits = model_visits(spark, data_dir)
    return training_table(classify.encode(visits, ["restaurant_id", "inspection_date"], "label", VISIT_CATEGORICAL, VISIT_NUMERIC))


def pre_inspection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge logistic P(A) per test visit from borough, cuisine group, area and year."""
    visits = model_visits(spark, data_dir)
    design = _counted_visits(visits)
    _, pred, _ = classify.fit_logistic(design, "l2", 1.0, score=design.encode_rows(visits, ["restaurant_id", "inspection_date"], "label"))
    return pred.select("restaurant_id", "inspection_date", "label", "p_pass", "predicted")


def _all_agree(training: DataFrame) -> bool:
    """Whether fewer than two labels occur."""
    return training.select("label").distinct().count() < 2


def next_visit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants by the chance that their next initial visit misses an A.

    A ridge logistic regression learns from every visit that another one
    followed, and is applied to each restaurant's latest visit.
    """
    visits = initial_visits(cohort(spark, data_dir)).where(F.col("mdewrke").isNotNull() & F.col("pop_1e").isNotNull())
    w = Window.partitionBy("restaurant_id").orderBy("inspection_date")
    following = F.lead("score").over(w)
    visits = materialize(visits.select(
        "restaurant_id", "inspection_date", "score", "borough", "hypercategory", "mdewrke", "pop_1e",
        (F.row_number().over(w) - 1).cast("bigint").alias("n_before"), (following <= A_CUTOFF).cast("int").alias("label"), following.isNull().alias("is_test"),
    ))
    numeric = ("score", "n_before", "mdewrke", "pop_1e")
    latest = visits.where("is_test").withColumns({"last_score": F.col("score"), "n_visits": F.col("n_before") + 1})
    keys = ["restaurant_id", "inspection_date", "last_score", "n_visits"]
    if _all_agree(visits.where("not is_test")):
        scored, order = latest.select(*keys, F.lit(None).cast("double").alias("p_fail")), "restaurant_id"
    else:
        design = _counted(visits, VISIT_CATEGORICAL, numeric)
        _, pred, _ = classify.fit_logistic(design, "l2", 1.0, score=design.encode_rows(latest, keys, "label"))
        scored, order = pred.select(*keys, (1 - F.col("p_pass")).alias("p_fail")), "safety"
    scored = materialize(scored).withColumns({"safety": -F.col("p_fail"), "_one": F.lit(1)})
    ranked = running_totals(scored, [F.col("safety"), F.col("restaurant_id")], ["_one"], order_col=order)
    return ranked.select(*keys, "p_fail", (F.col("below__one") + 1).alias("rank"))


def model_comparison(spark: SparkSession, data_dir: str, trees: int = 200) -> DataFrame:
    """Ridge logistic, random forest and gradient boosting against the majority baseline, 2022-2025."""
    preds, test_rows = _comparison_predictions(spark, data_dir, trees)
    results = [classify.evaluate(p).select(F.lit(name).alias("model"), "n_test", "accuracy", "auc") for name, p in preds.items()]
    base = majority_baseline(test_rows, "label", "weight")
    results.append(base.select(F.lit("baseline").alias("model"), F.col("n").alias("n_test"), "accuracy", "auc"))
    return _union(results)


def _recent_visits(spark: SparkSession, data_dir: str) -> classify.DesignTable:
    return _counted_visits(model_visits(spark, data_dir).where(F.col("year").between(*RECENT_YEARS)))


def _comparison_predictions(spark: SparkSession, data_dir: str, trees: int = 200):
    """Test predictions of the three compared models and the test rows, as counts."""
    design = _recent_visits(spark, data_dir)
    _, pred, _ = classify.fit_logistic(design, "l2", 1.0)
    cells = materialize(classify.assemble(design))  # trees pass over them again and again
    test = cells.where(F.col("is_test"))
    pred_rf = classify.random_forest(cells, trees).predictions(test)
    _, pred_gb = classify.fit_predict(cells, classify.gradient_boosting(trees=trees), [])
    return {"logistic": pred, "random_forest": pred_rf, "gradient_boosting": pred_gb}, test


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def model_confusion_counts(spark: SparkSession, data_dir: str, trees: int = 200) -> DataFrame:
    """Confusion counts (tn, fp, fn, tp) of each compared model on the test visits."""
    preds, _ = _comparison_predictions(spark, data_dir, trees)
    return _union([confusion_counts(p, "label", "predicted", "weight").select(F.lit(name).alias("model"), "*") for name, p in preds.items()])


def model_roc_points(spark: SparkSession, data_dir: str, trees: int = 200) -> DataFrame:
    """ROC curve of each compared model's P(A) on the test visits, collinear points dropped."""
    preds, _ = _comparison_predictions(spark, data_dir, trees)
    return _union([roc_points(p, "label", "p_pass", weight="weight").select(F.lit(name).alias("model"), "*") for name, p in preds.items()])


def forest_feature_importances(spark: SparkSession, data_dir: str, k: int = 15, trees: int = 200) -> DataFrame:
    """Top k features of the comparison's random forest by normalised impurity decrease."""
    design = _recent_visits(spark, data_dir)
    imp = classify.random_forest(classify.assemble(design), trees).importances()
    pairs = sorted(zip(design.features, [float(v) for v in imp]), key=lambda p: (-p[1], p[0]))[:k]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(pairs)], "rank int, feature string, importance double")


# --- violation-row models -------------------------------------------------------------------------


def _row_split(rows: DataFrame, tag: str) -> DataFrame:
    return sampling.stratified_split(
        rows, "label", F.col("row_id").cast("string"), tag=tag, tiebreak=[F.col("row_id"), F.col("nta2020")]
    )


def violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial-inspection cohort rows with a category and area data, split 80/20 by H('42', row_id)."""
    rows = cohort(spark, data_dir).where(
        is_initial() & F.col("violation_category").isNotNull() & F.col("mdewrke").isNotNull() & F.col("pop_1e").isNotNull()
    )
    columns = ("row_id", "nta2020", *VIOLATION_CATEGORICAL, *VIOLATION_NUMERIC)
    return _row_split(store(rows.select(*columns, F.col("grade_binary").alias("label"))), "42")


VIOLATION_CATEGORICAL = ("violation_category", "borough", "hypercategory")
VIOLATION_NUMERIC = ("mdewrke", "pop_1e")


def _counted_violations(spark: SparkSession, data_dir: str) -> classify.DesignTable:
    return _counted(violation_rows(spark, data_dir), VIOLATION_CATEGORICAL, VIOLATION_NUMERIC)


def violation_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table of the violation model: per violation row, label, split and every feature value."""
    rows = violation_rows(spark, data_dir)
    return training_table(classify.encode(rows, ["row_id", "nta2020"], "label", VIOLATION_CATEGORICAL, VIOLATION_NUMERIC))


def violation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge logistic of the pass label on violation category, place and cuisine: test metrics."""
    design = _counted_violations(spark, data_dir)
    _, pred, n_train = classify.fit_logistic(design, "l2", 1.0)
    ev = classify.evaluate(pred)
    return ev.select(F.lit(n_train).cast("bigint").alias("n_train"), F.col("n_test").cast("bigint"), "accuracy", "auc")


def violation_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the violation model's P(A) on its test rows, collinear points dropped."""
    _, pred, _ = classify.fit_logistic(_counted_violations(spark, data_dir), "l2", 1.0)
    return roc_points(pred, "label", "p_pass", weight="weight")


def violation_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised ridge coefficients of the violation categories, ranked by magnitude."""
    design = _counted_violations(spark, data_dir)
    model, _, _ = classify.fit_logistic(design, "l2", 1.0)
    prefix = "violation_category_"
    coefs = [(f[len(prefix):], c) for f, c in classify.coefficient_table(model, design.features) if f.startswith(prefix)]
    coefs.sort(key=lambda p: (-abs(p[1]), p[0]))
    return spark.createDataFrame(
        [(cat, c, abs(c), i + 1) for i, (cat, c) in enumerate(coefs)], "violation_category string, coefficient double, magnitude double, rank int"
    )


RECORD_CATEGORICAL = ("violation_category", "inspection_type", "borough", "hypercategory")
RECORD_NUMERIC = ("mdewrke", "pop_1e")


def record_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows with category, inspection type and area data; label, both splits."""
    columns = ("row_id", "nta2020", "restaurant_id", *RECORD_CATEGORICAL, *RECORD_NUMERIC)
    rows = store(cohort(spark, data_dir).select(*columns, F.col("grade_binary").alias("label")))
    model_rows = rows.where(
        F.col("violation_category").isNotNull() & F.col("inspection_type").isNotNull() & F.col("mdewrke").isNotNull() & F.col("pop_1e").isNotNull()
    )
    strat = _row_split(model_rows, "62").withColumnRenamed("is_test", "is_test_stratified")
    return sampling.group_split(rows, "restaurant_id", tag="62", rows=strat).withColumnRenamed("is_test", "is_test_grouped")


def record_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table of the record model: per violation row, label, both split flags and every feature value."""
    rows = record_rows(spark, data_dir)
    design = classify.encode(rows, ["row_id", "nta2020", "is_test_grouped"], "label", RECORD_CATEGORICAL, RECORD_NUMERIC, split="is_test_stratified")
    table = design.table.withColumnRenamed("is_test", "is_test_stratified")
    keys = ["row_id", "nta2020"]
    out = classify.DesignTable(table.select(*keys, "label", "is_test_stratified", "is_test_grouped", *design.features), design.features, keys, design.encoding)
    return training_table(out, ("is_test_stratified", "is_test_grouped"))


def _record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.count_rows(record_rows(spark, data_dir), [*RECORD_CATEGORICAL, *RECORD_NUMERIC], splits=("is_test_stratified", "is_test_grouped"))


def record_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level against restaurant-grouped split, ridge against lasso: test metrics."""
    counts = _record_counts(spark, data_dir)
    out = None
    for split in ("stratified", "grouped"):
        design = classify.encode(counts, [], "label", RECORD_CATEGORICAL, RECORD_NUMERIC, split=f"is_test_{split}", weight="weight")
        for penalty in ("l2", "l1"):
            _, pred, _ = classify.fit_logistic(design, penalty, 1.0)
            ev = classify.evaluate(pred).select(F.lit(split).alias("split"), F.lit(penalty).alias("penalty"), F.col("n_test").cast("bigint"), "accuracy", "auc")
            out = ev if out is None else out.unionByName(ev)
    return out


# Feature blocks dropped by each ablation variant.
ABLATIONS = {
    "full": (),
    "no_area": ("mdewrke", "pop_1e"),
    "no_violation": ("violation_category",),
    "no_type": ("inspection_type",),
    "no_violation_type": ("violation_category", "inspection_type"),
}


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the ridge record model refitted without each feature block."""
    counts = _record_counts(spark, data_dir)
    out = None
    for variant, dropped in ABLATIONS.items():
        cats = [c for c in RECORD_CATEGORICAL if c not in dropped]
        nums = [c for c in RECORD_NUMERIC if c not in dropped]
        kept = classify.count_rows(counts, [*cats, *nums], splits=("is_test_stratified",), weight="weight")
        design = classify.encode(kept, [], "label", cats, nums, split="is_test_stratified", weight="weight")
        _, pred, _ = classify.fit_logistic(design, "l2", 1.0)
        ev = classify.evaluate(pred).select(F.lit(variant).alias("variant"), F.lit(len(design.features)).cast("int").alias("n_features"), "accuracy", "auc")
        out = ev if out is None else out.unionByName(ev)
    return out


# --- restaurant grain -----------------------------------------------------------------------------


def restaurant_table(rows: DataFrame, cutoff: float = A_CUTOFF) -> DataFrame:
    """One row per restaurant: profile columns and the sorted set of categories ever cited.

    ``rows`` hold each row_id once.  Everything is one pass of partial
    aggregations.
    """
    first = order_key("row_id")
    out = rows.groupBy("restaurant_id").agg(
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.count_distinct("inspection_date").alias("num_inspections"),
        F.count("violation_code").alias("num_violations"),
        first_non_null("borough", first),
        first_non_null("hypercategory", first),
        first_non_null("mdewrke", first),
        first_non_null("pop_1e", first),
        F.sort_array(F.collect_set("violation_category")).alias("cited_categories"),
    )
    return out.withColumn("grade_binary", (F.col("avg_score") <= cutoff).cast("int"))


PROFILE_COLUMNS = ("restaurant_id", "avg_score", "num_inspections", "num_violations", "borough", "hypercategory", "mdewrke", "pop_1e", "grade_binary")


def restaurant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score, visit and violation counts, attributes and pass label per restaurant."""
    return restaurant_table(cohort(spark, data_dir, one_area=True)).select(*PROFILE_COLUMNS)


def restaurant_violation_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ever-cited flag for every restaurant and every violation category of the cohort."""
    # Stored, for the sets also tell which categories there are.
    per = store(cohort(spark, data_dir).groupBy("restaurant_id").agg(F.collect_set("violation_category").alias("_cited")))
    cats = factor_levels(per.select(F.explode("_cited").alias("c")), ["c"])["c"]
    levels = F.array(*[F.lit(c) for c in cats]) if cats else F.array().cast("array<string>")
    out = per.select("restaurant_id", "_cited", F.explode(levels).alias("violation_category"))
    return out.select("restaurant_id", "violation_category", F.array_contains("_cited", F.col("violation_category")).cast("int").alias("cited"))


def restaurant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants with area data: profile plus the categories they were ever cited for."""
    out = restaurant_table(cohort(spark, data_dir, one_area=True)).where(F.col("mdewrke").isNotNull() & F.col("pop_1e").isNotNull())
    return out.select(*PROFILE_COLUMNS, "cited_categories")


# Penalty and C of the restaurant models.
ENTITY_MODELS = (("l2", 1.0), ("l1", 1.0), ("l1", 0.1))


ENTITY_CATEGORICAL = ("borough", "hypercategory")
ENTITY_NUMERIC = ("num_inspections", "num_violations", "mdewrke", "pop_1e")


def _entity_rows(spark: SparkSession, data_dir: str):
    """Split restaurant features and the cited-category indicator columns."""
    feats = materialize(restaurant_features(spark, data_dir).withColumn("label", F.col("grade_binary")))
    feats = sampling.stratified_split(feats, "label", F.col("restaurant_id").cast("string"), tag="62")
    cats = factor_levels(feats.select(F.explode("cited_categories").alias("c")), ["c"])["c"]
    multi_hot = [(f"cited_{c}", F.array_contains("cited_categories", F.lit(c)).cast("int")) for c in cats]
    return feats, multi_hot


def entity_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table of the restaurant model with cited-category indicators: label, split, every feature value."""
    feats, multi_hot = _entity_rows(spark, data_dir)
    return training_table(classify.encode(feats, ["restaurant_id"], "label", ENTITY_CATEGORICAL, ENTITY_NUMERIC, extra=multi_hot))


def entity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant pass label from borough, cuisine, counts and area, optionally cited categories."""
    feats, multi_hot = _entity_rows(spark, data_dir)
    counts = classify.count_rows(feats, [*ENTITY_CATEGORICAL, *ENTITY_NUMERIC, "cited_categories"])
    out = None
    for variant, extra in (("base", []), ("multi_hot", multi_hot)):
        design = classify.encode(counts, [], "label", ENTITY_CATEGORICAL, ENTITY_NUMERIC, extra=extra, weight="weight")
        for penalty, c in ENTITY_MODELS:
            _, pred, _ = classify.fit_logistic(design, penalty, c)
            ev = classify.evaluate(pred).select(
                F.lit(variant).alias("variant"), F.lit(penalty).alias("penalty"), F.lit(c).alias("c"), F.col("n_test").cast("bigint"), "accuracy", "auc"
            )
            out = ev if out is None else out.unionByName(ev)
    return out


__all__ = [
    "visit_key",
    "model_visits",
    "stratified_split",
    "group_split",
    "one_hot_design",
    "standardized_features",
    "training_table",
    "pre_inspection_model_features",
    "pre_inspection_model",
    "model_comparison",
    "forest_feature_importances",
    "violation_rows",
    "violation_model_features",
    "violation_model",
    "violation_coefficients",
    "record_rows",
    "record_model_features",
    "record_model",
    "feature_ablation",
    "restaurant_table",
    "restaurant_profile",
    "restaurant_violation_indicators",
    "restaurant_features",
    "entity_model_features",
    "entity_model",
]
