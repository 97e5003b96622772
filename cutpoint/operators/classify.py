"""Binary classifiers on MLlib: penalised logistic regression and tree ensembles.

The logistic regression minimises the training log loss summed over rows
plus ``|w|^2 / (2C)`` (ridge) or ``|w|_1 / C`` (lasso), intercept not
penalised.  MLlib minimises the mean log loss plus ``regParam`` times the
penalty, so ``regParam = 1 / (C n_train)`` gives the same optimum; features
are standardised beforehand with training statistics, so MLlib's own
standardisation is off.

Models do not iterate over rows.  The summed log loss of ``k`` identical rows is
``k`` times the loss of one, so :func:`count_rows` reduces a model table to its
distinct (raw columns, label, split) combinations and their counts, and
checkpoints those.  Encoding, scaling, fitting and scoring all read that narrow
table: no wide table of indicators is ever written, and factors, area
attributes and calendar years take so few distinct values that every pass reads
a table bounded by their levels, not by the data.  A combination shared by a
third of all rows is one partial count before the shuffle.

Each tree of a random forest learns from rows drawn with replacement.  A row is
drawn a Poisson number of times with mean 1, so ``k`` identical rows together
are drawn a Poisson number of times with mean ``k``: the draws of every tree are
new counts of the same distinct rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutpoint.operators.features import Scaling, factor_levels, fit_scaling, indicator_columns
from cutpoint.operators.joins import with_constants
from cutpoint.operators.metrics import roc_auc
from cutpoint.sources.shared import materialize


@dataclass
class DesignTable:
    """A model table: keys, label, split flag, ``weight`` (rows that each row stands for) and encoded feature columns."""

    table: DataFrame
    features: list[str]
    keys: list[str]
    encoding: list[tuple[str, Column]]

    def encode_rows(self, df: DataFrame, keys: Sequence[str], label: str, split: str = "is_test", weight: str | None = None) -> DesignTable:
        """Other rows of the same raw columns in this design's encoding."""
        return _encoded(df, keys, label, self.encoding, split, weight)


def count_rows(df: DataFrame, columns: Sequence[str], label: str = "label", splits: Sequence[str] = ("is_test",), weight: str | None = None) -> DataFrame:
    """One row per distinct combination of the columns, label and split flags, with its number of rows as ``weight``.

    Counts can be counted again by fewer columns: ``weight`` names the column with
    the number of rows that each row of ``df`` stands for.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return materialize(df.groupBy(*columns, label, *splits).agg(n.alias("weight")))


def encode(
    df: DataFrame, keys: Sequence[str], label: str, categorical: Sequence[str], numeric: Sequence[str], split: str = "is_test",
    extra: Sequence[tuple[str, Column]] = (), weight: str | None = None,
) -> DesignTable:
    """Indicators ``<col>_<level>`` for every present level but the first, plus numeric columns.

    Levels are taken over all rows (before the split).  ``extra`` adds
    (name, expression) feature columns as given.  Without ``weight`` every row
    counts once.
    """
    encoding = indicator_columns(factor_levels(df, categorical)) + list(extra) + [(c, F.col(c).cast("double")) for c in numeric]
    return _encoded(df, keys, label, encoding, split, weight)


def _encoded(df: DataFrame, keys: Sequence[str], label: str, encoding: list[tuple[str, Column]], split: str, weight: str | None) -> DesignTable:
    table = df.select(
        *keys,
        F.col(label).cast("double").alias("label"),
        F.col(split).alias("is_test"),
        (F.col(weight) if weight else F.lit(1)).cast("bigint").alias("weight"),
        *[expr.alias(name) for name, expr in encoding],
    )
    return DesignTable(table, [name for name, _ in encoding], list(keys), encoding)


def training_scaling(design: DesignTable) -> Scaling:
    """Mean and population SD of every feature over the training rows (SD 0 counts as 1)."""
    return fit_scaling(design.table.where(~F.col("is_test")), design.features, "weight")


def standardized(design: DesignTable, scaling: Scaling | None = None) -> DesignTable:
    """Scale every feature by the training rows' mean and SD, its own unless ``scaling`` is given."""
    scaling = scaling or training_scaling(design)
    table = design.table.select(*design.keys, "label", "is_test", "weight", *scaling.columns(design.features))
    return DesignTable(table, design.features, design.keys, design.encoding)


def assemble(design: DesignTable) -> DataFrame:
    """Keys, label, split flag, weight and a ``features`` vector."""
    assembler = VectorAssembler(inputCols=design.features, outputCol="features", handleInvalid="keep")
    return assembler.transform(design.table).select(*design.keys, "label", "is_test", "weight", "features")


def logistic(penalty: str = "l2", C: float = 1.0, n_train: int = 1, max_iter: int = 300, tol: float = 1e-8) -> LogisticRegression:
    """Logistic regression with the summed-loss penalty of strength 1/C."""
    if penalty not in ("l1", "l2"):
        raise ValueError("penalty is 'l1' or 'l2'")
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=1.0 / (C * max(n_train, 1)),
        elasticNetParam=1.0 if penalty == "l1" else 0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        weightCol="weight",
    )


def _with_draws(cells: DataFrame, trees: int, seed: int) -> DataFrame:
    """Add ``draws``: how often each tree draws one of the ``weight`` rows that a row stands for.

    Draws are seeded by the row's values, so they do not depend on partitioning.
    """

    @F.pandas_udf("array<bigint>")
    def draw(row: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([np.random.default_rng([seed, r % (1 << 64)]).poisson(k, trees) for r, k in zip(row, n)])

    return cells.withColumn("draws", draw(F.xxhash64("features", "label"), F.col("weight")))


@dataclass
class Forest:
    """Fitted trees, which have equal votes."""

    trees: list[RandomForestClassificationModel]

    def importances(self) -> np.ndarray:
        """Impurity decrease of each feature as a share of its tree's, averaged over the trees that split at all."""
        total = np.sum([t.featureImportances.toArray() for t in self.trees], axis=0)
        return total / (total.sum() or 1.0)

    def predictions(self, rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """As :func:`predictions`, stored: once every 40 trees, whose code still compiles as one."""
        rows = rows.select(*keys, "weight", F.col("label").cast("int").alias("label"), "features", F.lit(0.0).alias("_votes"))
        for first in range(0, len(self.trees), 40):
            columns, votes = rows.columns[:-1], F.col("_votes")
            for i, tree in enumerate(self.trees[first : first + 40]):
                rows = tree.transform(rows, {tree.probabilityCol: f"_tree{i}", tree.rawPredictionCol: "", tree.predictionCol: ""})
                votes += vector_to_array(F.col(f"_tree{i}"))[1]
            rows = materialize(rows.select(*columns, votes.alias("_votes")))
        p = F.col("_votes") / len(self.trees)
        return rows.select(*keys, "weight", "label", p.alias("p_pass"), (p > 0.5).cast("int").alias("predicted"))


def random_forest(cells: DataFrame, trees: int = 200, depth: int = 6, seed: int = 42, at_once: int = 8) -> Forest:
    """Bagged Gini trees with a square-root feature subset per split, fitted on the training rows of assembled counts.

    Every tree is a job of its own on the counts that it drew; ``at_once`` of them run together.
    """
    drawn = materialize(_with_draws(cells.where(~F.col("is_test")), trees, seed))
    n = [F.col("draws")[i] for i in range(trees)]
    any_drawn = drawn.agg(F.array(*[F.max(c) > 0 for c in n])).first()[0]
    both = {"ml_attr": {"type": "nominal", "name": "label", "vals": ["0", "1"]}}  # a draw may lack a label

    def fit(i: int) -> RandomForestClassificationModel:
        weight = n[i] if any_drawn[i] else F.col("weight")  # a handful of rows can all stay undrawn
        rows = drawn.select("features", F.col("label").alias("label", metadata=both), weight.alias("weight")).where("weight > 0")
        return RandomForestClassifier(
            numTrees=1, bootstrap=False, maxDepth=depth, impurity="gini", featureSubsetStrategy="sqrt", seed=seed + i, weightCol="weight"
        ).fit(rows)

    with ThreadPool(at_once) as pool:
        return Forest(pool.map(inheritable_thread_target(cells.sparkSession)(fit), range(trees), chunksize=1))


def gradient_boosting(trees: int = 200, depth: int = 4, rate: float = 0.05, seed: int = 42) -> GBTClassifier:
    """Boosted trees with log loss."""
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=trees, maxDepth=depth, stepSize=rate, lossType="logistic", seed=seed, weightCol="weight")


def predictions(model, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys, weight, label, P(label 1) as ``p_pass`` and the predicted label (1 when p > 0.5) per row."""
    p = vector_to_array(F.col("probability"))[1]
    pred = model.transform(rows)
    return pred.select(*keys, "weight", F.col("label").cast("int").alias("label"), p.alias("p_pass"), (p > 0.5).cast("int").alias("predicted"))


def fit_predict(assembled: DataFrame, estimator, keys: Sequence[str]):
    """Fit on training rows; return (model, test predictions with p_pass and predicted)."""
    model = estimator.fit(assembled.where(~F.col("is_test")))
    return model, predictions(model, assembled.where(F.col("is_test")), keys)


def evaluate(pred: DataFrame) -> DataFrame:
    """n_test, accuracy and AUC (ties count half) of test predictions, each row counted ``weight`` times."""
    n = F.coalesce(F.sum("weight"), F.lit(0))
    acc = pred.agg(n.alias("n_test"), (F.sum(F.when(F.col("label") == F.col("predicted"), F.col("weight")).otherwise(0)) / F.sum("weight")).alias("accuracy"))
    return with_constants(acc, roc_auc(pred, "label", "p_pass", "weight").select("auc"))


def fit_logistic(design: DesignTable, penalty: str = "l2", C: float = 1.0, score: DesignTable | None = None):
    """Standardise and fit a penalised logistic regression; return (model, predictions, n_train).

    Predictions are made for the test rows of ``score``, which has the same
    encoding, or else for those of ``design``.
    """
    scaling = training_scaling(design)
    train = assemble(standardized(design, scaling)).where(~F.col("is_test"))
    n_train = int(design.table.where(~F.col("is_test")).agg(F.sum("weight")).first()[0] or 0)
    model = logistic(penalty, C, n_train).fit(train)
    scored = standardized(score or design, scaling)
    return model, predictions(model, assemble(scored).where(F.col("is_test")), scored.keys), n_train


def coefficient_table(model, features: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, coefficient) pairs of a fitted linear model."""
    return list(zip(features, [float(c) for c in model.coefficients.toArray()]))
