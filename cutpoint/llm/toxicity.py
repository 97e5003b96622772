"""Toxicity scores by weak supervision.

Many voters look at a document, each through a small lexicon of words or of
word beginnings that occur in toxic documents of every kind.  A generative label model estimates from their votes alone
how accurate each voter is and which voters only repeat one another, and gives
every document of a bounded sample the posterior probability of being toxic.  A
linear classifier trained on those posteriors then scores all documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutpoint.sources.shared import materialize

_WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that serve as patterns, and how often a term must occur to count again.
BEGINNINGS = (4, 5, 7)
TIMES = (2, 3)


def terms_of(text: str | None) -> set[str]:
    """Distinct terms of a text: lower-cased words, beginnings of longer words (``idio*``), and those found repeatedly (``idio*x2``)."""
    words = _WORD.findall(text.lower()) if isinstance(text, str) else []
    found: set[str] = set()
    for mark, terms in (("", words), *(("*", [w[:n] for w in words if len(w) > n]) for n in BEGINNINGS)):
        counts = Counter(terms)
        found.update(t + mark for t in counts)
        found.update(f"{t}{mark}x{k}" for t, n in counts.items() if n > 1 for k in TIMES if n >= k)
    return found


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class (toxic, text) that hold each term, summed over a task's rows."""
    counts = Counter(), Counter()
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts[toxic].update(terms_of(text.as_py()))
    for toxic, own in enumerate(counts):
        yield pa.RecordBatch.from_arrays([pa.array(own.keys(), pa.string()), pa.array([toxic] * len(own), pa.int32()), pa.array(own.values(), pa.int64())], ["term", "toxic", "n"])


def telling_terms(sample: DataFrame, n_toxic: int, n_clean: int, max_terms: int) -> list[str]:
    """Terms at least ten times as common in toxic documents, beyond what chance allows given how many terms were tried."""
    per_class = sample.mapInArrow(_count_terms, "term string, toxic int, n long").groupBy("term")
    counts = per_class.agg(*[F.coalesce(F.sum(F.when(F.col("toxic") == c, F.col("n"))), F.lit(0)).alias(name) for c, name in ((1, "k"), (0, "m"))])
    frequent = materialize(counts.where("k >= 3"))
    k, m, share = F.col("k"), F.col("m"), n_toxic / (n_toxic + n_clean)
    gain = F.log((k + 0.5) / (n_toxic + 1)) - F.log((m + 0.5) / (n_clean + 1))
    surprise = k * F.log(k / (k + m) / share) + F.when(m > 0, m * F.log(m / (k + m) / (1 - share))).otherwise(0)
    found = frequent.where((gain > math.log(10)) & (surprise > math.log(20 * max(frequent.count(), 1))))
    return [r.term for r in found.orderBy((k * gain).desc(), "term").limit(max_terms).collect()]


def _term_matrix(sample: DataFrame, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Class of each document of the sample, and a 0/1 column for every term."""
    place = {t: i for i, t in enumerate(terms)}

    def look(texts: pd.Series) -> pd.Series:
        return pd.Series([[place[t] for t in terms_of(text).intersection(place)] for text in texts])

    rows = sample.select("toxic", F.pandas_udf(look, "array<int>")("text").alias("found")).collect()
    features = np.zeros((len(rows), len(terms)))
    for row, r in enumerate(rows):
        features[row, r.found] = 1
    return np.array([r.toxic for r in rows], bool), features


@dataclass(frozen=True)
class LabelModel:
    """What the votes say about the voters: chance of a vote in toxic and other documents, and each voter's own weight."""

    prior: float
    if_toxic: np.ndarray
    if_clean: np.ndarray
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        fired = np.log(self.if_toxic / self.if_clean) * self.weight
        silent = np.log((1 - self.if_toxic) / (1 - self.if_clean)) * self.weight
        return _sigmoid(math.log(self.prior / (1 - self.prior)) + votes @ fired + (1 - votes) @ silent)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_label_model(votes: np.ndarray, rows: np.ndarray, prior: float, rounds: int = 50) -> LabelModel:
    """Expectation-maximisation over a 0/1 matrix of votes, without labels; ``rows`` weighs its rows.

    Voters that agree within a class more than their accuracies explain share
    one voice: each counts by one over its summed correlation with the others.
    """
    posterior = np.where(votes.any(1), 0.9, 0.01)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        toxic, clean = rows * posterior, rows * (1 - posterior)
        if_toxic = (toxic @ votes + 0.5) / (toxic.sum() + 1)
        if_clean = np.minimum((clean @ votes + 0.05) / (clean.sum() + 1), if_toxic * 0.9)  # a voter speaks for toxicity only
        apart = votes - np.outer(posterior, if_toxic) - np.outer(1 - posterior, if_clean)
        shared = (apart * rows[:, None]).T @ apart
        scale = np.sqrt(np.maximum(np.diag(shared), 1e-9))
        weight = 1 / np.maximum(np.clip(shared / np.outer(scale, scale), 0, 1).sum(1), 1)
        model = LabelModel(prior, if_toxic, if_clean, weight)
        posterior = model.posterior(votes)
    return model


def draw_voters(has_term: np.ndarray, voters: int, least: float = 0.8) -> list[list[int]]:
    """Share out terms among voters so that each voter alone knows most toxic documents.

    ``has_term`` has a row per toxic document and a column per term.  A voter
    takes the unused term that adds most documents until few are left, so kinds
    of documents that share no terms, such as languages, are known to all.
    Once the terms left know less than ``least`` of the documents, no more
    voters are made; the first one always is.
    """
    unused, drawn = np.ones(has_term.shape[1], bool), []
    for _ in range(voters):
        unknown, own = np.ones(len(has_term), bool), []
        while unknown.mean() > 0.02:
            adds = unknown @ has_term * unused
            best = int(adds.argmax())
            if adds[best] < max(2, 0.005 * len(has_term)):
                break
            own.append(best)
            unused[best] = False
            unknown &= has_term[:, best] == 0
        if not own or drawn and unknown.mean() > 1 - least:
            break
        drawn.append(own)
    return drawn


@dataclass(frozen=True)
class Classifier:
    """Linear weights of terms; a document's score is the logistic of the sum over its distinct terms."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        found = terms_of(text).intersection(self.weights)
        return float(_sigmoid(np.float64(self.bias + math.fsum(self.weights[t] for t in found))))


def _train(features: np.ndarray, target: np.ndarray, rows: np.ndarray, ridge: float) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the bias and isn't shrunk."""
    x = np.hstack([features, np.ones((len(features), 1))])
    shrink = np.full(x.shape[1], ridge)
    shrink[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ w)
        gradient = x.T @ (rows * (p - target)) + shrink * w
        step = np.linalg.solve((x * (rows * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x + np.diag(shrink), gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, max_toxic: int = 2000, max_clean: int = 3000, voters: int = 24, max_terms: int = 400, ridge: float = 0.01) -> Classifier:
    """Fit the voters, the label model and the classifier on a bounded sample of labelled rows.

    ``labels`` (doc_id, toxic 0/1) are the rows that may be learned from.  At
    most ``max_toxic`` and ``max_clean`` of them, picked by hash, are read in
    whole texts of ``docs`` (doc_id, text); rows with a missing value are left
    out.  Labels choose the voters' terms and the share of toxic documents; the
    voters' accuracies come from the votes.  Without a labelled toxic and
    a labelled clean document every text scores the known share, or 0.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    sizes = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    prior = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    picked = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for c, n in ((1, max_toxic), (0, max_clean))]
    chosen = picked[0].union(picked[1])  # so few rows that Spark can send them everywhere
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").select("toxic", "text"))
    n_toxic, n_clean = (sample.where(F.col("toxic") == c).count() for c in (1, 0))
    if not n_toxic or not n_clean:
        return Classifier(math.log(max(prior, 1e-6) / max(1 - prior, 1e-6)), {})

    terms = telling_terms(sample, n_toxic, n_clean, max_terms)
    toxic, features = _term_matrix(sample, terms)
    lexicons = draw_voters(features[toxic], voters) if terms else []
    if not lexicons:
        return Classifier(math.log(prior / (1 - prior)), {})
    votes = np.stack([features[:, own].any(1) for own in lexicons], 1).astype(float)
    # The sample holds more toxic documents than the table; weights undo that.
    rows = np.where(toxic, prior / n_toxic, (1 - prior) / n_clean) * len(toxic)
    posterior = fit_label_model(votes, rows, prior).posterior(votes)
    weights = _train(features, posterior, rows, ridge)
    return Classifier(float(weights[-1]), {t: float(w) for t, w in zip(terms, weights)})


def scores(text: str, classifier: Classifier) -> Column:
    """Score from 0 to 1 of each whole text; a missing or empty text has the score of no evidence."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([classifier.score(t) for t in texts], dtype="float64")

    return F.pandas_udf(score, "double")(F.col(text))


def keep_civil(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that score below ``threshold``."""
    return docs.where(scores("text", fit(docs, labels)) < threshold)
