"""Text quality learned from trusted good documents and unlabelled web text.

Good examples are easy to name, while bad text comes in endless kinds.  The
classifier therefore learns from positives and unlabelled rows alone: with the
share of good text (the class prior) known, the risk on bad text is the risk on
unlabelled text less that of the good part.  Keeping this difference at zero or
more stops the model from overfitting the positives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.supervision import held_out, sample_documents, training_labels
from retailscope.llm.words import IS_WORD_BYTE, hash_spans, runs

_PUNCTUATION = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", dtype=np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised text statistics."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        h = np.tanh(_with_one(np.clip((features - self.mean) / self.scale, -8, 8)) @ self.hidden)
        return 1 / (1 + np.exp(-np.clip(_with_one(h) @ self.out, -40, 40)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def text_statistics(text: str | None) -> np.ndarray:
    """Shape of a text: character classes, word lengths, repetition and punctuation."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    counts = np.bincount(data, minlength=256)
    n = max(1, len(data))
    lower = _LOWER[data]
    starts, ends = runs(IS_WORD_BYTE[lower])
    words = hash_spans(lower, starts, ends)
    n_words = max(1, len(words))
    _, repeats = np.unique(words, return_counts=True)
    same_as_last = (words[1:] == words[:-1]).sum() / n_words
    lengths = ends - starts
    letters = max(1, counts[65:91].sum() + counts[97:123].sum())
    general = [
        counts[65:91].sum() / letters,
        counts[48:58].sum() / n,
        counts[128:].sum() / n,
        (counts[9:14].sum() + counts[32]) / n,
        np.log1p(len(words)),
        lengths.mean() if len(words) else 0,
        lengths.std() if len(words) else 0,
        len(repeats) / n_words**0.9,
        (repeats.max() if len(words) else 0) / n_words,
        same_as_last,
    ]
    marks = counts[_PUNCTUATION] / n_words
    return np.concatenate([general, np.sqrt(marks)])


def fit_nonnegative_pu(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16, steps: int = 1500, rate: float = 0.01, seed: int = 7
) -> QualityModel:
    """Minimise prior * R+(P) + max(0, R-(U) - prior * R-(P)) with the logistic loss.

    While the second part is negative, steps go against it alone, which moves the
    estimate back above zero.
    """
    rng = np.random.default_rng(seed)
    both = np.vstack([positive, unlabelled])
    model = QualityModel(both.mean(axis=0), both.std(axis=0) + 1e-3, rng.normal(0, 0.2, (both.shape[1] + 1, hidden)), np.zeros(hidden + 1))
    p, u = (_with_one(np.clip((x - model.mean) / model.scale, -8, 8)) for x in (positive, unlabelled))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (model.hidden, model.out)]
    for step in range(1, steps + 1):
        a, b = p[rng.integers(0, len(p), 512)], u[rng.integers(0, len(u), 1024)]
        x = np.vstack([a, b])
        h = np.tanh(x @ model.hidden)
        z = np.clip(_with_one(h) @ model.out, -40, 40)
        q = 1 / (1 + np.exp(-z))
        za, zb = z[: len(a)], z[len(a) :]
        negative = np.logaddexp(0, zb).mean() - prior * np.logaddexp(0, za).mean()
        as_negative = np.concatenate([-prior * q[: len(a)] / len(a), q[len(a) :] / len(b)])
        as_positive = np.concatenate([-prior * (1 - q[: len(a)]) / len(a), np.zeros(len(b))])
        slope = as_positive + as_negative if negative >= 0 else -as_negative
        to_hidden = np.outer(slope, model.out[:-1]) * (1 - h**2)
        grads = (x.T @ to_hidden + 1e-4 * model.hidden, _with_one(h).T @ slope + 1e-4 * model.out)
        for w, g, (m, v) in zip((model.hidden, model.out), grads, moments):
            m *= 0.9
            m += 0.1 * g
            v *= 0.999
            v += 0.001 * g**2
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, least_share: float = 0.3) -> float:
    """Share of good rows among unlabelled ones, without any bad example.

    Good rows of both sets score alike, and bad ones score lower.  So above any limit
    the unlabelled share is at least the prior times the positive share, and where no bad row
    is left the two are equal: the smallest ratio over all limits is the prior.  Each half of
    the rows is scored by a model of the other half and compared down to ``least_share`` of its positives.
    Bad rows that score well make the ratio too large, most of all in small samples, so two standard errors are taken off.
    """
    ratios = []
    for half in (0, 1):
        p, u = (x[half::2] if len(x) > 1 else x for x in (positive, unlabelled))
        model = fit_nonnegative_pu(*(x[1 - half :: 2] if len(x) > 1 else x for x in (positive, unlabelled)), 0.5)
        p, u = np.sort(model.scores(p)), np.sort(model.scores(u))
        limits = np.quantile(p, np.linspace(0, 1 - least_share, 100))
        ratios.append((1 - np.searchsorted(u, limits) / len(u)) / (1 - np.searchsorted(p, limits) / len(p)))
    prior = np.mean(ratios, axis=0).min()
    error = np.sqrt(max(prior * (1 - prior), 0) / len(unlabelled))
    return float(np.clip(prior - 2 * error, 0.01, 0.99))


def sample_statistics(documents: DataFrame, ids: DataFrame, max_rows: int) -> np.ndarray:
    """Text statistics of a bounded sample, made where the texts are; these few numbers per text go to the driver."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    rows = sample_documents(documents, ids, max_rows).select("doc_id", statistics("text").alias("x")).toPandas()
    return np.array(rows.sort_values("doc_id")["x"].tolist())


def train_quality(documents: DataFrame, labels: DataFrame, max_positive: int = 8_000, max_unlabelled: int = 8_000) -> QualityModel | None:
    """Fit on bounded samples: trusted positives, and rows of any kind without their labels.

    Only labels of good rows outside the held-out fold are read; the class prior is
    estimated from the two samples.  Returns None if there is no good row.
    """
    good = training_labels(labels, "quality").filter("label = 1")
    anything = documents.filter(F.col("doc_id").isNotNull() & ~held_out("doc_id")).select("doc_id", F.lit(0).alias("label"))
    positive = sample_statistics(documents, good, max_positive)
    unlabelled = sample_statistics(documents, anything, max_unlabelled)
    if not len(positive) or not len(unlabelled):
        return None
    return fit_nonnegative_pu(positive, unlabelled, estimate_prior(positive, unlabelled))


def quality_column(model: QualityModel | None, text: str = "text") -> Column:
    """Probability that each row's text is good; 1 without a model, as nothing speaks against it."""
    shared = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(shared.scores(np.array([text_statistics(t) for t in texts])))

    return F.lit(1.0) if model is None else score(F.col(text))


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Quality of every row of ``documents``: one result row per input row.

    Null texts score as empty ones.  Columns other than doc_id and text play no part.
    """
    score = quality_column(train_quality(documents, labels))
    return documents.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_low_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``documents`` that score ``threshold`` or more, unchanged."""
    model = train_quality(documents, labels)
    return documents.filter(quality_column(model) >= threshold)
