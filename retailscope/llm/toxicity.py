"""Toxic documents and the sentences that make them so.

Only whole documents carry labels, so the model learns by multiple instances: a
document is a bag of sentences, each sentence gets a probability from its words,
and the document's probability is their noisy-or, 1 - prod(1 - p).  One bad
sentence is then enough, and the fitted sentence scores point at it.

Labels without any telling sentence are explained by one leak probability per
document.  A sentence counts only for what its words add to the background.  When a
text is scored, doubts do not add up: sentences that are more likely harmless than not
count as much as the worst of them, however many there are.  So a long text of
harmless sentences stays harmless, and one bad sentence is found in it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.supervision import held_out, sample_texts, training_labels
from retailscope.llm.words import IS_WORD_BYTE, hash_spans, runs, text_bytes

BUCKET_BITS = 18
#: Log-odds of a sentence before its words are read.
BACKGROUND = -9.0
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True

RESULT = "score double, n_offending int, worst_sentence string"


@dataclass
class ToxicityModel:
    """Weights of words, never negative, and the log-odds that a document without telling words is toxic."""

    weights: np.ndarray
    leak: float


def added_odds(raised: np.ndarray) -> np.ndarray:
    """-log(1 - p) of sentences whose words raise the background log-odds by ``raised``; 0 where nothing does."""
    return np.logaddexp(0, BACKGROUND + raised) - np.logaddexp(0, BACKGROUND)


def sentence_words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (sentence number, word bucket) pairs, and where each sentence ends in the bytes."""
    data = text_bytes(text)
    starts, ends = runs(IS_WORD_BYTE[data])
    stops = np.flatnonzero(_ENDS[data])
    sentence = np.searchsorted(stops, starts)
    bucket = hash_spans(data, starts, ends) >> np.uint64(64 - BUCKET_BITS)
    pairs = np.unique((sentence.astype(np.int64) << BUCKET_BITS) | bucket.astype(np.int64))
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1), np.append(stops, len(data))


def telling_words(in_texts: np.ndarray, in_toxic: np.ndarray, share: float, min_documents: int) -> np.ndarray:
    """Which words toxic documents hold more often than chance explains.

    ``share`` of all documents are toxic.  By the Chernoff bound, less than one of all
    tested words passes by chance; frequent words of any text do not pass.
    """
    tested = in_texts >= min_documents
    rate = in_toxic / np.maximum(in_texts, 1)
    divergence = sum(p * np.log(np.maximum(p, 1e-12) / q) for p, q in ((rate, share), (1 - rate, 1 - share)))
    return tested & (rate > share) & (in_texts * divergence > np.log(max(tested.sum(), 1)))


def fit_noisy_or(bags: list[tuple[str, int]], epochs: int = 400, rate: float = 1.0, min_documents: int = 5) -> ToxicityModel:
    """Fit word weights and the leak from document labels by gradient steps on the likelihood.

    Only telling words in at least ``min_documents`` texts get a weight.  Without
    examples of both labels the score is 0.
    """
    texts = {t: y for t, y in bags}
    y = np.array(list(texts.values()), dtype=float)
    weights, leak = np.zeros(1 << BUCKET_BITS), -3.0
    if not (y.any() and (y == 0).any()):
        return ToxicityModel(weights, -50.0)
    in_texts, in_toxic = np.zeros((2, len(weights)), dtype=np.int32)
    sentences, buckets, owners, n = [], [], [], 0
    for i, text in enumerate(texts):
        s, b, _ = sentence_words(text)
        distinct, s = np.unique(s, return_inverse=True)
        sentences.append((s + n).astype(np.int32))
        buckets.append(b.astype(np.int32))
        owners.append(np.full(len(distinct), i))
        b = np.unique(b)
        in_texts[b] += 1
        in_toxic[b] += int(y[i] > 0)
        n += len(distinct)
    telling = telling_words(in_texts, in_toxic, (y > 0).mean(), min_documents)
    for i, b in enumerate(buckets):
        sentences[i], buckets[i] = sentences[i][telling[b]], b[telling[b]]
    row, owner = np.concatenate(sentences).astype(np.intp), np.concatenate(owners)
    used, column = np.unique(np.concatenate(buckets), return_inverse=True)
    del texts, sentences, buckets
    w, squares, leak_squares = np.zeros(len(used)), np.full(len(used), 1e-8), 1e-8
    for _ in range(epochs):
        raised = np.bincount(row, w[column], minlength=n)
        odds = np.logaddexp(0, leak) + np.bincount(owner, added_odds(raised), minlength=len(y))  # -log(1 - P)
        slope = np.where(y > 0, -1 / np.expm1(np.maximum(odds, 1e-9)), 1.0)
        slope = np.clip(slope, -50, 1) / len(y)
        g = slope[owner] / (1 + np.exp(-BACKGROUND - raised))
        gw = np.bincount(column, g[row], minlength=len(used))
        squares += gw**2
        w = np.maximum(w - rate * gw / np.sqrt(squares), 0)
        g_leak = slope.sum() / (1 + np.exp(-leak))
        leak_squares += g_leak**2
        leak -= rate * g_leak / np.sqrt(leak_squares)
    weights[used] = w
    return ToxicityModel(weights, float(leak))


def combined(model: ToxicityModel, odds: np.ndarray, offending: float) -> float:
    """Noisy-or of the leak and the sentences that reach ``offending``; without any, the larger of the leak and the worst sentence."""
    bad = odds[odds >= -np.log1p(-offending)]
    leak = np.logaddexp(0, model.leak)
    return float(-np.expm1(-leak - bad.sum() if len(bad) else -max(leak, odds.max())))


def score_text(model: ToxicityModel, text: str | None, offending: float = 0.5) -> tuple[float, int, str | None]:
    """Score of a text, how many sentences reach ``offending``, and the worst of those."""
    sentence, bucket, ends = sentence_words(text)
    if not len(sentence):
        return 0.0, 0, None
    odds = added_odds(np.bincount(sentence, model.weights[bucket]))
    score = combined(model, odds, offending)
    bad = int((odds >= -np.log1p(-offending)).sum())
    if not bad:
        return score, 0, None
    worst = int(odds.argmax())
    start = ends[worst - 1] + 1 if worst else 0
    raw = text.encode("utf-8", "surrogatepass")[start : ends[worst] + 1]
    return score, bad, raw.decode("utf-8", "replace").strip()


def toxicity_column(model: ToxicityModel, text: str = "text") -> Column:
    """Struct of score, number of offending sentences and the worst sentence, per row."""
    shared = model

    @F.pandas_udf(RESULT)
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([score_text(shared, t) for t in texts], columns=["score", "n_offending", "worst_sentence"])

    return score(F.col(text))


def train_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold."""
    return fit_noisy_or(sample_texts(documents, training_labels(labels, "toxic"), max_rows))


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Toxicity of every row of ``documents``: one result row per input row.

    Null and empty texts score 0.  Columns other than doc_id and text play no part.
    """
    found = toxicity_column(train_toxicity(documents, labels))
    return documents.select("doc_id", held_out("doc_id").alias("held_out"), found.alias("found")).select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= threshold).cast("int").alias("predicted"),
        "found.n_offending",
        "found.worst_sentence",
    )


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that score below ``threshold``, unchanged."""
    model = train_toxicity(documents, labels)
    return documents.filter(toxicity_column(model)["score"] < threshold)
