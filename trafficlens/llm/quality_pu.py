"""Text quality learned from trusted documents and unlabelled ones.

Trusted positives and unlabelled web text are enough to fit the classifier:
it minimises the non-negative unbiased risk, for which the share of good
documents among the unlabelled (the class prior) is estimated first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import slices, texts_of

#: Most rows of either kind that are fetched to fit the classifier.
SAMPLE_ROWS = 3000
N_FEATURES = 14
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>{}[]\\^~=+@_"
_STOPS = b".!?"


def text_features(text: bytes | None) -> np.ndarray:
    """Numbers that describe a text's form: length, repetition, symbols, case, lines. Zeros for null."""
    out = np.zeros(N_FEATURES, np.float32)
    text = text or b""
    words, size = text.split(), len(text)
    if not words:
        return out
    n, distinct = len(words), set(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    share = lambda chars: (size - len(text.translate(None, chars))) / size
    repeats = sum(map(bytes.__eq__, words, words[1:])) if n > 1 else 0
    out[:] = (
        min(1.0, np.log1p(n) / 10),
        len(distinct) / n,
        len(distinct) / n**0.8,
        repeats / n,
        share(_SYMBOLS) * 10,
        share(_UPPER),
        share(_DIGITS) * 5,
        share(_STOPS) * 10,
        share(b"!") * 10,
        share(b"|") * 10,
        min(20, size / n) / 20,
        1 - len(set(lines)) / len(lines),
        min(1.0, len(lines) / n),
        max(map(len, words)) / (20 + max(map(len, words))),
    )
    return out


@dataclass(frozen=True)
class QualityModel:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that each row is good."""
        h = np.tanh((features - self.mean) / self.scale @ self.hidden + self.hidden_bias)
        return 1 / (1 + np.exp(-np.clip(h @ self.out + self.out_bias, -30, 30)))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled, from scores of a classifier that tells the two samples apart.

    Above any score lies at least the prior's share of the positives there,
    so each ratio of the two tails bounds the prior from above. Only scores
    that nine tenths of the positives reach are used: higher up, the
    classifier knows its own sample too well.
    """
    cuts = np.quantile(positive, np.linspace(0.0, 0.1, 11))
    ratios = [(unlabelled >= cut).mean() / (positive >= cut).mean() for cut in cuts]
    return float(np.clip(min(ratios), 0.01, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, steps: int = 600, width: int = 12) -> QualityModel:
    """Minimise the non-negative unbiased risk by full-batch Adam.

    Without ``prior``, a first fit at prior one half ranks both samples and
    the prior is estimated from its scores.
    """
    if prior is None:
        first = fit(positive, unlabelled, 0.5, steps // 2, width)
        prior = estimate_prior(first.score(positive), first.score(unlabelled))
    rows = np.concatenate([positive, unlabelled]).astype(np.float64)
    mean, scale = rows.mean(0), rows.std(0) + 1e-3
    x, n = (rows - mean) / scale, len(positive)
    rng = np.random.default_rng(0)
    params = [rng.normal(0, 0.4, (x.shape[1], width)), np.zeros(width), rng.normal(0, 0.4, width), np.zeros(1)]
    first_moment, second_moment = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        h = np.tanh(x @ params[0] + params[1])
        z = np.clip(h @ params[2] + params[3], -30, 30)
        s = 1 / (1 + np.exp(-z))
        negative_part = np.logaddexp(0, z[n:]).mean() - prior * np.logaddexp(0, z[:n]).mean()
        slope = np.empty_like(z)
        if negative_part >= 0:
            slope[:n] = prior * (s[:n] - 1) / n - prior * s[:n] / n
            slope[n:] = s[n:] / len(unlabelled)
        else:  # the estimated risk on negatives can't be below zero: undo what made it so
            slope[:n] = prior * s[:n] / n
            slope[n:] = -s[n:] / len(unlabelled)
        back = slope[:, None] * params[2] * (1 - h * h)
        gradients = [x.T @ back, back.sum(0), h.T @ slope, slope.sum(keepdims=True)]
        for i, g in enumerate(gradients):
            g = g + 1e-4 * params[i]
            first_moment[i] = 0.9 * first_moment[i] + 0.1 * g
            second_moment[i] = 0.999 * second_moment[i] + 0.001 * g * g
            params[i] = params[i] - 0.03 * (first_moment[i] / (1 - 0.9**step)) / (np.sqrt(second_moment[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, params[0], params[1], params[2], float(params[3][0]))


def _features(docs: DataFrame) -> DataFrame:
    """doc_id and features of each document."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("features", T.BinaryType())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t).tobytes() for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(measure, schema)


def _sample(ids: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the ids, chosen by their hash; all where there are no more."""
    total = ids.count()
    share = min(1.0, rows / max(1, total))
    return ids if share == 1 else ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def train_quality_model(docs: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on about ``sample_rows`` of the trusted documents and as many of all documents.

    ``trusted`` holds the doc_id of documents known to be good. None where
    either sample is empty.
    """
    positive = _sample(trusted.select("doc_id").distinct(), sample_rows).withColumn("is_trusted", F.lit(True))
    texts = docs.select("doc_id", "text")
    samples = []
    for part in (texts.join(F.broadcast(positive), "doc_id", "left_semi"), _sample(texts, sample_rows)):
        rows = [np.frombuffer(r.features, np.float32) for r in _features(part).sort("doc_id", "features").collect()]
        samples.append(np.array(rows))
    return fit(*samples) if all(map(len, samples)) else None


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and ``score``, the probability that the whole text is good.

    One pass without a shuffle. Null and empty texts are scored by features
    of zero; without a model every score is one half.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                features = np.array([text_features(t) for t in texts_of(part)]).reshape(-1, N_FEATURES)
                scores = model.score(features) if model else np.full(len(features), 0.5)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, schema)
