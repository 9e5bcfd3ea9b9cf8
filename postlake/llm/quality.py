"""A quality classifier learned from trusted good documents and unlabelled web text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import saved
from postlake.llm.samples import thinned
from postlake.session import ship_package

# Kinds of bytes: lower, upper, digit, white space, sentence marks, other ASCII marks, bytes of other letters.
KIND = np.full(256, 6, np.uint8)
KIND[:128] = 5
for kind, members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\r\v\f", ".,;:'\"?")):
    KIND[list(members.encode())] = kind
N_FEATURES = 17


def features(text: str | None) -> np.ndarray:
    """Shares that tell prose from debris: kinds of characters, repeated marks, words and lines."""
    out = np.zeros(N_FEATURES)
    words = (text or "").split()
    if not words:
        return out
    data = np.frombuffer(text.encode(), np.uint8)
    kinds = KIND[data]
    out[:7] = np.bincount(kinds, minlength=7) / len(data)
    if len(data) > 1:
        same = data[1:] == data[:-1]
        out[7] = np.count_nonzero(same & (kinds[1:] >= 4) & (kinds[1:] <= 5)) / len(data)
        out[8] = np.count_nonzero(same) / len(data)
    counts, n = Counter(words), len(words)
    out[9] = len(counts) / n
    out[10] = max(counts.values()) / n
    out[11] = sum(map(eq, words, words[1:])) / n
    out[12] = sum(count for word, count in counts.items() if not any(map(str.isalnum, word))) / n
    out[13] = sum(count for word, count in counts.items() if word.isupper() and len(word) > 1) / n
    lines = text.split("\n")
    out[14] = 1 - len(set(lines)) / len(lines)
    out[15] = np.log1p(n) / 10
    out[16] = len(text) / n / 20
    return out


@dataclass
class Network:
    """One hidden layer over standardised features; its output is the log-odds of a good document."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def logit(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x), -40, 40)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 600, rate: float = 0.02) -> Network:
    """Minimise the non-negative unbiased risk of positives and unlabelled rows.

    The risk of the unseen negatives is that of the unlabelled rows less the positives'
    share of it, ``prior`` times the positives' risk as negatives.  Where this estimate
    turns negative, the network has begun to learn the sample by heart; such a step
    goes back up instead.
    """
    both = np.vstack([positive, unlabelled])
    model = Network(both.mean(0), both.std(0) + 1e-6, [])
    rng = np.random.default_rng(11)
    model.weights = [rng.normal(0, 0.4, (both.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.2, hidden), np.array([np.log(prior / (1 - prior))])]
    x = (both - model.mean) / model.scale
    n = len(positive)
    first, second = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        a, b, c, d = model.weights
        layer = np.tanh(x @ a + b)
        g = layer @ c + d[0]
        as_positive, as_negative = np.logaddexp(0, -g), np.logaddexp(0, g)
        slope = 1 / (1 + np.exp(-np.clip(g, -40, 40)))
        negatives = as_negative[n:].mean() - prior * as_negative[:n].mean()
        down = np.concatenate([-prior * slope[:n] / n, slope[n:] / len(unlabelled)])
        if negatives >= 0:
            down[:n] += prior * (slope[:n] - 1) / n
        else:
            down = -down
        down_layer = np.outer(down, c) * (1 - layer**2)
        slopes = [x.T @ down_layer + 1e-4 * a, down_layer.sum(0), layer.T @ down + 1e-4 * c, np.array([down.sum()])]
        for i, s in enumerate(slopes):
            first[i], second[i] = 0.9 * first[i] + 0.1 * s, 0.999 * second[i] + 0.001 * s * s
            model.weights[i] = model.weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """Per document: doc_id and score, from 0 to 1, higher for good text.

    ``labels`` (doc_id, good 0 or 1) are the rows to learn from.  Up to about ``sample``
    positives and as many documents of unknown quality fit the network; the share of
    good rows among the labels estimates the class prior.  All documents are scored by
    their whole text.  Null and empty texts score as texts without words; without
    positives every score is 0.5; repeated rows are scored alike.
    """
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for read in batches:
            rows = [features(text.as_py()).tolist() for text in read.column(1)]
            yield pa.RecordBatch.from_arrays([read.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])

    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    measured = saved(docs.mapInArrow(measure, "doc_id long, x array<double>"), "quality-features")
    labels = labels.where("good is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("good").cast("int").alias("good"))
    known, good = labels.agg(F.count("*"), F.sum("good")).first()
    if not good:
        return measured.select("doc_id", F.lit(0.5).alias("score"))
    trusted = thinned(labels.where("good = 1"), sample)
    rows = lambda df: np.array([row.x for row in df.select("x").collect()]).reshape(-1, N_FEATURES)
    unlabelled = rows(thinned(measured, sample))
    model = fit(rows(measured.join(trusted, "doc_id", "left_semi")), unlabelled, min(max(good / known, 0.01), 0.99))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for read in batches:
            x = read.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays([read.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    return measured.mapInArrow(judge, "doc_id long, score double")
