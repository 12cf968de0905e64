"""Text quality learned from trusted good documents and unlabelled ones.

Nobody lists all the ways in which web text can be bad.  The model therefore learns from
positives and unlabelled text only.  The unlabelled text is a mixture of good and bad;
how much of it is good is estimated first.  The expected loss on the bad part is the
loss on the mixture less that on its good share.  This estimate is unbiased, but may
fall below zero when the model starts to learn its sample by heart.  Training then steps
back until it is positive again.

A text is described by its shape alone: how often each two kinds of character follow
each other, and how much of it repeats.  The words themselves play no part, so the model
holds for languages it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .corpus import is_held_out, read_documents, row_slices

#: Trusted documents, and unlabelled ones, that the model is fitted on, at most.
SAMPLE_DOCUMENTS = 5_000
#: Steps, step length and weight decay of the training.
STEPS, RATE, DECAY = 300, 0.05, 1e-4
#: Part of the trusted documents above the threshold at which the mixture is measured, at least.
LEAST_SHARE = 0.2
KEEP_FROM = 0.7

#: Kinds of character by byte: other, letter, capital, digit, white space, line end; each ASCII mark is one of its own.
KINDS = np.zeros(256, np.int32)
KINDS[[*range(97, 123), *range(128, 256)]] = 1
KINDS[65:91], KINDS[48:58], KINDS[[9, 32]], KINDS[10:14] = 2, 3, 4, 5
MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
KINDS[MARKS] = np.arange(6, 6 + len(MARKS))
N_KINDS = 6 + len(MARKS)
FEATURES = N_KINDS**2 + 5


def describe(text: str | None) -> np.ndarray:
    """The features of one text, each between 0 and 1.  A null text counts as empty."""
    out = np.zeros(FEATURES, np.float32)
    out[-1] = 1
    if text:
        kinds = KINDS[np.frombuffer(f"\n{text}\n".encode("utf-8", "replace"), np.uint8)]
        pairs = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS**2)
        out[: N_KINDS**2] = np.sqrt(pairs / pairs.sum())
        words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        if words:
            out[-5] = sum(map(eq, words, words[1:])) / len(words)
            out[-4] = sum(map(eq, words, words[2:])) / len(words)
            out[-3] = 1 - len(set(lines)) / len(lines)
            out[-2] = 1 / len(words)
    return out


def chances(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def fit(good: np.ndarray, mixed: np.ndarray, prior: float | None) -> np.ndarray:
    """Weights that minimise the non-negative risk; without a ``prior``, those that tell ``good`` from ``mixed``."""
    weights, mean, square = (np.zeros(good.shape[1], np.float32) for _ in range(3))
    for step in range(1, STEPS + 1):
        on_good, on_mixed = chances(good, weights), chances(mixed, weights)
        as_good = good.T @ (on_good - 1) / len(good)  # gradients of the logistic loss, by the label that is assumed
        as_bad = mixed.T @ on_mixed / len(mixed)
        if prior is None:
            slope = as_good + as_bad
        else:
            risk = -np.log1p(-on_mixed).mean() + prior * np.log1p(-on_good).mean()
            as_bad -= prior * (good.T @ on_good) / len(good)
            slope = prior * as_good + as_bad if risk >= 0 else -as_bad
        slope = (slope + DECAY * weights).astype(np.float32)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def good_share(good: np.ndarray, mixed: np.ndarray) -> float:
    """The estimated share of good texts in ``mixed``.

    Above any threshold of any score, the mixture holds at least its share of the good
    texts there.  Where few bad ones are left, the ratio of both parts is that share, so the
    least ratio is taken.  The score is learned on one half and measured on the other.
    """
    weights = fit(good[::2], mixed[::2], None)
    a, b = good[1::2] @ weights, np.sort(mixed[1::2] @ weights)
    if not len(a) or not len(b):
        return 0.5
    limits = np.quantile(a, np.linspace(0, 1 - LEAST_SHARE, 50))
    above_a = (a[:, None] >= limits).mean(0)
    above_b = 1 - np.searchsorted(b, limits) / len(b)
    return float(np.clip((above_b / above_a).min(), 0.01, 0.99))


def sample_features(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """The features of the documents with these ids, which are few, in the order of a hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches):
            found = [describe(t).tobytes() for t in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("at"), pa.array(found, pa.binary())], ["at", "features"])

    rows = docs.join(F.broadcast(ids), "doc_id").select(F.xxhash64("doc_id", "text").alias("at"), "text").mapInArrow(run, "at long, features binary")
    found = sorted((r["at"], bytes(r["features"])) for r in rows.toLocalIterator())
    return np.frombuffer(b"".join(f for _, f in found), np.float32).reshape(-1, FEATURES)


def learn(docs: DataFrame, trusted: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> np.ndarray | None:
    """The model's weights, from at most ``sample`` of the ``trusted`` ids and as many of all ``docs``, drawn by a hash."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id is not null")
    draw = lambda ids: ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    good, mixed = sample_features(docs, draw(trusted)), sample_features(docs, draw(docs))
    return fit(good, mixed, good_share(good, mixed)) if len(good) else None


def score_quality(docs: DataFrame, trusted: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and ``score``, the chance that the text is good; one row for each of ``docs``.

    ``trusted`` has the doc_id of good documents in ``corpus``, or else in ``docs``, which is
    also the unlabelled text.  Repeated rows are scored each.  A null or empty text has a
    score like any other.  Without any trusted document all scores are 0.
    """
    weights = learn(docs if corpus is None else corpus, trusted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches, 256):
            texts = rows.column("text").to_pylist()
            scores = np.zeros(len(texts)) if weights is None else chances(np.stack([describe(t) for t in texts]), weights)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def grade_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document; a quarter of them is held out from learning."""
    docs, held_out = read_documents(spark, tables_dir), is_held_out(parts=4, part=2)
    trusted = spark.read.parquet(table_path(tables_dir, "labels")).where("quality = 1").where(~held_out)
    scored = score_quality(docs, trusted, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
