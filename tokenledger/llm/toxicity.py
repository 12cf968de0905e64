"""Toxicity of texts whose offensive words may be disguised.

The model is a noisy channel.  A writer means plain words; the channel may swap
letters for look-alikes (1d10t), repeat them (idiiiot), or put spaces and marks
between them (i d i o t, i.d.i.o.t).  Each suspicious stretch of text becomes a
lattice of what every character may stand for, and a Viterbi search under a
character language model finds the likeliest plain words.  A linear model then
scores the restored words of the document.

The language model counts the letter triples of the whole corpus.  The weights of
words come from a bounded sample of labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .corpus import is_held_out, materialize, read_documents, row_slices, tidy, without_ids

#: Letters that the language model tells apart; anything else ends a word.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâäçèéêëìíîïñòóôöùúûüœæåø"
#: What a character may stand for besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "¡": "i",
}
#: Characters that may be put between the letters of a word.
FILLERS = " .-_*~'`^"
SWAP, KEEP, REPEAT, FILL = math.log(0.2), math.log(0.002), math.log(0.05), math.log(0.7)
#: Labelled documents that the word weights are learned from.
SAMPLE_DOCUMENTS = 20_000
#: Least evidence for a word (a likelihood ratio statistic), and how far counts are smoothed.
MIN_EVIDENCE, SMOOTHING = 24.0, 0.5
#: Distinct tokens that a task remembers.
CACHED = 400_000

WIDTH = len(LETTERS) + 1
CODES = {c: i + 1 for i, c in enumerate(LETTERS)}
LETTER = f"[{LETTERS}]"
WORD = re.compile(f"{LETTER}+")
#: A token with look-alikes or fillers between or before letters, or a letter twice in a row.
DISGUISED = re.compile(rf"[{re.escape(''.join(LOOKALIKES) + FILLERS)}]{LETTER}|{LETTER}[{re.escape(''.join(LOOKALIKES))}]|({LETTER})\1")
SPACED = re.compile(r"(?<!\S)(?:\S\s++){2,}\S(?!\S)")
SINGLE = frozenset(LETTERS) | frozenset(LOOKALIKES)


def letter_triples(docs: DataFrame) -> DataFrame:
    """How often each three letters in a row (``triple``, a code) occur in all texts, in ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = np.zeros(512, np.int32)
        for c, code in CODES.items():
            codes[ord(c)] = code
        total = np.zeros(WIDTH**3, np.int64)
        for rows in row_slices(batches, 64):
            text = " ".join(["", *(t for t in rows.column("text").to_pylist() if t), "", ""]).lower()
            at = codes[np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 511)]
            total += np.bincount((at[:-2] * WIDTH + at[1:-1]) * WIDTH + at[2:], minlength=WIDTH**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], ["triple", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "triple int, n long")
    return counted.groupBy("triple").agg(F.sum("n").alias("n"))


def collect_counts(triples: DataFrame) -> np.ndarray:
    """The language model's counts by code: as many numbers as there are triples, whatever the corpus."""
    counts = np.zeros(WIDTH**3, np.int64)
    for row in triples.collect():
        counts[row["triple"]] = row["n"]
    return counts


class Restorer:
    """Viterbi decoding of disguised words under the language model."""

    def __init__(self, counts: np.ndarray):
        n = counts.reshape(WIDTH, WIDTH, WIDTH).astype(float)
        pair = n.sum(0) + 0.01
        pair /= pair.sum(1, keepdims=True)
        self.log = np.log((n + 5 * pair) / (n.sum(2, keepdims=True) + 5))
        self.rows: dict[tuple[int, int], list[float]] = {}

    def restore(self, stretch: str) -> str:
        """The likeliest plain words behind a stretch of lower-case text, joined by spaces.

        The way back from a state is a chain of pairs (letter, rest of the way), so a long
        stretch takes no more steps a character than a short one.
        """
        states, before = {(0, 0): (0.0, None)}, ""  # by the last two letters: log probability and way back
        for c in stretch + "\n":
            options = [(CODES.get(c, 0), c if c in CODES else " ", KEEP if c in LOOKALIKES else 0.0)]
            options += [(CODES[x], x, SWAP) for x in LOOKALIKES.get(c, "")]
            dropped = REPEAT if c == before else FILL if c in FILLERS else None
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for key, (score, way) in states.items():
                row = self.rows.get(key)
                if row is None:
                    row = self.rows[key] = self.log[key].tolist()
                found = [((key[1], code), (score + cost + row[code], (x, way))) for code, x, cost in options if code or key[1]]
                if dropped is not None:
                    found.append((key, (score + dropped, way)))
                elif c not in CODES and not key[1]:
                    found.append((key, (score + options[0][2] + row[0], way)))
                for k, new in found:
                    if k not in after or after[k][0] < new[0]:
                        after[k] = new
            states, before = after, c
        way, letters = max(states.values(), key=itemgetter(0))[1], []
        while way:
            letters.append(way[0])
            way = way[1]
        return "".join(reversed(letters)).strip()


class Reader:
    """The distinct plain words of texts, with disguised ones restored; with ``only``, just those words."""

    def __init__(self, counts: np.ndarray, only: frozenset[str] | None = None):
        self.restorer, self.only = Restorer(counts), only
        self.plain: set[str] = set()
        self.known: dict[str, list[str]] = {}

    def _words(self, token: str) -> list[str]:
        found = WORD.findall(token)
        if DISGUISED.search(token):
            restored = self.restorer.restore(token)
            found += {*restored.split(), restored.replace(" ", "")}  # fillers may leave a word in parts
        return found if self.only is None else [w for w in found if w in self.only]

    def words(self, text: str) -> set[str]:
        text = text.lower()
        tokens = set(text.split())
        if not tokens.isdisjoint(SINGLE):
            tokens.update(" ".join(spaced.split()) for spaced in SPACED.findall(text))
        found: set[str] = set()
        for token in tokens - self.plain:
            words = self.known.get(token)
            if words is None:
                words = self._words(token)
                if len(self.plain) + len(self.known) >= CACHED:
                    self.plain.clear()
                    self.known.clear()
                if words:
                    self.known[token] = words
                else:
                    self.plain.add(token)
            found.update(words)
        return found


def one_of_near_copies(sample: DataFrame) -> DataFrame:
    """Drop documents of a bounded sample that share a min-hash of three-word runs with one of a smaller doc_id."""
    factors = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches):
            signs = []
            for text in rows.column("text").to_pylist():
                words = (text or "").lower().split()
                runs = map(" ".join, zip(words, words[1:], words[2:])) if len(words) > 3 else [" ".join(words)]
                hashes = np.array(list(map(xxhash.xxh64_intdigest, runs)), np.uint64)
                signs.append([int((hashes * f).min() >> np.uint64(1)) for f in factors])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(signs, pa.list_(pa.int64()))], ["doc_id", "signs"])

    kept = sample.select("doc_id", "text").mapInArrow(sign, f"doc_id {sample.schema['doc_id'].dataType.simpleString()}, signs array<long>")
    for i in range(len(factors)):
        kept = kept.groupBy(F.col("signs")[i]).agg(F.min(F.struct("doc_id", "signs")).alias("first")).select("first.*")
    return sample.join(F.broadcast(kept.select("doc_id")), "doc_id")


def learn(docs: DataFrame, labels: DataFrame, counts: np.ndarray, sample: int = SAMPLE_DOCUMENTS) -> tuple[float, dict[str, float]]:
    """The base score and the weights of telling words, as log odds of toxic against clean documents.

    Learns from at most ``sample`` labelled documents that are not held out, drawn by a
    hash of doc_id.  Labels other than 0 and 1 are ignored.  Of near copies only one
    counts; otherwise all the words of a much copied toxic text would seem telling.  A
    word tells if most documents that hold it are toxic, by more than chance.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = known.where(~is_held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")
    rows = one_of_near_copies(materialize(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(counts)
        for part in row_slices(batches, 128):
            words, toxic = [], []
            for text, label in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                own = ["", *reader.words(text or "")]  # the empty word counts documents
                words += own
                toxic += [label] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(toxic, pa.int32())], ["word", "toxic"])

    found = rows.select("text", "toxic").mapInArrow(tidy(run), "word string, toxic int")
    seen = materialize(found.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).where("word = '' or bad > 1"))
    total = seen.where("word = ''").first()
    if total is None or not total["bad"] or not total["good"]:
        return -math.inf if total is None or not total["bad"] else math.inf, {}
    share = total["bad"] / (total["bad"] + total["good"])
    times_log = lambda x, expected: F.when(x > 0, x * F.log(x / expected)).otherwise(0.0)
    n = F.col("bad") + F.col("good")
    evidence = 2 * (times_log(F.col("bad"), n * share) + times_log(F.col("good"), n * (1 - share)))
    rate = lambda c: F.log((F.col(c) + SMOOTHING) / (total[c] + 2 * SMOOTHING))
    telling = (
        seen.where("word <> '' and bad > good").where(F.col("bad") > n * share).withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
        .select("word", (rate("bad") - rate("good")).alias("weight"))
    )
    return math.log(share / (1 - share)), {r["word"]: r["weight"] for r in telling.collect()}


def score_texts(docs: DataFrame, labels: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence``, the telling words found, restored to plain spelling.

    The language model and the weights come from ``corpus``, or else from ``docs``.  A
    null or empty text has no words and gets the score of such a document.  Without
    labelled toxic documents every score is about 0.
    """
    corpus = docs if corpus is None else corpus
    counts = collect_counts(letter_triples(corpus))
    base, weights = learn(corpus, labels, counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(counts, frozenset(weights))
        for rows in row_slices(batches):
            found = [sorted(reader.words(text)) if text else [] for text in rows.column("text").to_pylist()]
            sums = np.array([base + sum(weights[w] for w in words) for words in found])
            scores = 1 / (1 + np.exp(-np.clip(sums, -700, 700)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores), pa.array(found, pa.list_(pa.string()))], ["doc_id", "score", "evidence"])

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(tidy(run), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, evidence array<string>")


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scored = score_texts(read_documents(spark, tables_dir), read_labels(spark, tables_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``."""
    return without_ids(docs, materialize(score_texts(docs, labels).where(F.col("score") >= threshold).select("doc_id")))
