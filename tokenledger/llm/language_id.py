"""Language identification: known words first, then shorter and shorter letter groups.

A known word counts with its log frequency in each language.  An unseen word is cut
into groups of four letters; a group that no language has shown is replaced by the
shorter groups inside it, down to single letters.  The language with the highest sum
wins.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import is_held_out, materialize, read_documents, row_slices

#: Labelled documents that the model is learned from, about: of all languages, and at least of each that has as many.
SAMPLE_DOCUMENTS, LEAST_DOCUMENTS = 5_000, 200
#: Words and letter groups that the model holds for each language, the most frequent ones; other words are read by their groups.
MAX_WORDS, MAX_GROUPS = 50_000, 50_000
LONGEST_GROUP = 4
#: Count that a word or group not seen in a language stands for.
SMOOTHING = 0.1
#: Distinct tokens that a task remembers.
CACHED = 400_000
UNDETERMINED = "und"

WORD = re.compile(r"[^\W\d_]+")


def groups(word: str, size: int) -> list[str]:
    """The runs of ``size`` letters of a word with its ends marked."""
    word = f" {word} "
    return [word[i : i + size] for i in range(len(word) - size + 1)]


def learn(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> "Model | None":
    """A model from the whole texts of about ``sample`` documents, drawn by a hash of doc_id.

    They have a language and are not held out.  Without any there is no model.  Of a rare
    language a larger share is drawn, so that it is known as well; how common each
    language is comes from all such documents.
    """
    usable = docs.where("lang is not null and text is not null and doc_id is not null").where(~is_held_out())
    usable = usable.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    documents = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not documents:
        return None
    share = sample / sum(documents.values())
    shares = docs.sparkSession.createDataFrame([(lang, min(1.0, max(share, LEAST_DOCUMENTS / n))) for lang, n in documents.items()], "lang string, share double")
    drawn = usable.join(F.broadcast(shares), "lang").where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= F.col("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches):
            words: dict[str, Counter] = {}
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                words.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
            out = []
            for lang, seen in words.items():
                shown: Counter = Counter()
                for word, n in seen.items():
                    for size in range(1, LONGEST_GROUP + 1):
                        for group in groups(word, size):
                            shown[group] += n
                out += [(lang, True, k, n) for k, n in seen.items()] + [(lang, False, k, n) for k, n in shown.items()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["lang", "whole", "part", "n"])

    parts = drawn.select("text", "lang").mapInArrow(count, "lang string, whole boolean, part string, n long").groupBy("whole", "part", "lang").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("whole", "lang").orderBy(F.desc("n"), "part"))
    parts = parts.withColumn("place", place).groupBy("whole", "part").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("langs"), F.min("place").alias("place"))
    parts = materialize(parts)
    best = lambda whole, most: parts.where((F.col("whole") == whole) & (F.col("place") <= most)).select("part", "langs").collect()
    return Model(documents, {r["part"]: r["langs"] for r in best(True, MAX_WORDS)}, {r["part"]: r["langs"] for r in best(False, MAX_GROUPS)})


class Model:
    """Log frequencies by language of words and letter groups; each a tuple in the order of ``languages``."""

    def __init__(self, documents: dict[str, int], words: dict[str, dict[str, int]], shown: dict[str, dict[str, int]]):
        self.languages = sorted(documents)
        self.prior = [math.log(documents[x]) for x in self.languages]
        self.words, self.groups = self._logs(words), self._logs(shown)

    def _logs(self, counts: dict[str, dict[str, int]]) -> dict[str, tuple[float, ...]]:
        total = [sum(n.get(x, 0) for n in counts.values()) + SMOOTHING * len(counts) for x in self.languages]
        return {k: tuple(math.log((n.get(x, 0) + SMOOTHING) / t) for x, t in zip(self.languages, total)) for k, n in counts.items()}

    def group(self, letters: str) -> tuple[float, ...]:
        """The log frequencies of a letter group, or the mean of those of the two shorter ones in it."""
        found = self.groups.get(letters)
        if found is None:
            if len(letters) < 2:
                return (0.0,) * len(self.languages)
            found = tuple((a + b) / 2 for a, b in zip(self.group(letters[:-1]), self.group(letters[1:])))
            if len(self.groups) < CACHED:
                self.groups[letters] = found
        return found

    def word(self, word: str) -> tuple[float, ...]:
        found = self.words.get(word)
        if found is None:
            found = tuple(map(sum, zip(*map(self.group, groups(word, min(LONGEST_GROUP, len(word) + 2))))))
        return found


class Identifier:
    """Applies a model to texts; remembers what distinct tokens add."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[str, int] = {}
        self.values = np.zeros((1_000, len(model.languages)), np.float32)  # grows with the tokens seen

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language and its probability; undetermined, with 0, for a text without a letter."""
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        tokens = text.split()
        total = np.array(self.model.prior)
        for start in range(0, len(tokens), CACHED // 4):
            total += self._sum(tokens[start : start + CACHED // 4])
        chance = np.exp(total - total.max())
        best = int(chance.argmax())
        return self.model.languages[best], float(chance[best] / chance.sum())

    def _sum(self, tokens: list[str]) -> np.ndarray:
        new = {t for t in tokens if t not in self.known}
        if len(self.known) + len(new) > CACHED:
            self.known, new = {}, set(tokens)
        if len(self.known) + len(new) > len(self.values):
            more = np.zeros((len(self.known) + 2 * len(new), self.values.shape[1]), np.float32)
            self.values = np.concatenate([self.values, more])
        for token in new:
            at = self.known[token] = len(self.known)
            found = [self.model.word(w) for w in WORD.findall(token.lower())]
            self.values[at] = tuple(map(sum, zip(*found))) if found else 0
        return self.values[np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens))].sum(0, dtype=float)


def identify_texts(docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, its probability, by a model learned from ``corpus`` or else ``docs``.

    A text that is null or has no letter is undetermined, and so is every text if no
    document to learn from has a language.
    """
    model = learn(docs if corpus is None else corpus)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(model) if model else None
        for rows in row_slices(batches):
            found = [identifier.identify(t) if identifier else (UNDETERMINED, 0.0) for t in rows.column("text").to_pylist()]
            langs, scores = zip(*found)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_texts(read_documents(spark, tables_dir)).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
