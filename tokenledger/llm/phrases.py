"""Phrases whose words belong together, mined for each language.

A phrase can only be frequent if both phrases it is made of, without its last word and
without its first, are frequent.  So phrases are counted by length.  The frequent
phrases of one length go to all tasks as a trie, packed into two arrays.  A task lets all
positions of its texts take their next step through the trie at once, and counts where
the accepting states of two neighbouring positions meet: each such pair is a candidate
that is one word longer.  The counts of all tasks are then added up.  Candidates that
never occur are not listed; there would be as many as pairs of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import materialize, read_documents, row_slices

MIN_COUNT, LONGEST, TOP = 100, 5, 2_000
#: Share of a phrase's occurrences, in percent, inside one longer phrase that makes it a mere part.
PART_PERCENT = 100
#: Phrases in one trie; more go through the texts in several passes.
TRIE_PHRASES = 1_000_000
#: Distinct words or candidates that a task counts before it hands them on.
HELD = 4_000_000
#: Words of text for which the counts of candidates are added up in one group, about.
WORDS_PER_BUCKET = 4_000_000
#: Places at the end of a trie that are searched for room.
NEAR_END = 1_000
#: Parts in which the phrases of a language are ranked before the best of all parts are.
RANKING_PARTS = 64
#: Characters that end a piece of text; no phrase goes beyond them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN = "und"

JOINED = bytes(c if c not in BREAKS else ord(".") for c in range(256))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, only A-Z lower-cased, and for each the number of its piece; pieces are numbered on through all texts."""
    joined = texts.cast(pa.large_string())
    _, ends, data = pc.ascii_lower(pa.concat_arrays([joined.fill_null("")])).buffers()
    data = pa.py_buffer((data.to_pybytes() if data else b"").translate(JOINED))
    pieces = pc.split_pattern(pa.LargeStringArray.from_buffers(len(texts), ends, data), ".").flatten()
    found = pc.ascii_split_whitespace(pieces)
    words, piece = found.flatten(), np.repeat(np.arange(len(pieces)), pc.list_value_length(found).to_numpy(zero_copy_only=False))
    real = pc.not_equal(words, "")
    return words.filter(real), piece[real.to_numpy(zero_copy_only=False)]


class Trie:
    """A double-array trie over rows of word numbers (from 1), all of the same length.

    State ``s`` goes on digit ``d`` to ``base[s] + d`` if ``check`` of that place is ``s``.  A word
    is two digits, so that the followers of a state lie close together.  State 0 is dead,
    state 1 the root.
    """

    def __init__(self, rows: np.ndarray, words: int):
        self.digits = math.isqrt(words) + 1
        self.end = self.digits + 2  # one behind the last place taken; no base is below 1
        self.base = np.zeros(self.end, np.int32)
        self.check = np.full(self.end, -1, np.int32)
        states = np.ones(len(rows), np.int64)
        for column in rows.T:
            for digit in self._split(column.astype(np.int64)):
                states = self._add_level(states, digit)
        self._grow(self.end)
        #: For each state the row that ends there, or -1.
        self.row = np.full(len(self.base), -1, np.int32)
        self.row[states] = np.arange(len(rows))

    def _split(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return words // self.digits + 1, words % self.digits + 1

    def _add_level(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        edges, of_row = np.unique(parents << 32 | digits, return_inverse=True)
        parent, digit = edges >> 32, edges & 0xFFFFFFFF
        starts = np.flatnonzero(np.diff(parent, prepend=-1))
        sizes = np.diff(starts, append=len(edges))
        for i in np.flatnonzero(sizes > 1)[np.argsort(-sizes[sizes > 1], kind="stable")]:
            mine = slice(starts[i], starts[i] + sizes[i])
            self._put(parent[mine], digit[mine], self._fit(digit[mine]))
        single = starts[sizes == 1]  # these fill the gaps
        self._grow(self.end + len(single))
        free = self.digits + 2 + np.flatnonzero(self.check[self.digits + 2 :] < 0)[: len(single)]
        self._put(parent[single], digit[single], free - digit[single])
        return (self.base[parent] + digit)[of_row]

    def _fit(self, digits: np.ndarray) -> int:
        """A base at which all these digits meet free places: near the end, or else behind it."""
        self._grow(self.end)
        at = max(self.digits + 2, self.end - NEAR_END)
        bases = at + np.flatnonzero(self.check[at : self.end] < 0) - digits[0]
        fits = (self.check[bases[:, None] + digits] < 0).all(1)
        return int(bases[fits.argmax()]) if fits.any() else self.end - int(digits[0])

    def _put(self, parent: np.ndarray, digit: np.ndarray, base: np.ndarray | int) -> None:
        self.base[parent] = base
        self.check[base + digit] = parent
        self.end = max(self.end, int((base + digit).max(initial=0)) + 1)

    def _grow(self, places: int) -> None:
        """Make room for so many places and one more state's digits."""
        more = places + self.digits + 2 - len(self.check)
        if more > 0:
            more += len(self.check) // 2
            self.base = np.r_[self.base, np.zeros(more, np.int32)]
            self.check = np.r_[self.check, np.full(more, -1, np.int32)]

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Where each state gets by its word; word 0 leads nowhere."""
        states = np.where(words > 0, states, 0)
        for digit in self._split(words):
            to = self.base[states] + digit
            states = np.where((self.check[to] == states) & (states > 0), to, 0)
        return states


def language(docs: DataFrame) -> Column:
    return F.coalesce(docs["lang"].cast("string"), F.lit(UNKNOWN))


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each batch, one language at a time."""
    for part in row_slices(batches, 4096, 16 << 20):
        for lang in pc.unique(part.column("lang")):
            yield lang.as_py(), part.filter(pc.equal(part.column("lang"), lang)).column("text")


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (one word) and ``f``, its occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[pa.Table] = []

        def rows() -> Iterator[pa.RecordBatch]:
            if found:
                yield from pa.concat_tables(found).group_by(["lang", "phrase"]).aggregate([("f", "sum")]).rename_columns(["lang", "phrase", "f"]).to_batches()
                found.clear()

        for lang, part in by_language(batches):
            words, f = pc.value_counts(split_words(part)[0]).flatten()
            found.append(pa.table([pa.array([lang]).take(pa.array(np.zeros(len(words), int))), words.cast(pa.string()), f], ["lang", "phrase", "f"]))
            if sum(map(len, found)) > HELD:
                yield from rows()
        yield from rows()

    return texts.mapInArrow(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def count_longer(texts: DataFrame, phrases: list[Row], next_words: list[str] | None, min_count: int, buckets: int) -> DataFrame:
    """Candidates that start with one of these phrases, are one word longer and occur ``min_count`` times.

    ``phrases`` have ``id``, ``lang`` and ``phrase``, of one length.  The next word must be one
    of ``next_words``; if they are not given, then ``phrases`` are all that are frequent, and
    the candidate must end with one as well.  Returns ``id``, the next ``word`` and ``f``.
    """
    numbers: dict[tuple[bool, str], int] = {}  # languages and words
    split = [((False, p["lang"]), *((True, w) for w in p["phrase"].split(" "))) for p in phrases]
    trie = Trie(np.array([[numbers.setdefault(w, len(numbers) + 1) for w in row] for row in split], np.int64), len(numbers))
    allowed = None
    if next_words is not None:
        given = [numbers.setdefault((True, w), len(numbers) + 1) for w in next_words]
        allowed = np.zeros(len(numbers) + 1, bool)
        allowed[given] = True
    langs = {name: number for (is_word, name), number in numbers.items() if not is_word}
    names = pa.array([None, *(name if is_word else None for is_word, name in numbers)], pa.large_string())
    length, ids = len(split[0]) - 1, np.array([p["id"] for p in phrases], np.int64)
    shared = texts.sparkSession.sparkContext.broadcast((trie, langs, names, ids, allowed))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, langs, names, _, allowed = shared.value
        found: list[np.ndarray] = []  # candidates: row of the phrase and number of the next word

        def rows() -> Iterator[pa.RecordBatch]:
            if any(map(len, found)):
                candidates, f = np.unique(np.concatenate(found), return_counts=True)
                found.clear()
                bucket = candidates % 1_000_003 % buckets
                order = np.argsort(bucket, kind="stable")
                at, starts = np.unique(bucket[order], return_index=True)
                packed = [[x.tobytes() for x in np.split(column[order], starts[1:])] for column in (candidates, f)]
                yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(x, pa.binary()) for x in packed)], ["bucket", "candidates", "f"])

        for lang, part in by_language(batches):
            if lang not in langs:
                continue
            words, piece = split_words(part)
            codes = np.zeros(len(words) + (piece[-1] if len(piece) else 0) + length + 1, np.int64)  # a 0 between pieces
            codes[np.arange(len(words)) + piece] = pc.index_in(words, value_set=names).fill_null(0).to_numpy()
            n = len(codes) - length
            states = trie.step(np.ones(n, np.int64), np.full(n, langs[lang]))
            for i in range(length):
                states = trie.step(states, codes[i : i + n])
            first = trie.row[states].astype(np.int64)
            at = np.flatnonzero(first >= 0)  # never the last place, which is a 0
            at = at[first[at + 1] >= 0 if allowed is None else allowed[codes[at + length]]]
            found.append(first[at] << 32 | codes[at + length])
            if sum(map(len, found)) > HELD:
                yield from rows()
        yield from rows()

    def add_up(table: pa.Table) -> pa.Table:
        _, _, names, ids, _ = shared.value
        candidates, f = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("candidates", "f"))
        candidates, place = np.unique(candidates, return_inverse=True)
        f = np.bincount(place, f, len(candidates)).astype(np.int64)
        candidates, f = candidates[f >= min_count], f[f >= min_count]
        return pa.table([pa.array(ids[candidates >> 32]), names.take(pa.array(candidates & 0xFFFFFFFF)).cast(pa.string()), pa.array(f)], ["id", "word", "f"])

    return texts.mapInArrow(count, "bucket long, candidates binary, f binary").groupBy("bucket").applyInArrow(add_up, "id long, word string, f long")


def frequent_phrases(texts: DataFrame, words: DataFrame, min_count: int, longest: int) -> DataFrame:
    """``lang``, ``phrase``, its ``size`` in words and ``f``, for all phrases that occur ``min_count`` times."""
    numbered = lambda df, size: materialize(df.where(F.col("f") >= min_count).select("lang", "phrase", F.lit(size).alias("size"), "f").withColumn("id", F.monotonically_increasing_id()))
    part = lambda df, by, parts, i: df.where(F.pmod(F.xxhash64(by), F.lit(parts)) == i)
    buckets = 1 + (words.agg(F.sum("f")).first()[0] or 0) // WORDS_PER_BUCKET
    level = numbered(words, 1)
    found, single = level, level.select("phrase").distinct()
    word_parts = math.ceil(level.count() / TRIE_PHRASES)
    for size in range(2, longest + 1):
        tries = math.ceil(level.count() / TRIE_PHRASES)
        if not tries:
            break
        longer = []
        for i in range(tries):
            phrases = part(level, "id", tries, i).select("id", "lang", "phrase").collect()
            for j in range(word_parts if tries > 1 and phrases else min(1, len(phrases))):
                next_words = None if tries == 1 else [r["phrase"] for r in part(single, "phrase", word_parts, j).collect()]
                longer.append(count_longer(texts, phrases, next_words, min_count, buckets))
        longer = reduce(DataFrame.union, longer).join(level.select("id", "lang", "phrase"), "id")
        level = numbered(longer.select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "f"), size)
        found = found.union(level)
    return found.drop("id")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where they belong
    together least, and ``n`` all words of the language.  ``score`` is 1000 * a * n / (l * r),
    rounded down: how much more often the parts meet than by chance.  A phrase that hardly
    occurs outside one longer phrase is left out.  Repeated rows count each; a null text has
    no words, and a null language is ``und``.  Equal scores go by ``a``, then by the phrase.
    """
    texts = docs.select(language(docs).alias("lang"), docs["text"].cast("string").alias("text"))
    words = materialize(count_words(texts))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    found = frequent_phrases(texts, words, min_count, longest)
    longer = found.where("size > 1").withColumnRenamed("f", "a")

    first = lambda size: F.expr(f"substring_index(phrase, ' ', {size})")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"head": first("k"), "tail": first("k - size")})
    part = lambda name, f: found.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).join(totals, "lang")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    cuts = cuts.withColumns({"over": 1000 * exact["a"] * exact["n"], "under": exact["l"] * exact["r"]}).withColumn("score", F.expr("over div under"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = longer.where("size > 2").select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
    inside = inside.withColumn("from", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("k"))))
    inside = inside.select("lang", F.expr("substring_index(substring_index(phrase, ' ', from + k), ' ', -k)").alias("phrase"), "a")
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    mere_part = (F.col("most") * 100 >= F.col("a") * PART_PERCENT)
    kept = scored.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(mere_part, F.lit(False)))
    rank = lambda *groups: F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)))  # no task sorts a whole language
    best = best.withColumn("rank", rank("lang", "part")).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", rank("lang")).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrases_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return mine_phrases(read_documents(spark, tables_dir))
