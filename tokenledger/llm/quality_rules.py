"""Quality rules: a table of thresholds compiled into one projection.

A rule names a measure and the range in which a document passes.  Measures and
rules are plain column expressions, so a scan computes them row by row without a
shuffle or user functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_documents

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it as was with be on by this are or from at "
    "de la le et les des en un du une que est pour dans qui par sur au pas "
    "der die und den von zu das mit sich auf für ist im dem nicht ein eine als "
    "el y los se del las por con no una su para es al lo como"
).split()
#: (measure, least, most): a document passes if each measure lies within its range.
RULES = (
    ("mean_word_length", 2.0, 15.0),
    ("symbol_ratio", 0.0, 0.1),
    ("stop_word_ratio", 0.02, 0.9),
    ("duplicate_line_ratio", 0.0, 0.3),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once inside the same expression."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that the text has twice or more."""

    def covered(places: Column) -> Column:
        # runs start at ascending places; each adds the words that the run before it does not hold
        steps = F.zip_with(F.slice(places, 2, F.size(places)), F.slice(places, 1, F.size(places) - 1), lambda b, a: F.least(b - a, F.lit(3)))
        return F.aggregate(steps, F.lit(3), lambda total, step: total + step)

    def doubled(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

        def places(pairs: Column) -> Column:
            same = lambda i, j: F.get(pairs, i)["run"] == F.get(pairs, j)["run"]
            return F.sort_array(F.transform(F.filter(pairs, lambda p, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False))), lambda p: p["at"]))

        return let(let(ordered, places), covered)

    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    count = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), doubled(r)).otherwise(F.lit(0)))
    return F.when(F.size(words) > 3, count).otherwise(F.lit(0)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules use.  A null text has no words and no lines."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return docs.select(
        "doc_id",
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
                repeated_words(w).alias("n_repeat_words"),
            ),
        ).alias("words"),
    ).select("doc_id", "word_chars", "n_symbols", "lines.*", "words.*")


def apply_rules(docs: DataFrame, rules: tuple[tuple[str, float, float], ...] = RULES) -> DataFrame:
    """Measures and verdict of each row of ``docs``; other columns are ignored.

    ``base_failed``: too short, or over half of the words repeat.  ``kept``: the base
    holds and every rule passes.  A document without words fails the base.
    """
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    ratios = {
        "mean_word_length": per("word_chars", "n_words"),
        "symbol_ratio": per("n_symbols", "word_chars"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "duplicate_line_ratio": per("n_dup_lines", "n_lines"),
    }
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    passed = ~failed
    for name, least, most in rules:
        passed &= ratios[name].between(least, most)
    return measure(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), passed.alias("kept"), "n_lines", "n_stop_words"
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return apply_rules(read_documents(spark, tables_dir))
