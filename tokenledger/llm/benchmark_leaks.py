"""Benchmark questions inside training documents, also when their parameters were changed.

Numbers, units after numbers and names become typed placeholders.  What is left of a
text is its template.  Windows of the templates of documents and benchmark items are
joined by hash.  A document holds an item if it has nearly all windows of the item's
template and its slots are consistent: wherever the item repeats a value, the
document's version repeats one too.

A capital letter that starts a sentence may or may not start a name, so a window with
such a word is read both ways.  Slots that clash only if these words are names rule out
only the windows that need that reading.

Windows of values alone, as in a table of numbers, look all alike.  They are not joined by
hash, but count where the other windows of an item place it.  An item of nothing but
values is found by the values themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .corpus import broadcast_if_small, materialize, read_documents, without_ids

WINDOW_WORDS = 5
MIN_COVERAGE = 0.8
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl l ms s sec min h hr hrs day days week weeks month months year years "
    "hour hours minute minutes second seconds meter meters metre metres kilometers kilometres mile miles inch inches feet foot "
    "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons percent degree degrees "
    "dollar dollars cent cents euro euros usd eur gbp mph kph hz khz mhz ghz w kw v a j kj b kb mb gb tb"
).split()
#: Marks between groups of three digits.
GROUPING = r"[.,'\u2019\u00a0\u202f]"
#: A number with grouped digits or decimals, or else plain digits.  Lists such as 1,2,3 or (3,4) and dates are several numbers.
NUMBER = (
    rf"(?=\d)(?:(?<!\d)(?<!\d[.,])(?:\d{{1,3}}({GROUPING})\d{{3}}(?:\1\d{{3}})*(?:[.,]\d+)?|\d+(?:\.|,(?!\d+[)\]}}]))\d+)(?![.,]?\d)|\d+)"
)


def marked_words(text: Column) -> Column:
    """Lower-case words, with a number as #12 or #2%5, a unit after a number as %km and a name as @anna.

    A capitalised word that may be a name or just start a sentence is marked as &anna.
    """
    text = F.translate(F.coalesce(text, F.lit("")), "#%@&", "    ")
    text = F.regexp_replace(text, r"(?<=[\p{Ll},;] )(?=\p{Lu}\p{Ll})", "@")
    text = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<![\p{L}\p{M}\p{N}@])(?<!\d )", "&")
    text = F.regexp_replace(text, NUMBER, " #$0 ")
    text = F.regexp_replace(text, rf"(?<=\d){GROUPING}(?=\d{{3}}(?!\d))", "")
    text = F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "%")
    text = F.regexp_replace(F.lower(text), rf"(#[\d%]+) +(?=(?:{'|'.join(UNITS)})(?!\p{{L}}))", "$1 %")
    return F.array_remove(F.split(text, r"[^\p{L}\p{M}\p{N}#%@&]+"), "")


def template(words: Column, starts_are_names: bool) -> Column:
    """Marked words with every value replaced by the mark of its type."""
    start = lambda w: F.lit("@") if starts_are_names else F.ltrim(w, F.lit("&"))
    return F.transform(words, lambda w: F.when(w.startswith("&"), start(w)).when(w < "A", F.substring(w, 1, 1)).otherwise(w))


def only_values(words: Column) -> Column:
    """Whether marked words or words of a template are all values."""
    return ~F.exists(words, lambda w: w >= "A")


def windows(rows: DataFrame, key: str, window: int, tell_values: bool = False) -> DataFrame:
    """``key``, ``at``, ``hash`` and ``named`` of each run of ``window`` template words; a shorter text is one run.

    A run with words that may be names has a second row, ``named``, in which they are.
    With ``tell_values``, ``valued`` tells which runs are values alone.
    """
    words = rows.select(key, marked_words(F.col("text")).alias("words"))
    last = F.greatest(F.lit(1), F.size("words") - window + 1)
    some = F.size("words") > 0  # a filter would mark the words twice
    starts = F.when(some, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    unsure = F.filter(F.when(some, F.sequence(F.lit(1), F.size("words"))), lambda i: F.element_at("words", i).startswith("&"))
    around = F.transform(unsure, lambda i: F.sequence(F.greatest(F.lit(1), i - window + 1), F.least(i, last)))
    words = words.select(
        key, template(F.col("words"), False).alias("plain"), template(F.col("words"), True).alias("names"),
        starts.alias("starts"), F.coalesce(F.array_distinct(F.flatten(around)), F.array().cast("array<int>")).alias("unsure"),
    )

    def run(of: str, named: bool):
        more = lambda words: [only_values(words).alias("valued")] if tell_values else []
        return lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(of, i, window)).alias("hash"), F.lit(named).alias("named"), *more(F.slice(of, i, window)))

    return words.select(key, F.inline(F.concat(F.transform("starts", run("plain", False)), F.transform("unsure", run("names", True)))))


def find_values(docs: DataFrame, items: DataFrame, window: int, min_coverage: float) -> DataFrame:
    """Like :func:`find_leaks`, for items of nothing but values: a document holds one if it has the same values."""

    def runs(rows: DataFrame, key: str) -> DataFrame:
        last = F.greatest(F.lit(1), F.size("words") - window + 1)
        starts = F.when(F.size("words") > 0, F.sequence(F.lit(1), last))
        words = rows.select(key, F.transform("words", lambda w: F.translate(w, "&", "@")).alias("words"))
        return words.select(key, F.posexplode(F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, window)))).alias("at", "hash"))

    item_runs = runs(items, "item_id").distinct()
    n_runs = item_runs.groupBy("item_id").agg(F.countDistinct("at").alias("n"))
    doc_runs = runs(docs.select("doc_id", marked_words(F.col("text")).alias("words")), "doc_id").select("doc_id", "hash")
    wanted = doc_runs.join(broadcast_if_small(item_runs.select("hash").distinct()), "hash", "left_semi").distinct()
    found = wanted.join(item_runs, "hash").groupBy("doc_id", "item_id").agg(F.countDistinct("at").alias("found"))
    return found.join(n_runs, "item_id").select("doc_id", "item_id", (F.col("found") / F.col("n")).alias("coverage")).where(F.col("coverage") >= min_coverage)


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Which document holds which item: doc_id, item_id and ``coverage``, the share of the item's windows found.

    Null and empty texts hold nothing.  An item of fewer words than a window is found in
    documents that consist of it.  Repeated rows of a document or item count as one.
    Other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = items.where("item_id is not null").select("item_id", "text")
    plain = items.withColumn("text", F.lower("text"))  # how a document without capital letters, or of nothing else, has it
    item_windows = materialize(windows(items.union(plain), "item_id", window, tell_values=True).distinct())
    item_windows = item_windows.withColumnsRenamed({"at": "item_at", "named": "item_named"})
    n_windows = item_windows.groupBy("item_id").agg(
        F.countDistinct("item_at").alias("n"), F.countDistinct(F.when(F.col("valued"), F.col("item_at"))).alias("n_valued")
    )
    named = (F.col("named") | F.col("item_named")).alias("named")
    hits = materialize(
        windows(docs, "doc_id", window)
        .join(broadcast_if_small(item_windows.where("not valued")), "hash")
        .select("doc_id", "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("shift"), named)
        .distinct()
    )

    def covered(found: DataFrame, unseen: Column) -> DataFrame:
        share = (F.col("found") + unseen) / F.col("n")
        found = found.groupBy("doc_id", "item_id").agg(F.countDistinct("item_at").alias("found"))
        return found.join(n_windows, "item_id").select("doc_id", "item_id", share.alias("coverage")).where(F.col("coverage") >= min_coverage)

    likely = materialize(covered(hits, F.col("n_valued")))
    suspects = materialize(docs.join(broadcast_if_small(likely.select("doc_id").distinct()), "doc_id", "left_semi"))
    hits = hits.join(likely, ["doc_id", "item_id"], "left_semi")
    placed = hits.select("doc_id", "item_id", "shift").distinct().join(item_windows.where("valued"), "item_id")
    valued_hits = (
        placed.withColumn("at", F.col("item_at") + F.col("shift"))
        .join(windows(suspects.join(placed.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id", window), ["doc_id", "at", "hash"])
        .select("doc_id", "item_id", "item_at", "shift", named)
    )
    hits = materialize(hits.union(valued_hits).distinct())

    def slots(rows: DataFrame, key: str, at: str, value: str) -> DataFrame:
        words = rows.select(key, F.posexplode(marked_words(F.col("text"))).alias(at, value))
        readings = F.when(F.col(value).startswith("&"), F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True)))
        return words.where(F.col(value) < "A").select(key, at, F.translate(value, "&", "@").alias(value), F.explode(readings).alias("named")).distinct()

    places = hits.select("doc_id", "item_id", "shift").distinct()
    pairs = (
        places.join(slots(items, "item_id", "slot", "item_value"), "item_id")
        .withColumn("doc_slot", F.col("slot") + F.col("shift"))
        .join(slots(suspects, "doc_id", "doc_slot", "doc_value"), ["doc_id", "doc_slot", "named"])
    )
    clashes = pairs.groupBy("doc_id", "item_id", "shift", "named", "item_value").agg(F.countDistinct("doc_value").alias("values")).where("values > 1")
    leaks = covered(hits.join(clashes, ["doc_id", "item_id", "shift", "named"], "left_anti"), F.lit(0))
    of_values = materialize(items.select("item_id", marked_words(F.col("text")).alias("words")).where((F.size("words") > 0) & only_values(F.col("words"))))
    if of_values.isEmpty():
        return leaks
    return leaks.union(find_values(docs, of_values, window, min_coverage)).groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"))


def read_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "benchmark"))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_leaks(read_documents(spark, tables_dir), read_items(spark, tables_dir))


def remove_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return without_ids(docs, find_leaks(docs, items))
