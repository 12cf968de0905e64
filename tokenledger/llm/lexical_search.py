"""Ranked search of documents for each of a set of query items, by words they share.

Only words of the items can score, so a document is reduced to a bag: how often it holds
each of them.  Documents with the same bag and the same length factor score alike for
every item.  They form a class, found by a hash and verified by the bag itself, and each
class is scored once.  The best classes of an item then give way to their members.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.tables import table_path
from .corpus import materialize, read_documents, row_slices

TOP = 10
#: Items that go through the documents at once; more take several passes.
ITEMS_PER_PASS = 5_000
#: Classes times items that are scored at once.
BLOCK = 1_000_000
#: Percentage of a document's length factor that depends on its length.
LENGTH_PERCENT = 75

#: By byte: digits, letters and all of non-ASCII characters stay, A-Z in lower case; anything else is a space.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def bags(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms) and ``bag``: the numbers and counts of known terms as packed 32-bit pairs."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for rows in row_slices(batches):
            n, packed = [], []
            for text in rows.column("text").to_pylist():
                found = terms(text)
                n.append(len(found))
                held = sorted((numbers[t], tf) for t, tf in Counter(found).items() if t in numbers)
                packed.append(np.array(held, "<u4").tobytes())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(n, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "n", "bag"])

    docs = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, bag binary")


def document_counts(found: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each known term occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for rows in row_slices(batches, 4096):
            pairs = np.frombuffer(b"".join(rows.column("bag").to_pylist()), "<u4")
            total += np.bincount(pairs[::2], minlength=n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "df"])

    df = np.zeros(n_terms, np.int64)
    for row in found.select("bag").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        df[row["term"]] = row["df"]
    return df


def best_classes(classes: DataFrame, weights: np.ndarray, held: list[Counter], top: int) -> DataFrame:
    """``item`` (its place in ``held``), ``score``, ``class`` and ``first_id`` of each task's ``top`` classes for each item.

    ``held`` counts the terms of each item.
    """
    n_items = len(held)
    by_term: list[list[tuple[int, int]]] = [[] for _ in weights]
    for item, counts in enumerate(held):
        for term, n in counts.items():
            by_term[term].append((item, n))
    starts = np.cumsum([0, *map(len, by_term)])
    entries = np.array([e for of in by_term for e in of], np.int64).reshape(-1, 2)
    shared = classes.sparkSession.sparkContext.broadcast((weights, starts, entries))

    def score(bags: list[bytes], m: np.ndarray) -> np.ndarray:
        """Scores by class and item, from the entries of the terms that each class holds."""
        weights, starts, entries = shared.value
        pairs = np.frombuffer(b"".join(bags), "<u4").astype(np.int64).reshape(-1, 2)
        of = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
        term, tf = pairs.T
        gain = weights[term] * (1_000_000_000 * tf // (1_000 * tf + 8 * m[of]))
        scores = np.zeros((len(bags), n_items), np.int64)
        order = np.argsort(term, kind="stable")
        cuts = np.flatnonzero(np.r_[True, np.diff(term[order]) > 0, True])
        for a, b in zip(cuts, cuts[1:]):  # one term at a time: no class and no item comes twice
            mine = order[a:b]
            items, n = entries[starts[term[mine[0]]] : starts[term[mine[0]] + 1]].T
            scores[of[mine][:, None], items] += gain[mine][:, None] * n
        return scores

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for rows in row_slices(batches, max(1, BLOCK // n_items)):
            rows = rows.sort_by("first_id")  # so that a stable sort leaves equal scores in the order of ids
            scores = score(rows.column("bag").to_pylist(), rows.column("m").to_numpy())
            at = np.argsort(-scores, 0, kind="stable")[:top]
            item = np.broadcast_to(np.arange(n_items), at.shape)[scores[at, np.arange(n_items)] > 0]
            at = at[scores[at, np.arange(n_items)] > 0]
            found = pa.table([pa.array(item), pa.array(scores[at, item]), rows.column("first_id").take(pa.array(at)), rows.column("class").take(pa.array(at))], ["item", "score", "first_id", "class"])
            found = found if best is None else pa.concat_tables([best, found])
            found = found.sort_by([("item", "ascending"), ("score", "descending"), ("first_id", "ascending")])
            items = found.column("item").to_numpy()
            best = found.filter(pa.array(np.arange(len(items)) - np.searchsorted(items, items) < top)).combine_chunks()
        if best is not None:
            yield from best.to_batches()

    id_type = classes.schema["first_id"].dataType.simpleString()
    return classes.select("first_id", "class", "m", "bag").mapInArrow(run, f"item long, score long, first_id {id_type}, class long")


def search(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """The best documents for these items, which are few enough to be held by every task."""
    numbers: dict[bytes, int] = {}
    rows = items.orderBy("item_id").collect()
    items = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], StructType([StructField("item", LongType()), items.schema["item_id"]]))
    held = [Counter(numbers.setdefault(t, len(numbers)) for t in terms(r["text"])) for r in rows]
    found = materialize(bags(docs, numbers))
    n_docs, n_all = found.where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = document_counts(found, len(numbers))
    weights = np.array([math.floor(1_000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)

    factor = F.lit(100 - LENGTH_PERCENT) + F.expr(f"({LENGTH_PERCENT} * n * {n_docs}L) div {max(1, n_all)}L")
    members = found.where(F.length("bag") > 0).select("doc_id", "bag", factor.alias("m")).withColumn("hash", F.xxhash64("bag", "m"))
    classes = members.groupBy("hash", "m", "bag").agg(F.min("doc_id").alias("first_id"))  # equal hashes with other bags stay apart
    classes = materialize(classes.withColumn("class", F.monotonically_increasing_id()))

    # a class is among the best if its first member is, so no item needs more classes than documents
    first = lambda key: Window.partitionBy("item").orderBy(F.desc("score"), key)
    best = best_classes(classes, weights, held, top).withColumn("rank", F.row_number().over(first("first_id"))).where(F.col("rank") <= top).drop("rank", "first_id")
    best = materialize(best)
    chosen = classes.join(F.broadcast(best.select("class").distinct()), "class").select("class", "hash", "m", "bag")
    members = members.join(F.broadcast(chosen), ["hash", "m", "bag"]).select("class", "doc_id")
    place = F.row_number().over(Window.partitionBy("class").orderBy("doc_id"))
    members = members.withColumn("place", place).where(F.col("place") <= top).drop("place")
    ranked = best.join(members, "class").withColumn("rank", F.row_number().over(first("doc_id"))).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(items), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of each item: item_id, rank (from 1), doc_id and score, which is above 0.

    A term that few documents hold weighs more; more occurrences add less and less, and
    count for less in a long document.  Equal scores go by doc_id.  Rows without an id are
    ignored.  A null text has no terms.  Repeated documents are ranked each; of several
    rows of one item the one with the smallest text counts.
    """
    items = materialize(items.where("item_id is not null").groupBy("item_id").agg(F.min(F.col("text").cast("string")).alias("text")))
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    found = [search(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), top) for i in range(passes)]
    return reduce(DataFrame.union, found)


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share the most telling words with each benchmark item."""
    return rank_documents(read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
