"""Near duplicates by SimHash: fingerprints, links within a bit radius, and groups.

Two fingerprints that differ in at most ``radius`` of 64 bits agree in at least two
of ``radius + 2`` equal bit blocks, so every link meets in the bucket of some pair of
blocks.  Buckets are compared bit-sliced: the fingerprints lie as vertical bit planes,
one machine word holds one bit of 64 fingerprints, and a carry-save counter adds up
the distances of all of them at once.  A block of comparisons is abandoned as soon as
every distance is beyond the radius.

Only distinct fingerprints are compared, so copies cost nothing.  A bucket of many
fingerprints is split into sections that are compared pair by pair in separate tasks,
and a comparison reports a spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import materialize, read_documents, row_slices, without_ids

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Fingerprints of one bucket that are compared as one section.
SECTION = 2_048
#: Fingerprints of small buckets that are compared together.
BLOCK = 512


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is set if over half of the shingle hashes have it.

    A to Z count as lower case.  Fewer words than a shingle form one shingle; no word gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, runs, repeat(SEED))), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[start : start + 65_536], axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint of the whole text as a signed long; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches):
            bits = [fingerprint(x.encode() if x else b"", shingle) for x in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"])

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def links(prints: np.ndarray, radius: int, queries: int = 64) -> np.ndarray:
    """A matrix that tells which distinct fingerprints are within ``radius`` bits of each other.

    ``queries`` fingerprints at a time are compared with all others, bit plane by bit plane.
    """
    n = len(prints)
    lanes = -(-n // 64) * 64
    bits = np.zeros((lanes, 64), np.uint8)
    bits[:n] = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1).view(np.uint64)
    width = radius.bit_length()
    offset = (1 << width) - 1 - radius  # with this start, a counter overflows at the first distance over the radius
    full = ~np.uint64(0)
    found = np.zeros((n, n), bool)
    for at in range(0, n, queries):
        own = bits[at : min(at + queries, n)]
        done = np.zeros((len(own), lanes), np.uint8)
        done[:, n:] = 1
        done[np.arange(len(own)), at + np.arange(len(own))] = 1
        beyond = np.packbits(done, axis=1).view(np.uint64)
        counter = [np.full(beyond.shape, full if offset >> k & 1 else np.uint64(0)) for k in range(width)]
        for b in range(64):
            carry = planes[b] ^ np.where(own[:, b, None] == 1, full, np.uint64(0))
            for k in range(width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            beyond |= carry
            if b % 8 == 7 and (beyond == full).all():
                break
        else:
            found[at : at + len(own)] = np.unpackbits((~beyond).view(np.uint8), axis=1)[:, :n]
    return found


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs (fingerprint, smallest one of its group) that join exactly what ``links`` joins."""
    prints = np.unique(prints)
    found = links(prints, radius)
    free, out = found.any(axis=1), []
    for i in np.flatnonzero(free):
        if not free[i]:
            continue
        free[i] = False
        reached = found[i] & free
        while reached.any():
            free &= ~reached
            out += [(int(prints[j]), int(prints[i])) for j in np.flatnonzero(reached)]
            reached = found[reached].any(axis=0) & free
    return out


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) between the distinct fingerprints in column ``bits``.

    Fingerprints are in one connected group of these links if and only if steps of
    at most ``radius`` differing bits lead from one to the other.
    """
    blocks = radius + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    pairs = [m - (1 << 64) if m >> 63 else m for m in (masks[i] | masks[j] for i, j in combinations(range(blocks), 2))]
    keys = F.array(*(F.struct(F.lit(i).alias("pair"), F.col("bits").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(pairs)))
    placed = prints.select("bits", F.explode(keys).alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sections = F.ceil(F.col("n") / SECTION)
    own = F.pmod(F.xxhash64("bits"), sections)
    met = (
        placed.join(sizes, "bucket")
        .select("bucket", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), sections - 1)).alias("other"))
        .groupBy("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("bits").alias("bits"))
        .select("bits")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(groups: list[np.ndarray]) -> pa.RecordBatch:
            out = np.array(spanning_links(np.concatenate(groups), radius), np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], ["a", "b"])

        waiting, held = [], 0
        for rows in row_slices(batches, 1024):
            for group in rows.column("bits"):
                group = group.values.to_numpy().view(np.uint64)
                if waiting and held + len(group) > BLOCK:
                    yield result(waiting)
                    waiting, held = [], 0
                waiting.append(group)
                held += len(group)
        if waiting:
            yield result(waiting)

    return met.mapInArrow(compare, "a long, b long")


def connected(edges: DataFrame) -> DataFrame:
    """The smallest member (``root``) of the group of each ``node`` that edges (``a``, ``b``) join.

    Alternates two star operations, which hang neighbours under ever smaller members,
    until nothing changes.  Each round is stored, so a lost executor costs one round.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = materialize(small.select("e.*").where("a <> b").distinct())


def group_documents(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of each document.

    ``component_id`` is the smallest doc_id that links lead to, itself included.
    Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Rows that share a doc_id are one document with several texts.  A null doc_id
    joins a group but never names it.
    """
    prints = materialize(add_fingerprints(docs, shingle))
    first = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    roots = connected(near_links(first.select("bits"), radius))
    grouped = first.join(roots, first["bits"] == roots["node"], "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    named = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(named, "root").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = group_documents(read_documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id.

    Rows that share a doc_id stay or go together; one whose doc_id is null stays.
    """
    groups = group_documents(docs)
    return without_ids(docs, materialize(groups.where("doc_id <> component_id").select("doc_id")))
