"""Removal of passages that an earlier document, or an earlier place, already holds.

Every run of ``window`` consecutive words gets a Rabin-Karp hash.  A word goes if
some window that covers it repeats an earlier window: one in a document with a
smaller ``doc_id``, or further up in the same document.  Repeated windows that
overlap or touch merge into one removal interval.

How it runs.  Documents are dealt by ``doc_id`` range into chunks of bounded size.
A chunk hashes its windows, settles repeats inside itself, and sends each
remaining hash once, packed and sorted, to the bucket that counts that hash range.
A bucket answers every chunk with the hashes that some earlier chunk holds.  The
hashes of a frequent passage are thus merged before the shuffle, and neither a
chunk nor a bucket grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import free_memory, read_documents, row_slices

WINDOW_WORDS = 20
#: Text bytes that one task hashes at a time.
CHUNK_BYTES = 6_000_000
#: Text bytes of a chunk whose words are in memory at a time; positions and hashes take many times the text.
SLICE_BYTES = 1 << 20
#: Quantiles of doc_id that the driver asks for; between two of them, ids are split evenly.
MAX_QUANTILES = 2_000

BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """Words of a column of texts: byte bounds, 64-bit hashes and the first word of each text.

    Words are runs of bytes other than space and the controls 9 to 13.  A null
    text has none.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.offsets = offsets - offsets[0]
        values = texts.buffers()[2]
        self.bytes = np.frombuffer(values, dtype=np.uint8)[offsets[0] : offsets[-1]] if values is not None else np.zeros(0, np.uint8)
        inside = (self.bytes != 32) & ((self.bytes < 9) | (self.bytes > 13))
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        at = self.offsets[:-1][np.diff(self.offsets) > 0]
        first[at] = inside[at]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        ends = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        last[ends] = inside[ends]
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        self.first_word = np.searchsorted(self.start, self.offsets)

    def hashes(self) -> np.ndarray:
        """One hash a word, of its bytes in order."""
        out = np.zeros(len(self.start), np.uint64)
        length = self.end - self.start
        active = np.arange(len(out))
        for i in range(int(length.max(initial=0))):
            active = active[length[active] > i]
            if len(active) < 64:  # the few longest words, one by one
                for k in active:
                    h = int(out[k])
                    for b in self.bytes[self.start[k] + i : self.end[k]].tobytes():
                        h = (h * int(BYTE_BASE) + b + 1) & 0xFFFFFFFFFFFFFFFF
                    out[k] = h
                break
            out[active] = out[active] * BYTE_BASE + self.bytes[self.start[active] + i] + np.uint64(1)
        return _mixed(out)

    def window_starts(self, size: int) -> np.ndarray:
        """First word of every run of ``size`` words inside one text."""
        text_end = np.repeat(self.first_word[1:], np.diff(self.first_word))
        return np.flatnonzero(np.arange(len(text_end)) + size <= text_end)

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash of every run of ``size`` words inside one text."""
        words = self.hashes()
        n = len(words) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        rolled = np.zeros(n, np.uint64)
        for i in range(size):
            rolled = rolled * WORD_BASE + words[i : i + n]
        return _mixed(rolled[self.window_starts(size)])


def _in_order(table: pa.Table) -> pa.Table:
    keys = [("doc_id", "ascending"), ("text", "ascending")]
    return table.take(pc.sort_indices(table, sort_keys=keys, null_placement="at_start")).combine_chunks()


def _slices(table: pa.Table) -> Iterator[pa.RecordBatch]:
    return row_slices(table.to_batches(), 65_536, SLICE_BYTES)


def _window_hashes(table: pa.Table, window: int) -> np.ndarray:
    """The hashes of all windows of a table's texts, in order."""
    return np.concatenate([np.zeros(0, np.uint64), *(Words(rows.column("text")).window_hashes(window) for rows in _slices(table))])


def _unpacked(messages: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_buffer(), np.uint64) for x in messages)])


def _freed(out: pa.Table) -> pa.Table:
    free_memory()
    return out


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are among ``known``."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _without(rows: pa.RecordBatch, words: Words, starts: np.ndarray, window: int) -> pa.RecordBatch:
    """Rows without the words of the windows at ``starts``, and with what was removed."""
    change = np.zeros(len(words.start) + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    gone = np.cumsum(change[:-1]) > 0
    # intervals never cross texts: a text's first word starts a new one
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    heads = words.first_word[:-1][np.diff(words.first_word) > 0]
    opens[heads] = gone[heads]
    closes = gone.copy()
    closes[:-1] &= ~gone[1:]
    tails = words.first_word[1:][np.diff(words.first_word) > 0] - 1
    closes[tails] = gone[tails]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    place = np.searchsorted(begin, words.first_word)
    shift = np.repeat(words.first_word[:-1], np.diff(place))
    spans = pa.StructArray.from_arrays([pa.array(begin - shift, pa.int64()), pa.array(end - shift, pa.int64())], names=["start", "end"])
    total = np.concatenate([[0], np.cumsum(gone)])
    n_removed = total[words.first_word[1:]] - total[words.first_word[:-1]]
    changed = np.flatnonzero(n_removed)
    kept = rows.column("text").to_pylist() if len(changed) else None
    for i in changed:
        at, to = words.first_word[i], words.first_word[i + 1]
        data = words.bytes[words.offsets[i] : words.offsets[i + 1]].tobytes()
        pieces, free = [], at
        for b, e in [*zip(begin[place[i] : place[i + 1]], end[place[i] : place[i + 1]]), (to, to)]:
            if b > free:
                pieces.append(data[words.start[free] - words.offsets[i] : words.end[b - 1] - words.offsets[i]])
            free = e
        kept[i] = b" ".join(pieces).decode()
    if kept is not None:
        field = rows.schema.field("text")
        rows = rows.set_column(rows.schema.get_field_index("text"), field, pa.array(kept, field.type))
    return (
        rows.append_column("n_words", pa.array(np.diff(words.first_word), pa.int64()))
        .append_column("n_removed", pa.array(n_removed, pa.int64()))
        .append_column("removed", pa.ListArray.from_arrays(pa.array(place, pa.int32()), spans))
    )


def _with_chunks(docs: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Add ``_chunk``: ranges of doc_id that hold about ``chunk_bytes`` of text each, numbered in order."""
    size, low, high = docs.agg(F.sum(F.octet_length("text")), F.min("doc_id"), F.max("doc_id")).first()
    wanted = max(1, math.ceil((size or 0) / chunk_bytes))
    if wanted == 1 or low == high:
        return docs.withColumn("_chunk", F.lit(0)), 1
    quantiles = min(wanted, MAX_QUANTILES)
    inner = docs.approxQuantile("doc_id", [i / quantiles for i in range(1, quantiles)], 0.2 / quantiles)
    bounds = [float(low), *sorted({b for b in inner if low < b < high}), float(high)]
    split = math.ceil(wanted / quantiles)
    bounds = [a + (b - a) * i / split for a, b in zip(bounds, bounds[1:]) for i in range(split)]
    bounds = [-math.inf, *sorted(set(bounds))[1:], math.inf]
    numbered = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf)))
    dealt = Bucketizer(splits=bounds, inputCol="_id", outputCol="_chunk").transform(numbered)
    return dealt.withColumn("_chunk", F.col("_chunk").cast("int")).drop("_id"), len(bounds) - 1


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Remove from ``docs.text`` all words of windows that occur earlier.

    Returns the columns of ``docs``, with ``text`` shortened, plus ``n_words`` and
    ``n_removed`` (long) and ``removed``: the removal intervals as word positions,
    first included and last excluded.  White space between kept words stays as it
    is; one space stands for each removed interval between kept words.

    Null and empty texts come back unchanged, with no words.  Null ids come before
    all others; rows with one doc_id are taken in the order of their texts, so that
    of two equal rows one is emptied.  Columns of ``docs`` that have the name of an
    added one are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "removed", "_chunk")
    dealt, n_chunks = _with_chunks(docs, chunk_bytes)
    edges = np.array([(i << 64) // n_chunks for i in range(1, n_chunks)], dtype=np.uint64)

    def send(table: pa.Table) -> pa.Table:
        chunk = table["_chunk"][0].as_py()
        found = np.unique(_window_hashes(table, window))
        parts = np.split(found, np.searchsorted(found, edges))
        full = [i for i, part in enumerate(parts) if len(part)]
        return pa.table({"bucket": pa.array(full, pa.int32()), "_chunk": pa.array([chunk] * len(full), pa.int32()), "hashes": pa.array([parts[i].tobytes() for i in full], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("_chunk")
        chunks = table["_chunk"].to_numpy()
        hashes, owner = _unpacked(table["hashes"]), np.repeat(chunks, pc.binary_length(table["hashes"]).to_numpy() // 8)
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        later = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        later = later[np.argsort(owner[later], kind="stable")]
        to, first = np.unique(owner[later], return_index=True)
        known = np.split(hashes[later], first[1:]) if len(to) else []
        return pa.table({"_chunk": pa.array(to, pa.int32()), "hashes": pa.array([x.tobytes() for x in known], pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _in_order(table)
        hashes = _window_hashes(table, window)
        again = np.ones(len(hashes), bool)
        again[np.unique(hashes, return_index=True)[1]] = False
        again |= _among(hashes, _unpacked(answers["hashes"]))
        del hashes
        out, done = [], 0
        for rows in _slices(table.drop_columns(["_chunk"])):
            words = Words(rows.column("text"))
            starts = words.window_starts(window)
            out.append(_without(rows, words, starts[again[done : done + len(starts)]], window))
            done += len(starts)
        return pa.Table.from_batches(out)

    sent = dealt.groupBy("_chunk").applyInArrow(lambda table: _freed(send(table)), "bucket int, _chunk int, hashes binary")
    answers = sent.groupBy("bucket").applyInArrow(lambda table: _freed(answer(table)), "_chunk int, hashes binary")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    schema = f"{columns}, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    return dealt.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(lambda table, known: _freed(cut(table, known)), schema)


def kept_words(text: str = "text"):
    """The words of a text, joined by one space."""
    return F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "))


def deduplicate_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What passage removal does to each document: words before and removed, and a digest of the words kept."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept_words().cast("binary"), 256).alias("kept_sha256"), "removed")
