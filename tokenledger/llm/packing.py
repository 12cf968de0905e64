"""Packing of tokenised documents into training sequences of a fixed capacity.

The plan is made over the length histogram, which has at most ``capacity`` entries
however large the corpus is: best fit in decreasing order places whole runs of equal
pieces at once.  Pieces then take the planned places by a join on their length and
their rank among pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import pairwise
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import materialize, number_rows, read_documents, row_slices, tidy

CAPACITY = 4_096
END_ID = 1
#: Text bytes that a task splits into words at a time; each different word is an object of ten times its size.
SPLIT_BYTES = 1 << 19
#: Words whose ids a task remembers, and their letters.
CACHED_WORDS, CACHED_BYTES = 400_000, 16 << 20


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit in decreasing order over ``{length: pieces}``.

    Each entry (length, first_rank, end_rank, per_sequence, first_sequence, offset) places
    the pieces of one length with those ranks: ``per_sequence`` of them side by side from
    ``offset`` on in each sequence from ``first_sequence`` on.
    """
    space: dict[int, list[tuple[int, int]]] = {}  # free tokens: ranges (first sequence, sequences)
    sizes: list[int] = []  # the keys of space, ascending
    out, made = [], 0

    def put(free: int, first: int, n: int) -> None:
        if free and n:
            if free not in space:
                insort(sizes, free)
                space[free] = []
            space[free].append((first, n))

    for length in sorted(histogram, reverse=True):
        rank, count = 0, histogram[length]
        while rank < count:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                first, n = space[free].pop()
                if not space[free]:
                    del space[free], sizes[at]
            else:
                free, first, n = capacity, made, -(-(count - rank) // (capacity // length))
                made += n
            each = min(free // length, count - rank)
            used = min(n, (count - rank) // each)
            out.append((length, rank, rank + used * each, each, first, capacity - free))
            rank += used * each
            put(free - each * length, first, used)
            put(free, first + used, n - used)
    return out


def only_letters(word: str) -> bool:
    """Whether a word is letters alone, also in the composed form that the tokenizer reads, which parts some letters from their marks."""
    return word.isalpha() and (word.isascii() or normalize("NFC", word).isalpha())


def lower_lines(text: str) -> str:
    """The lower-case words of a text, one a line."""
    # a capital sigma has two lower-case forms, of which the tokenizer knows one
    return text.replace("\u03a3", "\u03c3").lower().replace(" ", "\n")


class WordIds:
    """Token ids of words, remembered as packed 32-bit numbers.

    The tokenizer lower-cases, drops white space and never joins what it separates, so a
    text's ids are those of its lower-case words in a row.  Special strings such as
    ``<|endoftext|>`` have an id of their own, but only as written: they are found before
    the text is lower-cased.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items() if token.special}
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        #: Ids of special strings, with a space before them, which no word has.
        self.special_ids = {f" {s}": np.array([i], "<u4").tobytes() for s, i in special.items()}
        self.tokenizer.encode_special_tokens = True  # what looks special in lower case only is ordinary text
        #: The same vocabulary for composed lower-case letters, without the patterns that take half the time.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        """Free the words remembered."""
        self.known: dict[str, bytes] = dict(self.special_ids)
        self.known_bytes = 0

    def _lines(self, text: str) -> str:
        """The lower-case words and the special strings of a text, one a line."""
        lines, start = [], 0
        for found in self.special.finditer(text):
            lines += [lower_lines(text[start : found.start()]), f" {found.group()}"]
            start = found.end()
        return "\n".join([*lines, lower_lines(text[start:])])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text; a null text has none."""
        words = pc.split_pattern(pa.array([self._lines(t or "") for t in texts], pa.large_string()), "\n")
        coded = words.values.dictionary_encode()  # only different words become Python objects
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = set(distinct).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS or self.known_bytes + sum(map(len, new)) > CACHED_BYTES:
            self.forget()
            new = set(distinct).difference(self.known)
        self.known_bytes += sum(map(len, new))
        self._learn(new)
        ids = pa.array(list(map(self.known.__getitem__, distinct)), pa.large_binary()).take(coded.indices)
        _, ends, packed = ids.buffers()
        cuts = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        return [packed[a:b].to_pybytes() for a, b in pairwise(cuts)]

    def _learn(self, words: set[str]) -> None:
        ends = {w: w.rstrip(punctuation) for w in words if not only_letters(w)}
        ended = {w: head for w, head in ends.items() if head != w and only_letters(head)}
        whole = list(words.difference(ends).union(ended.values()).difference(self.known))
        rest = list({w[len(head) :] for w, head in ended.items()}.union(ends.keys() - ended.keys()).difference(self.known))
        ids = np.array(self.letters.encode_batch_fast([normalize("NFC", " ".join(whole))], add_special_tokens=False)[0].ids, "<u4")
        cuts = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        packed = ids.tobytes()
        self.known.update(zip(whole, map(packed.__getitem__, map(slice, [0, *cuts], cuts)), strict=True))  # letters alone are one word each
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        self.known.update((w, self.known[head] + self.known[w[len(head) :]]) for w, head in ended.items())


_loaded: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The tokenizer of this Python process, loaded once."""
    if path not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _loaded[path] = WordIds(path)
    return _loaded[path]


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise each text, end it with the end id, and cut what is longer than ``capacity``.

    One row a piece: doc_id, piece, start, length and ids_crc32.  A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_file)
        end = np.array([END_ID], "<u4").tobytes()
        for rows in row_slices(batches, size=SPLIT_BYTES):
            out = []
            for i, ids in enumerate(encoder.encode(rows.column("text").to_pylist())):
                ids += end
                step = 4 * capacity
                out += [(i, at // step, at // 4, min(step, len(ids) - at) // 4, zlib.crc32(ids[at : at + step])) for at in range(0, len(ids), step)]
            of, piece, start, length, crc = (np.array(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )
        encoder.forget()

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(tidy(run), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens."""
    pieces = materialize(pieces)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    names = ["length", "first_rank", "end_rank", "per_sequence", "first_sequence", "first_offset"]
    places = np.array(plan(histogram, capacity), np.int64).reshape(-1, len(names))
    entries = pieces.sparkSession.createDataFrame(pa.table(list(places.T), names))  # from Arrow, no Python worker has to start
    ranked = number_rows(pieces, ["length"], ["doc_id", "piece"], "rank")
    at = F.col("rank") - F.col("first_rank")
    taken = ranked.join(F.broadcast(entries), (ranked["length"] == entries["length"]) & F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1))
    return taken.select(
        *(ranked[c] for c in pieces.columns),
        (F.col("first_sequence") + F.floor(at / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + at % F.col("per_sequence") * ranked["length"]).alias("offset"),
    )


def pack_texts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pack whole texts; rows may repeat, and each is packed."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(cut_pieces(docs, path))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    return pack_texts(read_documents(spark, tables_dir))
