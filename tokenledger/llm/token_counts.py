"""Token counts of the sections of documents.

A document is encoded once, as a whole, because tokens may reach over the end of a
section.  Every token covers a span of the text's bytes; spans are matched with the
sections, here the lines, and a rule says who gets a token that crosses a boundary.
Counts of sections thus always add up to the count of the document.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_documents, row_slices

#: How byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rules for tokens that cross a boundary.
START, MOST = "start", "most"


class Spans:
    """Byte spans of the tokens of a text, by a rank file of a byte-level vocabulary."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.size[rank] = len(token)

    def ends(self, text: str) -> np.ndarray:
        """Where each token ends; it starts where the one before ends."""
        return np.cumsum(self.size[self.encoding.encode_ordinary(text)])


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str = START) -> np.ndarray:
    """Tokens per section.  Both arguments are ascending and end with the text.

    Rule ``start``: a token belongs to the section that holds its first byte.  Rule
    ``most``: to the one that holds most of its bytes, the first of equals.
    """
    starts = np.concatenate([[0], token_ends[:-1]]).astype(np.int64)
    owner = np.searchsorted(section_ends, starts, side="right")
    if rule == MOST:
        last = np.searchsorted(section_ends, token_ends - 1, side="right")
        bounds = np.concatenate([[0], section_ends])
        for i in np.flatnonzero(last > owner):
            inside = range(owner[i], last[i] + 1)
            owner[i] = max(inside, key=lambda s: (min(bounds[s + 1], token_ends[i]) - max(bounds[s], starts[i]), -s))
    return np.bincount(owner, minlength=len(section_ends))


def count_tokens(docs: DataFrame, rank_file: str, rule: str = START) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``line_tokens``, the tokens of each line with its line break.

    A null or empty text has no tokens and no lines.  The last line is what follows the
    last line break, if anything does.
    """
    if rule not in (START, MOST):
        raise ValueError(f"unknown rule {rule!r}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = Spans(rank_file)
        for rows in row_slices(batches):
            totals, lines = [], []
            for text in rows.column("text").to_pylist():
                if not text:
                    totals.append(0)
                    lines.append([])
                    continue
                data = np.frombuffer(text.encode(), np.uint8)
                ends = np.flatnonzero(data == 10) + 1
                if not len(ends) or ends[-1] < len(data):
                    ends = np.append(ends, len(data))
                tokens = spans.ends(text)
                totals.append(len(tokens))
                lines.append(allocate(tokens, ends, rule))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(totals, pa.int64()), pa.array(lines, pa.list_(pa.int64()))], ["doc_id", "n_tokens", "line_tokens"])

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, line_tokens array<long>")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document and each of its lines."""
    return count_tokens(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
