import re
import tracemalloc

import pyarrow as pa
import pytest

from tokenledger.llm.repeated_passages import _window_hashes, kept_words, remove_repeats

from .samples import SCHEMA, documents, odd_texts


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, window):
    """Kept words and removed positions, by a plain walk over all windows in order."""
    seen, out = set(), []
    for _, text in rows:
        words = words_of(text)
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        out.append(([w for i, w in enumerate(words) if i not in gone], gone))
    return out


@pytest.mark.parametrize("chunk_bytes", [500, 1_000_000])
def test_matches_a_plain_walk_over_all_windows(spark, chunk_bytes):
    texts = odd_texts(1, words=3)
    docs = documents(spark, texts).repartition(5)
    got = {r["doc_id"]: r for r in remove_repeats(docs, 4, chunk_bytes).withColumn("kept", kept_words()).collect()}
    assert len(got) == len(texts)
    for (doc_id, text), (kept, gone) in zip(((3 * i, t) for i, t in enumerate(texts)), brute_force(list(enumerate(texts)), 4)):
        row = got[doc_id]
        assert row["kept"] == " ".join(kept)
        assert (row["n_words"], row["n_removed"]) == (len(words_of(text)), len(gone))
        assert {i for s in row["removed"] for i in range(s["start"], s["end"])} == gone
        assert all(a["end"] < b["start"] for a, b in zip(row["removed"], row["removed"][1:])), "intervals are maximal"
        if not gone:
            assert row["text"] == text


def test_repeated_ids_null_ids_and_clashing_columns(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    docs = spark.createDataFrame([(7, passage, 1), (7, passage, 2), (None, passage, 3)], "doc_id long, text string, n_words int")
    got = remove_repeats(docs).collect()
    assert sorted(r["n_removed"] for r in got) == [0, 20, 20]
    assert next(r for r in got if r["doc_id"] is None)["n_removed"] == 0


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_hashing_a_chunk_takes_little_more_than_its_hashes():
    text = " ".join(f"w{i % 997}" for i in range(500))
    table = pa.table({"text": [text] * 2000})
    tracemalloc.start()
    try:
        hashes = _window_hashes(table, 20)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(hashes) == 2000 * 481
    assert peak < 5 * hashes.nbytes
