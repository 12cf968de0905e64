import os
import random
import zlib

import numpy as np
import pytest

from tokenledger.llm.packing import WordIds, pack_pieces, pack_texts, plan

from .samples import SCHEMA, documents, odd_texts


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit(lengths, capacity):
    """The number of sequences that best fit needs when it places one piece at a time."""
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [f for f in free if f >= length]
        if fits:
            free.remove(min(fits))
            free.append(min(fits) - length)
        else:
            free.append(capacity - length)
    return len(free)


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = [min(100, int(rng.expovariate(1 / 20)) + 1) for _ in range(800)] + [rng.randint(30, 60)] * 300
    histogram = {x: lengths.count(x) for x in set(lengths)}
    used = {}
    for length, first, end, each, sequence, offset in plan(histogram, 100):
        for i in range(end - first):
            used.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
    assert sorted(x for row in used.values() for _, x in row) == sorted(lengths)
    for row in used.values():
        row.sort()
        assert row[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(row, row[1:])) and sum(row[-1]) <= 100
    assert len(used) == best_fit(lengths, 100)


@pytest.mark.parametrize("text", ["\u0938\u095c\u0915 road", "a\u09df, b", "\u05d0\ufb2a\u05d0. \ufb2a"])
def test_letters_that_come_apart_from_their_marks(text):
    from tokenizers import Tokenizer

    expected = Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(WordIds(tokenizer_file()).encode([text])[0], "<u4").tolist() == expected


def test_letters_of_every_script():
    from tokenizers import Tokenizer

    letters = [c for c in map(chr, range(0x20000)) if c.isalpha()][::5]
    texts = [f"a{c}b {c}, {c}{c}'s" for c in letters]
    expected = [e.ids for e in Tokenizer.from_file(tokenizer_file()).encode_batch_fast(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordIds(tokenizer_file()).encode(texts)] == expected


def test_only_what_is_not_letters_takes_the_slow_way():
    class Recorder:
        def __init__(self, tokenizer):
            self.tokenizer, self.seen = tokenizer, []

        def encode_batch_fast(self, texts, **options):
            self.seen += texts
            return self.tokenizer.encode_batch_fast(texts, **options)

    encoder = WordIds(tokenizer_file())
    encoder.tokenizer = Recorder(encoder.tokenizer)
    encoder.encode(["Plain words, (mostly) été*** and words###", "plain words, don't"])
    assert sorted(encoder.tokenizer.seen) == ["###", "(mostly)", "***", ",", "don't"]


def test_special_strings_have_their_own_ids(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr("tokenledger.llm.packing.CACHED_WORDS", 4)
    tokenizer, encoder = Tokenizer.from_file(tokenizer_file()), WordIds(tokenizer_file())
    for text in ["One<|endoftext|>'s two", "<|startoftext|><|endoftext|>", "<|ENDOFTEXT|> <|endoftext|>\n.", "a <|endoftext |> b"]:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_pieces_and_places(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = [*odd_texts(4), "Don't STOP! 1234 naïve ét\tx\x1cy", "word " * 9000]
    rows = pack_texts(documents(spark, texts)).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    expected = {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 4096):
            part = ids[at : at + 4096]
            expected[3 * i, at // 4096] = (at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert {k: (r["start"], r["length"], r["ids_crc32"]) for k, r in pieces.items()} == expected
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for row in places.values():
        row.sort()
        assert row[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(row, row[1:])) and sum(row[-1]) <= 4096


def test_repeated_rows_and_empty_table(spark):
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = pack_texts(twice).collect()
    assert sorted((r["sequence_id"], r["offset"]) for r in rows) == [(0, 0), (0, 3), (0, 6)]
    assert pack_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_full_pieces_take_whole_sequences(spark):
    pieces = spark.createDataFrame([(i, 0, 4) for i in range(5)], "doc_id long, piece int, length long")
    assert len({r["sequence_id"] for r in pack_pieces(pieces, 4).collect()}) == 5
