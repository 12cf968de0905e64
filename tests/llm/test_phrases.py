import random
import re
from collections import Counter

import numpy as np
import pytest

from tokenledger.llm import phrases
from tokenledger.llm.phrases import Trie, mine_phrases

from .samples import SCHEMA, odd_texts

LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(rows, min_count, longest, top):
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        seen = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                seen.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(v for k, v in f.items() if len(k) == 1)
        candidates = {k: a for k, a in f.items() if len(k) > 1 and a >= min_count}
        inside = {k: max((b for j, b in candidates.items() if len(j) > len(k) and any(j[i : i + len(k)] == k for i in range(len(j)))), default=0) for k in candidates}
        scored = []
        for k, a in candidates.items():
            if inside[k] < a:
                score, cut = min((1000 * a * n // (f[k[:i]] * f[k[i:]]), i) for i in range(1, len(k)))
                scored.append((-score, -a, " ".join(k).encode(), f[k[:cut]], f[k[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("trie_phrases", [1_000_000, 30])
def test_equals_brute_force(spark, monkeypatch, trie_phrases):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    monkeypatch.setattr(phrases, "HELD", 50)
    rng = random.Random(3)
    texts = odd_texts(5) + ["É étÉ; a\tb c.d e f", "new york city, new york city! New York City", "of the and of the and of the"] * 3
    rows = [(t, rng.choice(["en", "de", None])) for t in texts]
    docs = spark.createDataFrame([(i, t, lang, None, None) for i, (t, lang) in enumerate(rows)], SCHEMA)
    for min_count, top in ((3, 1000), (2, 5)):
        got = mine_phrases(docs, min_count, 4, top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == brute_force(rows, min_count, 4, top)


def test_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
    rare = spark.createDataFrame([(1, "just once", "en", "s", 9), (2, None, None, None, None)], SCHEMA)
    assert mine_phrases(rare).collect() == []


def test_trie_accepts_its_rows_only():
    rng = np.random.default_rng(1)
    rows = np.unique(rng.integers(1, 40, (3000, 3)) // rng.integers(1, 4, (3000, 1)) + 1, axis=0)
    trie, known = Trie(rows, 50), set(map(tuple, rows))
    tried = np.concatenate([rows, rng.integers(0, 51, (5000, 3))])
    states = np.ones(len(tried), np.int64)
    for words in tried.T:
        states = trie.step(states, words)
    assert [tuple(r) in known for r in tried] == (trie.row[states] >= 0).tolist()
    assert (trie.row[states[: len(rows)]] == np.arange(len(rows))).all()
