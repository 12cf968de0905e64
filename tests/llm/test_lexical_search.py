import math
import random
import re
from collections import Counter

import pytest

from tokenledger.llm import lexical_search
from tokenledger.llm.lexical_search import rank_documents

from .samples import SCHEMA, documents, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, items, top):
    held = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    total, n_docs = sum(sum(c.values()) for _, c in held), sum(1 for _, c in held if c)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, tf in held:
            m = 25 + 75 * sum(tf.values()) * n_docs // max(1, total)
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * tf[t] // (1000 * tf[t] + 8 * m)) for t in TERM.findall((text or "").translate(LOWER)))
            scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:top], 1) if s < 0]
    return sorted(out)


@pytest.mark.parametrize("per_pass, block", [(5000, 1_000_000), (3, 40)])
def test_equals_brute_force(spark, monkeypatch, per_pass, block):
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", per_pass)
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    rng = random.Random(4)
    texts = odd_texts(8) + ["w1 w2 w3"] * 30 + ["W1; w2_w3 É9 \x7fx", "ééa Éa"]
    rng.shuffle(texts)
    items = [(i, " ".join(rng.choices([f"w{j}" for j in range(14)] + ["éa", "Éa", "X", "absent"], k=rng.randint(1, 9)))) for i in range(9)]
    items += [(20, None), (21, ""), (22, "nowhere else"), (23, "W1 w1 w1")]
    docs = documents(spark, texts)
    table = spark.createDataFrame(items, "item_id long, text string")
    for top in (10, 2):
        got = rank_documents(docs.repartition(3), table, top)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect())) == brute_force([(3 * i, t) for i, t in enumerate(texts)], items, top)


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(spark.createDataFrame([], SCHEMA), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
    assert rank_documents(documents(spark, [None, "", "!"]), items).collect() == []


def test_rows_without_an_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a a"), (1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (5, "b"), (5, "a")], "item_id long, text string")
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in rank_documents(docs, items).orderBy("rank").collect()] == [(5, 1, 1), (5, 2, 1)]
