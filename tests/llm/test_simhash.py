import random

import numpy as np
import pytest
import xxhash

from tokenledger.llm import simhash
from tokenledger.llm.simhash import fingerprint, group_documents, links, near_links

from .samples import SCHEMA, documents, odd_texts


def plain_fingerprint(text):
    words = "".join(c.lower() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in text or "").encode().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """Smallest key of each connected group, by comparing all pairs."""
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint():
    for text in odd_texts(2):
        assert fingerprint((text or "").encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_links_are_all_pairs_within_the_radius(radius):
    rng = random.Random(radius)
    base = [rng.getrandbits(64) for _ in range(5)]
    prints = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(k % 5)) & (1 << 64) - 1 for b in base for k in range(40)})
    found = links(np.array(prints, np.uint64), radius)
    assert found.tolist() == [[a != b and (a ^ b).bit_count() <= radius for b in prints] for a in prints]


@pytest.mark.parametrize("section", [4, 2048])
def test_groups_equal_brute_force(spark, monkeypatch, section):
    monkeypatch.setattr(simhash, "SECTION", section)
    texts = odd_texts(3, words=3, rows=80)
    got = {r["doc_id"]: r for r in group_documents(documents(spark, texts)).collect()}
    prints = {3 * i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {k: r["bits"] & (1 << 64) - 1 for k, r in got.items()} == prints
    assert {k: r["component_id"] for k, r in got.items()} == groups(prints, 2)


def test_chains_and_crowded_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SECTION", 8)
    rng = random.Random(5)
    chain = [rng.getrandbits(64)]
    for i in range(60):
        chain.append(chain[-1] ^ (1 << i) ^ (1 << (i + 1)))
    far = [rng.getrandbits(64) for _ in range(20)]
    rows = [(x - (1 << 64) if x >> 63 else x,) for x in {*chain, *far}]
    roots = {r["node"]: r["root"] for r in simhash.connected(near_links(spark.createDataFrame(rows, "bits long"))).collect()}
    assert len(roots) == len(set(chain)) - 1
    assert len(set(roots.values())) == 1


def test_empty_table(spark):
    assert group_documents(spark.createDataFrame([], SCHEMA)).collect() == []
