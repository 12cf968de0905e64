import numpy as np

from tokenledger.llm.shards import assign_shards, jump, shard_documents


def plain_jump(key, shards):
    at, step = -1, 0
    while step < shards:
        at = step
        key = (key * 2862933555777941757 + 1) % 2**64
        step = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_jump_hash():
    keys = [0, 1, 2**64 - 1, *np.random.default_rng(0).integers(0, 2**63, 500).tolist()]
    for shards in (1, 2, 8, 9, 1000):
        assert jump(np.array(keys, np.uint64), shards).tolist() == [plain_jump(k, shards) for k in keys]


def test_growth_moves_rows_only_into_the_new_shard_and_slots_are_gapless(spark):
    rows = assign_shards(spark.range(30_000).withColumnRenamed("id", "key"), "key", 8).collect()
    sizes = [0] * 8
    for r in rows:
        assert r["grown_shard"] in (r["shard"], 8)
        sizes[r["shard"]] += 1
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, i) for s in range(8) for i in range(sizes[s])]
    moved = sum(r["grown_shard"] == 8 for r in rows)
    assert abs(moved - 30_000 / 9) < 250
    assert max(sizes) < 1.1 * min(sizes)


def test_null_repeated_and_missing_keys(spark):
    rows = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "key string")
    got = assign_shards(rows, "key", 3).collect()
    assert len(got) == 4 and len({(r["key"], r["shard"]) for r in got}) == 2
    assert assign_shards(rows.limit(0), "key", 3).collect() == []


def test_whole_table(spark, odd_dir):
    rows = shard_documents(spark, odd_dir).collect()
    assert len(rows) == 1000 and min(r["size"] for r in rows) >= 1


def test_columns_named_like_helpers_are_kept(spark):
    rows = [(i, "same", i) for i in range(50)]
    placed = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, _start long"), "doc_id", 4).collect()
    assert [r["doc_id"] for r in placed] != [] and all(r["_start"] == r["doc_id"] for r in placed)
