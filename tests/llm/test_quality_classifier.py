import random

import numpy as np

from tokenledger.llm.quality_classifier import FEATURES, describe, good_share, grade_documents, score_quality
from tokenledger.llm.toxicity import read_labels

from .samples import SCHEMA, documents


def made_up(rng, good):
    # made up for the test: plain sentences, or the same words with marks and repeats
    words = rng.choices(["tree", "house", "walks", "the", "of", "green", "river"], k=rng.randint(20, 60))
    return " ".join(words).capitalize() + "." if good else " | ".join(w for w in words for _ in range(2))


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = grade_documents(spark, tables).where("held_out").join(read_labels(spark, tables), "doc_id")
    seen = {(r["quality"], r["predicted"]): r["count"] for r in scored.groupBy("quality", "predicted").count().collect()}
    assert seen[1, 1] / (seen[1, 1] + seen.get((1, 0), 0)) > 0.98
    assert seen[0, 0] / (seen[0, 0] + seen.get((0, 1), 0)) > 0.9


def test_learns_from_good_and_unlabelled_texts(spark):
    rng = random.Random(5)
    good = [rng.random() < 0.6 for _ in range(600)]
    texts = [made_up(rng, g) for g in good] + [None, "", " \n ", "x" * 200_000, texts_repeat := "The tree walks.", texts_repeat]
    docs = documents(spark, texts).withColumnRenamed("source", "score")
    trusted = docs.select("doc_id").where("doc_id < 900").collect()
    trusted = spark.createDataFrame([(r["doc_id"],) for r in trusted if good[r["doc_id"] // 3]], "doc_id long")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, trusted).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[3 * i] > 0.5) == g for i, g in enumerate(good)]) > 0.98


def test_share_of_good_texts_is_estimated():
    rng = random.Random(6)
    features = lambda share, n: np.stack([describe(made_up(rng, rng.random() < share)) for _ in range(n)])
    for share in (0.3, 0.8):
        assert abs(good_share(features(1, 1000), features(share, 2000)) - share) < 0.07


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert [r["score"] for r in score_quality(documents(spark, ["a", None]), none).collect()] == [0, 0]
    assert score_quality(spark.createDataFrame([], SCHEMA), none).collect() == []
    assert describe(None).shape == (FEATURES,) and (describe(None) == describe("")).all()
