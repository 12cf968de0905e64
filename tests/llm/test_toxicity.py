import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokenledger.llm.corpus import is_held_out, read_documents
from tokenledger.llm.toxicity import CODES, WIDTH, Reader, collect_counts, letter_triples, read_labels, remove_toxic, score_documents, score_texts

from .samples import SCHEMA, documents, odd_texts

# made-up insults, as a filter meets them
PLAIN = "you are an idiot and a loser , what stupid trash is this , scum that he is , the clown said so to me as well "


@pytest.fixture(scope="module")
def counts(spark):
    return collect_counts(letter_triples(documents(spark, [PLAIN] * 50)))


def test_letter_triples(spark):
    texts = [*odd_texts(6), "Straße ÉTÉ"]
    expected = np.zeros(WIDTH**3, int)
    for text in texts:
        codes = [CODES.get(c, 0) for c in f" {text or ''} ".lower()]
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            expected[(a * WIDTH + b) * WIDTH + c] += 1
    got = collect_counts(letter_triples(documents(spark, texts)))
    inner = np.arange(WIDTH**3) % (WIDTH * WIDTH) >= WIDTH  # triples around a letter do not depend on how texts are joined
    assert (got[inner] == expected[inner]).all()


def test_disguised_words_are_restored(counts):
    reader = Reader(counts)
    for disguise, word in {"1d10t": "idiot", "i d i o t": "idiot", "idiiiiot": "idiot", "L0SER": "loser", "tr@$h": "trash", "s.c.u.m": "scum", "stup1d!!": "stupid", "trash###": "trash"}.items():
        assert word in reader.words(f"so {disguise} it is"), disguise
    assert reader.words("") == set() and reader.words("plain words") == {"plain", "words"}
    assert reader.words("1" * 5000 + "a" * 5000)


def test_slight_disguises_are_restored(spark):
    # made-up insults, as a filter meets them
    reader = Reader(collect_counts(letter_triples(documents(spark, [PLAIN + "what an ass he is "] * 50))))
    for disguise, word in {"idiiot": "idiot", "sttupid": "stupid", "a s s": "ass", "i  d i\no \t t": "idiot"}.items():
        assert word in reader.words(f"so {disguise} it is"), disguise


def test_disguised_words_are_found_at_any_place(counts):
    # made-up insult behind a long row of marks
    reader = Reader(counts)
    assert all("idiot" in reader.words("-" * n + "1d10t") for n in range(0, 1001, 7))
    assert all("idiot" in reader.words("-" * n + "1d10t" + "-" * 50) for n in range(190, 205))


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = score_documents(spark, tables).where("held_out").join(read_labels(spark, tables), "doc_id")
    seen = {(r["toxic"], r["predicted"]): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert seen[1, 1] / (seen[1, 1] + seen[1, 0]) > 0.85
    assert seen[0, 0] / (seen[0, 0] + seen.get((0, 1), 0)) > 0.97


def test_disguised_text_is_rejected_and_odd_rows_get_a_score(spark):
    clean, bad = "the weather today is fine and they walk home together", "what an idiot he is"
    rng = random.Random(1)
    mixed = lambda text: " ".join(rng.sample([*text.split(), *(f"{a}{b}" for a in "bdfgklm" for b in ("ora", "ilt", "enu"))], 12)) + " " + text.split()[2]
    docs = documents(spark, [mixed(clean) for _ in range(60)] + [mixed(bad) for _ in range(60)] + ["such an 1d10t", None, "", "x" * 50_000, clean])
    labels = docs.where("doc_id < 360").select("doc_id", (F.col("doc_id") >= 180).cast("int").alias("toxic"))
    scores = {r["doc_id"]: r["score"] for r in score_texts(docs, labels).collect()}
    assert len(scores) == 125 and all(0 <= s <= 1 for s in scores.values())
    assert scores[360] > 0.5 > scores[372]
    assert score_texts(docs, labels.limit(0)).agg(F.max("score")).first()[0] < 1e-9
    kept = remove_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("text like '%idiot%'").count() == 0 and kept.where("doc_id < 180").count() == 60
    assert score_texts(spark.createDataFrame([], SCHEMA), labels).collect() == []


def test_held_out_share(spark, odd_dir):
    share = read_documents(spark, odd_dir).agg(F.avg(is_held_out().cast("int"))).first()[0]
    assert 0.15 < share < 0.25
