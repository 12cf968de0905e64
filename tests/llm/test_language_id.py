import math

from tokenledger.llm import language_id
from tokenledger.llm.corpus import is_held_out, read_documents
from tokenledger.llm.language_id import identify_documents, identify_texts, learn

from .samples import SCHEMA


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    found = identify_documents(spark, tables).where("held_out").join(read_documents(spark, tables), "doc_id")
    right, n = found.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert n > 100 and right / n > 0.98


def test_odd_texts(spark):
    texts = [("the cat sat on the mat", "en"), ("der hund und die katze", "de")] * 20
    rows = [(i, t, lang, "s", 0) for i, (t, lang) in enumerate(texts)]
    odd = [None, "", " 12 ½ !?", "dierhunder", "catsat", "漢字", "the " * 5000, "der\n\nDIE"]
    docs = spark.createDataFrame([*rows, *((100 + i, t, None, "s", 0) for i, t in enumerate(odd))], SCHEMA)
    got = {r["doc_id"]: r for r in identify_texts(docs).collect()}
    assert [got[100 + i]["lang_pred"] for i in (0, 1, 2, 3, 4, 6, 7)] == ["und", "und", "und", "de", "en", "en", "de"]
    assert got[105]["lang_pred"] in ("de", "en") and all(0 <= r["score"] <= 1 for r in got.values())


def test_rare_languages_are_learned(spark):
    rows = [(i, "the cat sat on the mat", "en", "s", 0) for i in range(3000)] + [(i, "kissa istui matolla", "fi", "s", 0) for i in range(3000, 3010)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = learn(docs, sample=20)
    n = {r["lang"]: r["count"] for r in docs.where(~is_held_out()).groupBy("lang").count().collect()}
    assert model.languages == ["en", "fi"] and model.prior == [math.log(n["en"]), math.log(n["fi"])]
    assert model.words["kissa"][1] > model.words["kissa"][0]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", None, None, None)], SCHEMA)
    assert [r["lang_pred"] for r in identify_texts(docs).collect()] == ["und"]
    assert identify_texts(docs.limit(0)).collect() == []


def test_common_languages_do_not_push_out_the_words_of_a_rare_one(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_WORDS", 30)
    rows = [(i, " ".join(f"{lang}{chr(97 + j % 26)}{chr(97 + i % 26)}" for j in range(40)), lang) for i, lang in enumerate(["xx", "yy"] * 100)]
    rows += [(1000 + i, "rara avis", "zz") for i in range(9)]
    model = learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {"rara", "avis"} <= set(model.words)
