import re
from collections import Counter

from tokenledger.llm.quality_rules import apply_rules

from .samples import SCHEMA, documents, odd_texts


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def test_measures(spark):
    texts = [*odd_texts(5, words=4, rows=150), "a b c", "a a a a", "a b c a b c", "x\n\nx\n x\nx", "# *$ %&|<>", "😀 ü v"]
    got = {r["doc_id"]: r for r in apply_rules(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = plain(text)
        assert {k: got[3 * i][k] for k in expected} == expected, text
        assert not (got[3 * i]["kept"] and expected["base_failed"])


def test_rules_decide_after_the_base(spark):
    varied = " ".join(f"word{i} the" for i in range(60))
    texts = [varied, varied + " ###" * 3 + "#" * 200, " ".join(f"word{i}" for i in range(90)), "short text"]
    assert [r["kept"] for r in apply_rules(documents(spark, texts)).orderBy("doc_id").collect()] == [True, False, False, False]


def test_plan_has_no_shuffle_or_python(spark):
    plan = apply_rules(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_empty_table(spark):
    assert apply_rules(spark.createDataFrame([], SCHEMA)).collect() == []
