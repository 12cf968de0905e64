from tokenledger.llm import benchmark_leaks
from tokenledger.llm.benchmark_leaks import find_leaks, remove_leaks

from .samples import SCHEMA, documents

QUESTION = "A shop sells 12 apples for 30 dollars to Anna, who gives 12 of them to Ben. How far is it to walk if the shop is 5 km away from her small house?"
FILLER = "some other words that stand before and after the passage in question "


def leaks(spark, texts, items=(QUESTION,)):
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"] // 3, r["item_id"]) for r in find_leaks(documents(spark, texts), items).collect()}


def test_copies_and_new_parameters_are_found(spark):
    renamed = QUESTION.replace("12", "7").replace("30", "41").replace("Anna", "Zoe").replace("5 km", "9 miles")
    clash = QUESTION.replace("12 apples", "8 apples")
    texts = [QUESTION, FILLER + QUESTION.upper() + FILLER, FILLER + renamed, clash, FILLER * 9, QUESTION[:60], None, "", " ", FILLER + QUESTION + QUESTION]
    assert leaks(spark, texts) == {(0, 0), (1, 0), (2, 0), (9, 0)}


def test_names_that_start_sentences_are_parameters(spark):
    item = "Tom has 5 apples. Tom buys 7 more. How many apples does Tom have?"
    once = "There are 5 apples on a table. Tom takes 2 of them. How many are left?"
    mixed = item.replace("Tom", "Zoe", 1).replace("Tom", "Max", 1)
    texts = [item.replace("Tom", "Zoe"), FILLER + "They, The Hague and, Has. " + item, once.replace("Tom", "Zoe"), mixed, item.lower()]
    assert leaks(spark, texts, [item, once]) == {(0, 0), (1, 0), (2, 1), (4, 0)}


def test_a_number_is_one_parameter_however_it_is_written(spark):
    item = "a farm sells 900 eggs and then 900 more for 6 kg of corn in (3,4) or 1,2,3 days"
    written = item.replace("900", "1,000", 1).replace("900", "1000").replace("6 kg", "2.5 kg")
    texts = [written, written.replace("1,000", "1.000").replace("2.5", "2,5"), item.replace("3,4", "3, 4").replace("1,2,3", "1, 2, 3"), written.replace("1,000", "1,001")]
    assert leaks(spark, texts, [item]) == {(0, 0), (1, 0), (2, 0)}


def test_short_items_are_found_in_documents_that_consist_of_them(spark):
    assert leaks(spark, ["Add 5 apples!", "add 7 apples", "We add 5 apples to it", "Add"], ["Add 5 apples"]) == {(0, 0), (1, 0)}


def test_tables_of_values(spark):
    numbers = " ".join(str(n * n) for n in range(40))
    longer = " ".join(str(n) for n in range(3000))
    sums = f"What is the sum of all these numbers here: {numbers}"
    changed = sums.replace("1521", "1522").replace("1444", "1445")
    repeats = "Sort these numbers, please: 7 8 9 7 8 9 7 8 9"
    texts = [longer, f"{longer} {numbers} {longer}", changed, f"{longer}. {changed} {longer}", repeats.replace("7", "1"), repeats.replace("7", "1", 1), "0 " * 3000]
    assert leaks(spark, texts, [numbers, sums, repeats, "0 " * 60]) == {(1, 0), (2, 0), (3, 0), (2, 1), (3, 1), (4, 2), (6, 3)}


def test_values_are_joined_once_for_each_place(spark, monkeypatch):
    sizes = []

    def counted(rows):
        rows = benchmark_leaks_materialize(rows)
        sizes.append(rows.count())
        return rows

    benchmark_leaks_materialize = benchmark_leaks.materialize
    monkeypatch.setattr(benchmark_leaks, "materialize", counted)
    numbers = " ".join(str(n) for n in range(60))
    assert leaks(spark, [" ".join(str(n * 7) for n in range(20_000))], [f"Add up: {numbers}"]) == set()
    assert max(sizes) < 200


def test_odd_items_and_rows(spark):
    assert leaks(spark, [QUESTION], [None, "", "too short", QUESTION, QUESTION]) == {(0, 3), (0, 4)}
    assert leaks(spark, [FILLER], [QUESTION]) == set()
    items = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (None, QUESTION)], "item_id long, text string")
    docs = documents(spark, [QUESTION, FILLER, None])
    assert [r["item_id"] for r in find_leaks(docs.union(docs), items).collect()] == [1]
    assert sorted(r["doc_id"] for r in remove_leaks(docs, items).collect()) == [3, 6]
    assert find_leaks(spark.createDataFrame([], SCHEMA), items).collect() == []
    assert remove_leaks(docs, items.limit(0)).count() == 3


def test_no_python_runs(spark):
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert "Python" not in find_leaks(documents(spark, [QUESTION]), items)._jdf.queryExecution().executedPlan().toString()
