import random

import pytest
from pyspark.sql import functions as F
from tests.llm.brute import ALPHANUMERIC, documents, lower, text, windows
from tests.test_plans import plan_of

from rateseries.llm import decontaminate


def words(text):
    return ALPHANUMERIC.findall(lower(text))


def make_items(rows):
    rng = random.Random(3)
    texts = [t for _, t in rows if t]
    items = [(f"i{n}", " ".join(rng.choice(texts).split(" ")[3:25])) for n in range(25)]
    return [*items, ("short", "One!"), ("none", "?!"), ("null", None), ("i3", items[3][1]), ("new", text(rng, 30)), (None, "a b")]


def expected(rows, items, window):
    held: dict = {}
    for item, text in items:
        if some := words(text):
            for w in windows(some, min(window, len(some))):
                held.setdefault(w, set()).add(item or "")
    out = []
    for doc_id, text in rows:
        some, hit, ids = words(text), set(), set()
        for size in {len(w) for w in held}:
            for i, w in enumerate(windows(some, size)):
                if w in held:
                    hit |= set(range(i, i + size))
                    ids |= held[w]
        out.append((doc_id, len(some), len(hit), sorted(ids)))
    return sorted(out, key=str)


@pytest.mark.parametrize("most_words", [200_000, 100])
def test_hits_equal_those_of_a_plain_search(spark, monkeypatch, most_words):
    monkeypatch.setattr(decontaminate.automata, "__defaults__", (most_words,))
    rows = documents()
    items = make_items(rows)
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, items string")
    hits = decontaminate.contamination(F.col("text"), spark.createDataFrame(items, "item_id string, text string"))
    found = docs.select("doc_id", hits.alias("h")).select(
        "doc_id", "h.n_words", decontaminate.hit_words(F.col("h")), "h.items"
    )
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, items, 10)


def test_removes_spans_and_mostly_copied_documents(spark):
    item = "q1 q2 q3 q4 q5 q6 q7 q8 q9 q10 q11"
    rows = [(1, f"Ähm, {' '.join('abcdefghijklmnop')}. {item.upper()}! end"), (2, item), (3, None), (4, "clean text")]
    items = spark.createDataFrame([("i", item)], "item_id string, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.remove_contamination(docs, items)
    want = [(1, f"Ähm, {' '.join('abcdefghijklmnop')}. ! end"), rows[2], rows[3]]
    assert sorted(map(tuple, found.collect())) == want
    assert found.filter("doc_id is null").collect() == []


def test_texts_are_searched_once(spark):
    rows = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "c d")], "item_id string, text string")
    once = rows.select(decontaminate.contamination(F.col("text"), items))
    searched = decontaminate.remove_contamination(rows, items)
    assert plan_of(searched).count("ArrowEvalPython (") == plan_of(once).count("ArrowEvalPython (") > 0


def test_no_items(spark):
    items = spark.createDataFrame([], "item_id string, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in decontaminate.remove_contamination(docs, items).collect()] == [(1, "a b")]
