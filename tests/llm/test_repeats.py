import pytest
from pyspark.sql import functions as F
from tests.llm.brute import NOT_SPACE, documents, windows
from tests.test_plans import plan_of

from rateseries.llm import repeats
from rateseries.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, part long, n_words string"


def expected(rows, length):
    words = [NOT_SPACE.findall(text or "") for _, text in rows]
    first: dict = {}
    for (doc_id, _), some in zip(rows, words):
        for window in windows(some, length):
            if doc_id is not None:
                first[window] = min(first.get(window, doc_id), doc_id)
    out = []
    for (doc_id, _), some in zip(rows, words):
        gone = set()
        for i, window in enumerate(windows(some, length)):
            if doc_id is not None and first[window] < doc_id:
                gone |= set(range(i, i + length))
        out.append((doc_id, [w for i, w in enumerate(some) if i not in gone], len(some), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [1, 2, 13, 50])
def test_removes_what_earlier_documents_have(spark, length):
    rows = documents()
    found = remove_repeats(spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA), length)
    assert set(found.columns) == {"doc_id", "text", "part", "n_words", "n_removed"}
    got = [(r.doc_id, NOT_SPACE.findall(r.text or ""), r.n_words, r.n_removed) for r in found.collect()]
    assert sorted(got, key=str) == expected(rows, length)


@pytest.mark.parametrize("sample_rows, most_common", [(40, 1 << 17), (2_000, 50), (0, 50)])
def test_any_choice_of_common_passages_gives_the_same(spark, monkeypatch, sample_rows, most_common):
    monkeypatch.setattr(repeats, "SAMPLE_ROWS", sample_rows)
    monkeypatch.setattr(repeats, "MOST_COMMON", most_common)
    rows = documents()
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    got = [(r.doc_id, NOT_SPACE.findall(r.text or ""), r.n_words, r.n_removed) for r in found.collect()]
    assert sorted(got, key=str) == expected(rows, 13)


def test_a_passage_of_every_document_does_not_meet_in_one_task(spark):
    passage = " ".join(f"p{i}" for i in range(13))
    docs = spark.createDataFrame([(i, f"{passage} own{i}") for i in range(3_000)], "doc_id long, text string")
    common = repeats._common_parts(docs.sample(0.1, seed=3), 13, 13)
    rows = repeats._rows(docs, 13, 13, 0, common).groupBy("part").agg(F.count("*").alias("n"), F.count("alone").alias("alone"))
    n, alone = rows.filter("n > 1").select("n", "alone").first()
    assert n == 3_000 and alone > 2_800
    assert remove_repeats(docs).filter("n_removed > 0").count() == 2_999


def test_untouched_texts_stay_as_they_are(spark):
    rows = [(1, "  a\tb \n"), (2, None), (3, "")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in found.collect()) == rows


def test_a_filter_on_the_counts_does_not_cut_texts_twice(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b")], "doc_id long, text string")
    kept = remove_repeats(docs).filter("n_removed < n_words")
    assert plan_of(kept).count("ArrowEvalPython (") == plan_of(remove_repeats(docs)).count("ArrowEvalPython (") > 0


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
