from collections import Counter
from math import floor, log

import pytest
from tests.llm.brute import ALPHANUMERIC, documents, lower

from rateseries.llm import lexical


def expected(documents, items, k):
    counts = [(doc_id, Counter(ALPHANUMERIC.findall(lower(text)))) for doc_id, text in documents]
    n, words = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n // words
            terms = set(ALPHANUMERIC.findall(lower(text))) & set(c)
            weights = {term: floor(1000 * log((2 * n + 2) / (2 * df[term] + 1))) for term in terms}
            score = sum(w * (10**9 * c[term] // (1000 * c[term] + 8 * m)) for term, w in weights.items())
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize(("shard", "bundle", "k"), [(2_048, 512, 10), (10, 7, 3)])
def test_finds_the_best_documents(spark, monkeypatch, shard, bundle, k):
    monkeypatch.setattr(lexical, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(lexical, "BUNDLE_ITEMS", bundle)
    rows = documents()
    rows += [(600, "tie w1"), (599, "tie w1"), (598, "tie w1"), (598, "tie w1")]
    items = [(f"i{i}", " ".join((rows[3 * i][1] or "").split()[:15])) for i in range(35)]
    items += [("i1", "w1 w2 WÖRT3"), ("tie", "Tie"), (None, "w5"), ("empty", ""), ("null", None), ("unknown", "nowhere")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, row int, term string")
    asked = spark.createDataFrame([(*row, 1) for row in items], "item_id string, text string, rank int")
    found = lexical.search(docs.repartition(3), asked, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, items, k)


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert lexical.search(docs.limit(0), items).collect() == []
    assert lexical.search(docs, items.limit(0)).collect() == []
