import random
from collections import defaultdict
from itertools import combinations

from tests.llm.brute import NOT_SPACE, documents, lower, text, windows

from rateseries.llm import similar
from rateseries.llm.similar import keep_one_of_similar, similar_groups

SCHEMA = "doc_id long, text string, component long, size string"


def expected(rows):
    sets = []
    for _, text in rows:
        words = NOT_SPACE.findall(lower(text))
        sets.append(set(windows(words, min(5, len(words)))) if words else set())
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = group[a], group[b]
            group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g].append(doc_id)
    return sorted(
        ((doc_id, len(s), min(least[g], default=None)) for (doc_id, _), s, g in zip(rows, sets, group)), key=str
    )


def test_groups_equal_those_of_all_pairs(spark):
    rows = documents()
    found = similar_groups(spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_small_sets_and_common_shingles(spark, monkeypatch):
    """Sets around the size where subsets give way to lists, each with near copies, among many texts
    that share half of their words; the commonest shingles of a large sample go last."""
    monkeypatch.setattr(similar, "SAMPLE", 2)
    monkeypatch.setattr(similar, "LIST_NODES", 20)
    rng = random.Random(6)
    rows, shared = [], text(rng, 30, 10_000)
    for i in range(150):
        words = text(rng, rng.randrange(1, 22), 10_000).split(" ")
        for n in range(3):
            rows.append((10 * i + n, " ".join(words[: len(words) - n])))
        rows.append((10 * i + 5, f"{shared} {text(rng, 30, 10_000)}"))
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    want = expected(rows)
    assert sum(doc_id != group for doc_id, _, group in want) > 100
    assert sorted(map(tuple, found.collect()), key=str) == want


def test_small_sets_enumerate_subsets_while_these_are_fewer():
    assert [similar._small_size(length) for length in (1, 3, 5, 30)] == [3, 5, 7, 11]


def test_chains_of_similar_documents_in_small_blocks(spark):
    """Neighbours in a chain are similar, its ends are not; blocks smaller than a chain find every link."""
    rng = random.Random(4)
    rows = []
    for chain in range(4):
        words = text(rng, 260, 10_000).split(" ")
        rows += [(100 * chain + i, " ".join(words[4 * i : 4 * i + 80])) for i in range(40)]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), block_nodes=3)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_rows_that_repeat_an_id_are_judged_each_on_their_own(spark):
    rng = random.Random(9)
    texts = [text(rng, 40, 10_000) for _ in range(30)]
    rows = [(i // 4, texts[i % 30]) for i in range(120)]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_no_documents(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(5)
    group, alone, other = (text(rng, 60, 10_000) for _ in range(3))
    rows = [(1, group), (2, group + " x"), (3, group), (None, group), (2, alone), (3, other), (3, other), (4, other)]
    rows += [(5, None), (5, None), (5, ""), (6, ""), (7, "one"), (8, "ONE"), (None, None), (None, "two")]
    found = keep_one_of_similar(spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, id int"))
    assert found.columns == ["doc_id", "text", "id"]
    want = [(1, group), (2, alone), (3, other), (5, None), (5, ""), (6, ""), (7, "one"), (None, None), (None, "two")]
    assert sorted([(r.doc_id, r.text) for r in found.collect()], key=str) == sorted(want, key=str)
