import os
import random

import numpy as np
import pytest

from rateseries.llm.links import components, merge


def expected(links):
    group = {node: node for link in links for node in link}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {node: low if g == high else g for node, g in group.items()}
    return group


def random_links(seed):
    rng = random.Random(seed)
    return [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(7, 7), (1, 2), (1, 2)]


def test_finds_the_smallest_node_reachable(spark, scratch):
    links = random_links(1)
    found = components(spark.createDataFrame(links, "a long, b long"), scratch)
    assert dict(map(tuple, found.collect())) == expected(links)
    assert components(spark.createDataFrame([], "a long, b long"), f"{scratch}/none").collect() == []


def test_merges_within_a_task():
    links = random_links(2)
    least = merge(*np.array(links).T, 300)
    assert {node: least[node] for link in links for node in link} == expected(links)


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chains_take_few_rounds(spark, scratch, shuffled):
    nodes = list(range(1_000))
    if shuffled:
        random.Random(3).shuffle(nodes)
    found = components(spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long"), scratch)
    assert {r.component for r in found.collect()} == {0}
    assert len([name for name in os.listdir(scratch) if name.isdigit()]) <= 20
