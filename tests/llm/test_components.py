"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from quarry.llm.components import connected_components


@pytest.mark.parametrize("links_at_once", [1_000_000, 40, 0])
def test_components_equal_a_plain_search(spark, links_at_once):
    draw = random.Random(2)
    links = [(draw.randint(0, 400), draw.randint(0, 400)) for _ in range(180)] + [(1000 + k, 1001 + k) for k in range(30)] + [(7, 7), (2**60 + 1, 5)] * 2
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for start in sorted(near):
        reach = [start] if start not in expected else []
        while reach:
            node = reach.pop()
            if node not in expected:
                expected[node] = start
                reach += near[node]
    frame = spark.createDataFrame(links, "a long, b long")
    found = connected_components(frame, links_at_once).collect()
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected
    assert connected_components(frame.limit(0), links_at_once).count() == 0
