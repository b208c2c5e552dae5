"""Connected components against a plain walk over small graphs."""

from __future__ import annotations

import random

import pytest

from ledgerlens.llm.components import connected_components


def _walked(edges: list[tuple[int, int]]) -> dict[int, int]:
    near: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for start in sorted(near):
        open_nodes = [start]
        while open_nodes:
            node = open_nodes.pop()
            if node not in found:
                found[node] = start
                open_nodes += near[node]
    return found


SHUFFLED = random.Random(3)
GRAPHS = {
    "chain": [(i, i + 1) for i in range(40)],
    "ring, self-link, repeats and a negative node": [(1, 2), (2, 3), (3, 1), (3, 1), (7, 7), (-5, 9), (9, -5)],
    "hub that is not the smallest": [(50, i) for i in range(100) if i != 50],
    "random": [(SHUFFLED.randrange(120), SHUFFLED.randrange(120)) for _ in range(90)],
    "no edges": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_match_a_walk(spark, name):
    rows = connected_components(spark.createDataFrame(GRAPHS[name], "a long, b long")).collect()
    assert len(rows) == len({r["node"] for r in rows})
    assert {r["node"]: r["component"] for r in rows} == _walked(GRAPHS[name])
