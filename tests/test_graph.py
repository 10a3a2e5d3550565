"""Connected groups and chain ends against plain Python versions."""

from __future__ import annotations

import random

import pytest

from mintscope.operators.graph import chain_ends, connected_components
from tests.frames import addr


def plain_components(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in list(root)}


@pytest.mark.parametrize("name,links", [
    ("long chain", [(k, k + 1) for k in range(300)]),
    ("chain with shuffled names", [((k * 7919) % 1009, ((k + 1) * 7919) % 1009) for k in range(200)]),
    ("star", [(500, k) for k in range(200)] + [(k, 500) for k in range(50)]),
    ("single, repeated and NULL ends", [(5, 5), (7, 8), (8, 7), (7, 8), (None, 8), (9, None), (3, 3), (3, 4)]),
    ("random", [(random.Random(k).randint(0, 400), random.Random(-k).randint(0, 400)) for k in range(300)]),
    ("none", []),
])
def test_components_equal_union_find(spark, name, links):
    # Addresses above 0x80 test that bytes compare as unsigned.
    links = [tuple(None if x is None else addr(x << 152 | x) if x < 256 else addr(x) for x in pair) for pair in links]
    got = connected_components(spark.createDataFrame(links, "a binary, b binary")).collect()
    assert {bytes(r.node): bytes(r.component) for r in got} == plain_components(links)


def plain_end(links, node):
    seen = [node]
    while seen[-1] in links:
        step = links[seen[-1]]
        if step in seen:
            cycle = seen[seen.index(step):]
            return min(cycle), seen.index(step), True
        seen.append(step)
    return seen[-1], len(seen) - 1, False


@pytest.mark.parametrize("seed", range(4))
def test_chain_ends_equal_walking(spark, seed):
    draw = random.Random(seed)
    links = {k: draw.randint(0, 120) for k in draw.sample(range(120), 100)}
    links |= {k: k + 1 for k in range(1000, 1100)}  # a long chain
    if seed:
        links |= {1100: 2000, 2000: 2001, 2001: 2002, 2002: 2000, 3000: 3000}  # into a cycle; one by itself
    if seed == 3:
        links = {k: k + 1 for k in range(40)}
    got = chain_ends(spark.createDataFrame(list(links.items()), "node long, next long")).collect()
    assert {r.node: (r.end, r.steps, r.in_cycle) for r in got} == {k: plain_end(links, k) for k in links}
