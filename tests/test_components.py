"""Connected components against a search from every node."""

from __future__ import annotations

import random

from cellspark.operators.components import connected_components


def smallest_reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += near[node]
    return {node: least for node, least in out.items() if node != least}


def test_components_of_several_graphs(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(60)]
    hub = [(500, i) for i in range(400, 600)]
    sparse = [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(190)]
    graphs = {"one": [*chain, *hub, *chain], "two": [*sparse, (7, 7)], "three": [(b, a) for a, b in chain[::2]]}
    rows = [(g, a, b) for g, links in graphs.items() for a, b in links] + [("one", None, 3), ("two", 3, None)]
    rng.shuffle(rows)
    got = connected_components(spark.createDataFrame(rows, "graph string, a long, b long")).collect()
    assert len(got) == len({(r.graph, r.id) for r in got})
    for g, links in graphs.items():
        assert {r.id: r.component for r in got if r.graph == g} == smallest_reachable(links)


def test_components_of_names_and_of_nothing(spark):
    links = spark.createDataFrame([("b", "a"), ("b", "c"), ("x", "x")], "one string, other string")
    assert {tuple(r) for r in connected_components(links).collect()} == {("b", "a"), ("c", "a")}
    assert connected_components(links.where("false")).count() == 0
