import random
from itertools import combinations, pairwise, product

import pytest

from ludomart.operators.chains import find_chain_roots
from ludomart.operators.components import connected_components
from ludomart.operators.similarity import find_one_edit_pairs
from tests.support import assert_rows_equal, to_row_tuples


def reference_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def reference_chain_roots(links):
    for start in links:
        path = [start]
        while path[-1] in links and links[path[-1]] not in path:
            path.append(links[path[-1]])
        has_cycle = links.get(path[-1], path[-1]) != path[-1]
        root = min(path[path.index(links[path[-1]]) :]) if has_cycle else path[-1]
        if links[start] != start:
            yield start, root, path.index(root), has_cycle


def shuffled_names(count, seed):
    return [f"n{number}" for number in random.Random(seed).sample(range(count), count)]


GRAPHS = {
    "long path": list(pairwise(shuffled_names(400, 1))),
    "interleaved rising paths": [
        (f"{node:04}", f"{node + 50:04}") for node in range(3000)
    ],
    "star": [("z", name) for name in shuffled_names(300, 2)],
    "sparse": list(
        zip(shuffled_names(300, 3)[:200], shuffled_names(300, 4), strict=False)
    ),
    "repeats and self links": [
        ("a", "b"),
        ("b", "a"),
        ("c", "c"),
        ("\U0001f3b2", "Ｚ"),
    ],
    "no edges": [],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_match_reference_across_chunks(spark, edges):
    edges_df = spark.createDataFrame(edges, "a string, b string")
    roots_pdf = connected_components(edges_df, edges_per_chunk=40).toPandas()
    assert roots_pdf.node.is_unique
    assert {
        frozenset(nodes) for _, nodes in roots_pdf.groupby("root").node
    } == reference_components(edges)


CHAINS = {
    "deep": dict(pairwise(shuffled_names(300, 5))),
    "long way into a long loop": {**dict(pairwise(range(100))), 99: 40},
    "random": {node: random.Random(node).randrange(130) for node in range(120)},
    "chains of every depth beside a loop": {
        **{
            (depth, step): (depth, step + 1)
            for depth in range(40)
            for step in range(depth)
        },
        **{"x": "y", "y": "x"},
    },
    "two-node loop and self link": {1: 2, 2: 1, 3: 3, 4: 3},
    "no links": {},
}


@pytest.mark.parametrize("links", CHAINS.values(), ids=CHAINS)
def test_chain_roots_match_reference(spark, links):
    links = {str(node): str(successor) for node, successor in links.items()}
    roots_df = find_chain_roots(
        spark.createDataFrame(list(links.items()), "a string, b string")
    )
    assert_rows_equal(roots_df, reference_chain_roots(links))


def test_one_edit_pairs_match_brute_force(spark):
    names = [
        "".join(letters)
        for n in range(5)
        for letters in product("aé\U0001f3b2", repeat=n)
    ]

    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
        return any(
            longer[:index] + longer[index + 1 :] == shorter
            for index in range(len(longer))
        )

    pairs_df = find_one_edit_pairs(spark.createDataFrame(names, "string"), "value")
    expected = [pair for pair in combinations(names, 2) if is_one_edit_apart(*pair)]
    assert sorted(map(sorted, to_row_tuples(pairs_df))) == sorted(map(sorted, expected))
