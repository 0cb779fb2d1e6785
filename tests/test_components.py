"""Connected components against a union-find reference."""

import random

from marquee.operators.components import connected_components
from marquee.plans.quality import theater_identity_groups
from tests.builders import write_warehouse


def _union_find(nodes, memberships):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for n, g in memberships:
        if g in first:
            a, b = find(n), find(first[g])
            parent[max(a, b)] = min(a, b)
        else:
            first[g] = n
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_long_chain_and_random_graph(spark):
    rng = random.Random(3)
    nodes = list(range(1, 61))
    # A chain 1-2-3-...-20 through alternating groups, plus random links.
    memberships = [(i, f"c{i}") for i in range(1, 20)] + [(i + 1, f"c{i}") for i in range(1, 20)]
    memberships += [(rng.choice(nodes[20:]), f"r{rng.randint(0, 15)}") for _ in range(40)]
    m = spark.createDataFrame(memberships, "node long, group string")
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    got = {r["node"]: r["component"] for r in connected_components(n, m).collect()}
    assert got == _union_find(nodes, memberships)


def test_theater_identity_groups(spark):
    # Invented theaters: 1-2 share a source id (case and padding differ), 2-3 share
    # name and address, 4 has an empty id, 5 and 6 share a name but no address.
    theaters = [
        (1, " ts-00000001", "Rio", "1 Main St", None, None),
        (2, "TS-00000001", "Grand", "9 Elm Rd", None, None),
        (3, "TS-00000003", " grand ", "9 ELM RD", None, None),
        (4, "  ", "Solo", "2 Oak", None, None),
        (5, None, "Twin", None, None, None),
        (6, None, "Twin", None, None, None),
    ]
    root = write_warehouse(spark, {"dim_theater": theaters})
    got = {r["theater_key"]: (r["group_key"], r["group_size"]) for r in theater_identity_groups(spark, root).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}
