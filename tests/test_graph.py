"""Connected components against a union-find, on hand-made graphs and the contact tables."""

from __future__ import annotations

import os
import random

import pytest

from adlens.functions.ids import ID_COLUMNS
from adlens.operators.graph import connected_components
from adlens.operators.identity import placeholder_merges, shared_id_hubs
from adlens.plans.identity import contact_components
from adlens.workspace import read_table


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def labels(spark, edges, vertices=None, kind="long"):
    e = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    v = spark.createDataFrame([(x,) for x in vertices], f"id {kind}") if vertices is not None else None
    return {r.id: r.component for r in connected_components(e, v).collect()}


def test_friend_graph(spark):
    edges = [(1, 133), (2, 133), (6, 133), (9, 133), (6, 138), (16, 138), (21, 138), (44, 138), (5, 158), (7, 158)]
    got = labels(spark, edges + [(44, 44), (1, 133), (133, 1)], [1, 2, 6, 9, 133, 138, 158, 16, 44, 21, 5, 7, 99])
    assert {k for k, v in got.items() if v == 1} == {1, 2, 6, 9, 16, 21, 44, 133, 138}
    assert {k for k, v in got.items() if v == 5} == {5, 7, 158}
    assert got[99] == 99


def test_empty_graph(spark):
    assert labels(spark, [], []) == {}


def test_long_path_and_random_graph_match_union_find(spark):
    path = [(i, i + 1) for i in range(256)]
    random.shuffle(path)
    got = labels(spark, path)
    assert set(got.values()) == {0} and len(got) == 257
    rng = random.Random(7)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(250)]
    verts = set(range(300))
    assert labels(spark, edges, sorted(verts)) == union_find(verts, edges)


def test_string_ids_label_by_binary_order(spark):
    edges = [("b", "a"), ("é", "z"), ("Z", "é")]
    got = labels(spark, edges, kind="string")
    assert got == {"a": "a", "b": "a", "Z": "Z", "é": "Z", "z": "Z"}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_contact_components_match_union_find(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    links = [(r.src, r.dst) for r in read_table(spark, base, "contact_links").collect()]
    ids = {r.id for r in read_table(spark, base, "contacts").collect()}
    verts = ids | {a for a, _ in links} | {b for _, b in links}
    want = union_find(verts, links)
    got = {r.id: r.component for r in contact_components(spark, base).collect()}
    assert got == want


def test_repeated_rows_are_regrouped_once(spark, scratch):
    """Made-up log: 40 rows for each of three people who share the id "hub"."""
    ids = [c for c, _ in ID_COLUMNS]
    people = [{"imei": f"p{i}", "mac": "hub"} for i in range(3)] * 40
    log = spark.createDataFrame([tuple(p.get(c, "") for c in ids) for p in people], ", ".join(f"{c} string" for c in ids))
    assert [tuple(r) for r in placeholder_merges(log, 2, scratch).collect()] == [("IMp0", 4, 3, 1)]
    assert {tuple(r) for r in shared_id_hubs(log, 2).collect()} == {("MChub", 3, 120)}
    tables = [spark.read.parquet(f"{scratch}/{d}") for d in os.listdir(scratch)]
    assert [t.count() for t in tables if "row" in t.columns] == [3]
