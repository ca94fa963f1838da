"""Operators against brute-force versions on small tables the tests build."""

from __future__ import annotations

import random

import numpy as np

from idolake.operators.cleaning import (dedup_keep_first, duplicate_count, null_token_cells,
                                        surplus_copies)
from idolake.operators.graph import connected_components
from idolake.operators.numbering import dense_number, exact_quantiles
from idolake.operators.star import union_by_name

ROWS = [(1, "Alpha", "2013", None), (2, "Echo", "2013", "x"), (3, "Alpha", "2013", None),
        (4, None, "2015", None), (5, "alpha", "2013", None), (6, "Alpha", "2013", None),
        (7, None, "2015", None), (8, "NA", "2016", "")]


def table(spark):
    return spark.createDataFrame(ROWS, "line_no bigint, name string, debut string, f string")


def test_dedup_keeps_first_copy_and_is_idempotent(spark):
    df = table(spark)
    s = dedup_keep_first(df)
    got = sorted(r.line_no for r in s.collect())
    assert got == [1, 2, 4, 5, 8]
    assert sorted(r.line_no for r in dedup_keep_first(s).collect()) == got
    dups = duplicate_count(df).first().duplicates
    assert dups + s.count() == df.count() == 8
    surplus = sorted((r.line_no, r.kept_line_no) for r in surplus_copies(df).collect())
    assert surplus == [(3, 1), (6, 1), (7, 4)]


def test_null_token_cells(spark):
    cells = null_token_cells(table(spark), "t").collect()
    assert sorted((r.line_no, r.column_name, r.token) for r in cells) == [
        (8, "f", ""), (8, "name", "NA")]


def test_dense_number_is_one_to_n_under_any_partitioning(spark):
    random.seed(7)
    keys = random.sample(range(10**9), 5000) + list(range(100))
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(13)
    for cells in (1, 3, 64):
        rows = dense_number(df, "k", "id", cells=cells).collect()
        by_key = {r.k: r.id for r in rows}
        assert sorted(by_key.values()) == list(range(1, len(keys) + 1))
        assert [by_key[k] for k in sorted(keys)] == list(range(1, len(keys) + 1))


def test_dense_number_on_skewed_keys(spark):
    keys = list(range(1000)) + [10**12 + i for i in range(10)]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    rows = dense_number(df, "k", "id", cells=8).collect()
    assert sorted(r.id for r in rows) == list(range(1, 1011))


def test_exact_quantiles_match_numpy(spark):
    random.seed(3)
    data = {"a": [1.0, 2.0, 3.0, 10.0], "b": [float(random.choice([5, 5, 5, 7, 1])) for _ in range(301)],
            "c": [float(random.randint(-10**6, 10**6)) for _ in range(2000)], "d": [4.0]}
    rows = [(g, v) for g, vs in data.items() for v in vs] + [("e", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    for g, vs in data.items():
        want = [float(np.quantile(vs, p)) for p in (0.25, 0.5, 0.75)]
        assert [got[g].q0, got[g].q1, got[g].q2] == want
        assert got[g].n == len(vs)
    assert "e" not in got


def _py_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_components_match_union_find(spark):
    random.seed(5)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(random.choice(nodes), random.choice(nodes)) for _ in range(150)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(100, 140)]
    edges += [("n000", "missing")]
    n_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    e_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(n_df, e_df).collect()}
    assert got == _py_components(nodes, edges)


def test_union_by_name_widens_conflicts(spark):
    a = spark.createDataFrame([(1, 2, 1.5)], "k bigint, m bigint, x double")
    b = spark.createDataFrame([("x", 3, "f")], "k string, m bigint, only_b string")
    u = union_by_name([a, b])
    assert u.dtypes == [("k", "string"), ("m", "bigint"), ("x", "double"), ("only_b", "string")]
    assert sorted(tuple(r) for r in u.collect()) == [("1", 2, 1.5, None), ("x", 3, None, "f")]


def test_rename_is_case_sensitive_and_ignores_absent_names(spark):
    from idolake.operators.star import rename_columns
    df = spark.createDataFrame([(1, "a", "b")], "Name bigint, `Stage Name` string, name string")
    out = rename_columns(df, {"Stage Name": "nom_idol", "name": "nom", "absent": "x"})
    assert out.columns == ["Name", "nom_idol", "nom"]


def test_components_of_a_long_shuffled_path(spark):
    nodes = list(range(600))
    random.Random(1).shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "src long, dst long")
    found = connected_components(spark.range(601).toDF("node"), edges)
    assert {(r.component, r["count"]) for r in found.groupBy("component").count().collect()} == {
        (0, 600), (600, 1)}
