"""Operators checked against brute-force versions on rows built here."""

import datetime as dt
import io
import random
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from strata.operators import (connected_components, dense_keys, latest_per_key, next_start_end_dates,
                              )


def plan_text(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_latest_per_key_prefers_dated_rows_and_breaks_ties(spark):
    rows = [(1, dt.date(2020, 1, 1), "a"), (1, dt.date(2020, 2, 1), "b"), (1, None, "z"),
            (2, None, "x"), (2, None, "y"), (None, dt.date(2020, 1, 1), "n1"), (None, dt.date(2021, 1, 1), "n2"),
            (3, dt.date(2020, 5, 5), "p"), (3, dt.date(2020, 5, 5), "q")]
    df = spark.createDataFrame(rows, "k long, d date, v string")
    kept = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], F.col("d"), ["v"]).collect()}
    assert kept == {1: "b", 2: "y", None: "n2", 3: "q"}
    dropped = latest_per_key(df, ["k"], F.col("d"), ["v"], drop_null_keys=True)
    assert sorted(r["k"] for r in dropped.collect()) == [1, 2, 3]


def test_latest_per_key_is_an_aggregate_not_a_window(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1), "a")], "k long, d date, v string")
    plan = plan_text(latest_per_key(df, ["k"], F.col("d")))
    assert "Window" not in plan and "Aggregate" in plan


def test_end_dates_from_next_start(spark):
    rows = [("A", 1, dt.date(2011, 7, 1)), ("A", 2, dt.date(2012, 7, 1)), ("B", 3, dt.date(2011, 7, 1)),
            ("B", 4, dt.date(2011, 7, 1)), (None, 5, dt.date(2011, 1, 1)), (None, 6, None)]
    df = spark.createDataFrame(rows, "k string, id int, s date")
    got = {r["id"]: r["e"] for r in next_start_end_dates(df, ["k"], "s", ["s", "id"], "e").collect()}
    assert got == {1: dt.date(2012, 6, 30), 2: None, 3: dt.date(2011, 6, 30), 4: None,
                   6: dt.date(2010, 12, 31), 5: None}


def test_end_dates_with_a_hot_key_spread_over_partitions(spark):
    random.seed(11)
    base = dt.date(2010, 1, 1)
    rows = []
    for i in range(600):
        key = "HOT" if i % 3 else random.choice(["a", "b", "c", None])
        start = None if random.random() < 0.05 else base + dt.timedelta(days=random.randint(0, 400))
        rows.append((key, i, start))
    df = spark.createDataFrame(rows, "k string, id int, s date")
    got = {r["id"]: r["e"] for r in next_start_end_dates(df, ["k"], "s", ["s", "id"], "e",
                                                          num_partitions=7).collect()}

    def sort_key(r):
        return ((r[2] is not None, r[2] or base), r[1])

    want = {}
    for key in {r[0] for r in rows}:
        versions = sorted((r for r in rows if r[0] == key), key=sort_key)
        for cur, nxt in zip(versions, versions[1:] + [None]):
            want[cur[1]] = (nxt[2] - dt.timedelta(days=1)) if nxt is not None and nxt[2] is not None else None
    assert got == want


def test_dense_keys_match_a_global_sort(spark):
    random.seed(7)
    rows = [(random.choice([None, 1, 2, 3]), random.choice(["a", "b", None]), i % 13) for i in range(500)]
    rows += [(2, "b", 5)] * 40  # a group of identical rows
    df = spark.createDataFrame(rows, "a int, b string, c int")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first()]
    keyed = dense_keys(df, order, "key", num_partitions=6).collect()
    keys = sorted(r["key"] for r in keyed)
    assert keys == list(range(1, len(rows) + 1))

    def sort_key(r):
        return tuple((v is not None, v) for v in (r["a"], r["b"], r["c"]))

    by_key = [sort_key(r) for r in sorted(keyed, key=lambda r: r["key"])]
    assert by_key == sorted(by_key)


def _union_find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    random.seed(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(random.choice(nodes), random.choice(nodes)) for _ in range(90)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60, 80)]  # a long chain
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r["node"]: r["component"] for r in got} == _union_find_components(nodes, edges)
