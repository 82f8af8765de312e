"""Jobs whose result no SQL statement states: checked against brute force or exact answers."""

import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from strata.jobs import checks, layers, profiles

TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    base = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    yield base, con
    con.close()


def _components(edges, nodes):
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
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def _normalise(v):
    if v is None or pd.isna(v):
        return None
    s = str(v).upper().replace(" ", "").replace("-", "")
    while s.startswith("NAS"):
        s = s[3:]
    return s or None


def test_identity_clusters_match_union_find(spark, tables):
    base, con = tables
    cust = con.sql("SELECT cst_id, cst_key FROM crm_cust_info").df()
    erp = pd.concat([con.sql("SELECT cid FROM erp_cust_az12").df(), con.sql("SELECT cid FROM erp_loc_a101").df()])
    nodes, edges = set(), []
    for cst_id, cst_key in cust.itertuples(index=False):
        a = None if pd.isna(cst_id) else f"id:{int(cst_id)}"
        k = _normalise(cst_key)
        b = None if k is None else f"key:{k}"
        nodes.update(x for x in (a, b) if x)
        if a and b:
            edges.append((a, b))
    nodes.update(f"key:{k}" for k in map(_normalise, erp["cid"]) if k)
    want = _components(edges, nodes)
    got = {r["node"]: r["cluster"] for r in checks.customer_identity_clusters(spark, base).collect()}
    assert got == want


def test_approx_distinct_within_two_percent(spark, tables):
    base, _ = tables
    dim = layers.dim_customers(spark, base)
    exact = {r["country"]: r["n"] for r in dim.groupBy("country").agg(F.countDistinct("customer_id").alias("n")).collect()}
    approx = {r["country"]: r["customers_approx"] for r in profiles.approx_distinct_customers_by_country(spark, base).collect()}
    assert set(approx) == set(exact)
    for country, n in exact.items():
        assert abs(approx[country] - n) <= 0.02 * n


def test_approx_quantiles_within_rank_tolerance(spark, tables):
    base, _ = tables
    from strata.jobs import _inputs
    from strata.plans.reports import with_category
    products = _inputs.products_dim(spark, base)
    rows = with_category(_inputs.sales_fact(spark, base, products), products).where(
        F.col("sales_amount").isNotNull()).select("category", "sales_amount").toPandas()
    got = {r["category"]: r for r in profiles.approx_sales_quantiles_by_category(spark, base).collect()}
    groups = {k if not pd.isna(k) else None: sorted(v["sales_amount"]) for k, v in rows.groupby(
        rows["category"].astype(object).where(rows["category"].notna(), None), dropna=False)}
    assert set(got) == set(groups)
    for cat, values in groups.items():
        n = len(values)
        for col, qv in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(qv * n)
            v = got[cat][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_products_threshold(spark, tables):
    base, con = tables
    n = con.sql("SELECT count(*) FROM crm_sales_details").fetchall()[0][0]
    exact = dict(con.sql("SELECT sls_prd_key, count(*) FROM crm_sales_details WHERE sls_prd_key IS NOT NULL "
                         "GROUP BY 1").fetchall())
    got = {r["sls_prd_key"]: r["lines_approx"] for r in profiles.approx_top_products(spark, base).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_review_sample_is_reproducible_and_sized(spark, tables):
    base, con = tables
    candidates = con.sql("SELECT count(*) FROM crm_sales_details WHERE coalesce(sls_sales IS NULL OR sls_sales <= 0 "
                         "OR sls_price IS NULL OR sls_price <= 0 OR CAST(sls_sales AS BIGINT) <> "
                         "CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT), false)").fetchall()[0][0]
    first = profiles.sample_rows_for_review(spark, base, fraction=0.2, seed=5)
    second = profiles.sample_rows_for_review(spark, base, fraction=0.2, seed=5)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    k = first.count()
    assert abs(k - 0.2 * candidates) <= 4 * math.sqrt(candidates * 0.2 * 0.8) + 1


def test_raw_schema_check_flags_wrong_types(spark, data_dir, scratch):
    base = f"{scratch}/raw"
    for t in TABLES:
        df = spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet")
        if t == "crm_prd_info":
            df = df.withColumn("prd_cost", F.col("prd_cost").cast("string")).drop("prd_end_date")
        df.write.parquet(f"{base}/{t}.parquet")
    rows = {(r["table_name"], r["column_name"]): r for r in profiles.raw_schema_check(spark, base).collect()}
    assert len(rows) == 32
    assert rows[("crm_prd_info", "prd_cost")]["found"] == "text" and not rows[("crm_prd_info", "prd_cost")]["matches"]
    assert rows[("crm_prd_info", "prd_end_date")]["found"] is None
    assert sum(not r["matches"] for r in rows.values()) == 2
