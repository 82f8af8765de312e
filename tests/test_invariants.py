"""Invariants of the warehouse that hold for any input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.sources.raw import read_raw_tables


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_raw_tables(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def cleaned(raw):
    return silver.build_silver(raw, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 6, 0))


def test_one_row_per_customer_id(cleaned):
    cust = cleaned["crm_cust_info"]
    assert cust.where(F.col("cst_id").isNull()).count() == 0
    assert cust.count() == cust.select("cst_id").distinct().count()


def test_product_keys_are_exactly_one_to_n(cleaned):
    dim = gold.dim_products(cleaned["crm_prd_info"], cleaned["erp_px_cat_g1v2"])
    n = dim.count()
    stats = dim.agg(F.min("product_key"), F.max("product_key"), F.countDistinct("product_key")).first()
    assert tuple(stats) == (1, n, n)


def test_validity_intervals_are_adjacent(raw):
    dated = silver.with_rebuilt_end_dates(raw["crm_prd_info"]).toPandas()
    for _, versions in dated.groupby(dated["prd_key"].fillna("\0")):
        versions = versions.sort_values(["_start", "prd_id"], na_position="first")
        starts, ends = list(versions["_start"]), list(versions["_end"])
        assert ends[-1] is None or ends[-1] != ends[-1]
        for end, nxt in zip(ends[:-1], starts[1:]):
            if nxt is None or nxt != nxt:
                assert end is None or end != end
            else:
                assert end == nxt - dt.timedelta(days=1)


def test_fact_rows_are_sales_lines_times_dimension_matches(cleaned):
    products = gold.dim_products(cleaned["crm_prd_info"], cleaned["erp_px_cat_g1v2"])
    customers = gold.dim_customers(cleaned["crm_cust_info"], cleaned["erp_cust_az12"], cleaned["erp_loc_a101"])
    sales = cleaned["crm_sales_details"]
    fact = gold.fact_sales(sales, products, customers)
    product_matches = products.groupBy(F.col("product_number").alias("sls_prd_key")).agg(F.count("*").alias("p"))
    customer_matches = customers.groupBy(F.col("customer_id").alias("sls_cust_id")).agg(F.count("*").alias("c"))
    expected = (sales.join(product_matches, "sls_prd_key", "left").join(customer_matches, "sls_cust_id", "left")
                .agg(F.sum(F.coalesce("p", F.lit(1)) * F.coalesce("c", F.lit(1)))).first()[0])
    assert fact.count() == expected >= sales.count()


def test_results_do_not_depend_on_partitioning(raw, cleaned):
    shuffled = {name: df.repartition(7) for name, df in raw.items()}
    again = silver.build_silver(shuffled, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 6, 0))
    for name in ("crm_cust_info", "crm_prd_info"):
        a, b = cleaned[name], again[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    dim_a = gold.dim_products(cleaned["crm_prd_info"], cleaned["erp_px_cat_g1v2"])
    dim_b = gold.dim_products(again["crm_prd_info"], again["erp_px_cat_g1v2"])
    assert dim_a.exceptAll(dim_b).count() == 0
