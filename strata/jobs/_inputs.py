"""Shared inputs of the jobs: raw tables and the cleaned and star tables derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, silver
from strata.sources.raw import read_raw


def raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_raw(spark, base_dir, name)


def cleaned(spark: SparkSession, base_dir: str, name: str, as_of: dt.date | None = None,
            loaded_at: dt.datetime | None = None) -> DataFrame:
    """One cleaned table, built from its raw table."""
    r = raw(spark, base_dir, name)
    if name == "crm_cust_info":
        return silver.silver_customers(r, loaded_at)
    if name == "crm_prd_info":
        return silver.silver_products(r, loaded_at)
    if name == "crm_sales_details":
        return silver.silver_sales(r, loaded_at)
    if name == "erp_cust_az12":
        return silver.silver_demographics(r, as_of, loaded_at)
    if name == "erp_loc_a101":
        return silver.silver_locations(r, loaded_at)
    if name == "erp_px_cat_g1v2":
        return silver.silver_categories(r, loaded_at)
    raise KeyError(name)


def customers_dim(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return gold.dim_customers(cleaned(spark, base_dir, "crm_cust_info"),
                              cleaned(spark, base_dir, "erp_cust_az12", as_of),
                              cleaned(spark, base_dir, "erp_loc_a101"))


def products_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.dim_products(cleaned(spark, base_dir, "crm_prd_info"), cleaned(spark, base_dir, "erp_px_cat_g1v2"))


def sales_fact(spark: SparkSession, base_dir: str, products: DataFrame | None = None) -> DataFrame:
    products = products_dim(spark, base_dir) if products is None else products
    return gold.fact_sales(cleaned(spark, base_dir, "crm_sales_details"), products, customers_dim(spark, base_dir))
