"""Cleaned tables to the gold star: two dimensions around a sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import dense_keys


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleaned CRM customers with ERP birth date, ERP gender and country.

    Both ERP tables are left-joined on the exact customer number, so repeated ERP
    rows multiply customers (k demographics and j locations give max(k,1)*max(j,1)
    rows). Spark picks broadcast or sort-merge joins from runtime sizes.
    """
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    joined = (
        customers.join(demo, customers["cst_key"] == demo["_demo_cid"], "left")
        .join(loc, customers["cst_key"] == loc["_loc_cid"], "left")
    )
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_gndr").alias("gender"),
        F.col("cst_create_date").alias("create_date"),
        F.col("bdate").alias("birth_date"),
        F.col("gen").alias("gender_erp"),
        F.col("cntry").alias("country"),
    )


def current_products_with_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (no end date) left-joined to their categories."""
    current = products.where(F.col("prd_end_date").isNull())
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    joined = current.join(cats, current["cat_id"] == cats["_cat_id"], "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_name").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_date").alias("start_date"),
    )


PRODUCT_KEY_ORDER = ["start_date", "product_id", "subcategory", "product_number", "product_name",
                     "category_id", "category", "maintenance", "product_cost", "product_line"]


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current products with categories and a dense product_key by start date, then id, then subcategory.

    Keys are assigned by a distributed dense numbering and the result is
    checkpointed, so keys are stable across reads of the returned DataFrame.
    """
    rows = current_products_with_categories(products, categories)
    return dense_keys(rows, [F.col(c).asc_nulls_first() for c in PRODUCT_KEY_ORDER], "product_key")


def fact_sales(sales: DataFrame, products_dim: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Every cleaned order line with the current product's key and the customer dimension's id.

    Repeated dimension rows multiply lines; unmatched sides give NULL keys.
    """
    prod = products_dim.select(F.col("product_number").alias("_pn"), "product_key")
    cust = customers_dim.select(F.col("customer_id").alias("_cid"))
    joined = (
        sales.join(prod, sales["sls_prd_key"] == prod["_pn"], "left")
        .join(cust, sales["sls_cust_id"] == cust["_cid"], "left")
    )
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        F.col("_cid").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def dim_products_history(products: DataFrame) -> DataFrame:
    """Every cleaned product version with its start and rebuilt end date."""
    return products.select("prd_id", "cat_id", "prd_key", "prd_name", "prd_cost", "prd_line",
                           "prd_start_date", "prd_end_date")
