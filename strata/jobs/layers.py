"""Jobs returning the cleaned tables and the star over a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import _inputs
from strata.jobs import _sql as q
from strata.plans import gold
from strata.plans.silver import build_silver
from strata.session import scratch_path
from strata.sources.raw import read_raw_tables
from strata.sources.warehouse import Warehouse, new_run_id


def _stored(spark: SparkSession, df: DataFrame, layer: str, table: str, warehouse_root: str | None) -> DataFrame:
    """Write ``df`` as the new version of ``layer.table`` and return the stored table."""
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    wh.write(df, layer, table, new_run_id())
    return wh.read(layer, table)


def silver_customers(spark: SparkSession, base_dir: str, loaded_at: dt.datetime | None = None,
                     warehouse_root: str | None = None) -> DataFrame:
    """Cleaned CRM customers (newest record per id, names trimmed, codes decoded, date typed), stored."""
    return _stored(spark, _inputs.cleaned(spark, base_dir, "crm_cust_info", loaded_at=loaded_at),
                   "silver", "crm_cust_info", warehouse_root)


def silver_products(spark: SparkSession, base_dir: str, loaded_at: dt.datetime | None = None,
                    warehouse_root: str | None = None) -> DataFrame:
    """Cleaned product versions (key split, cost defaulted, line decoded, validity rebuilt), stored."""
    return _stored(spark, _inputs.cleaned(spark, base_dir, "crm_prd_info", loaded_at=loaded_at),
                   "silver", "crm_prd_info", warehouse_root)


def silver_sales(spark: SparkSession, base_dir: str, loaded_at: dt.datetime | None = None,
                 warehouse_root: str | None = None) -> DataFrame:
    """Cleaned order lines (three dates parsed, sales and price repaired, every line kept), stored."""
    return _stored(spark, _inputs.cleaned(spark, base_dir, "crm_sales_details", loaded_at=loaded_at),
                   "silver", "crm_sales_details", warehouse_root)


def silver_demographics(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                        loaded_at: dt.datetime | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Cleaned ERP demographics (id prefix stripped, future births nulled, gender decoded), stored."""
    return _stored(spark, _inputs.cleaned(spark, base_dir, "erp_cust_az12", as_of=as_of, loaded_at=loaded_at),
                   "silver", "erp_cust_az12", warehouse_root)


def silver_locations(spark: SparkSession, base_dir: str, loaded_at: dt.datetime | None = None,
                     warehouse_root: str | None = None) -> DataFrame:
    """Cleaned ERP locations (country codes decoded), stored."""
    return _stored(spark, _inputs.cleaned(spark, base_dir, "erp_loc_a101", loaded_at=loaded_at),
                   "silver", "erp_loc_a101", warehouse_root)


def silver_categories(spark: SparkSession, base_dir: str, loaded_at: dt.datetime | None = None,
                      warehouse_root: str | None = None) -> DataFrame:
    """Categories copied into the cleaned layer, stored."""
    return _stored(spark, _inputs.cleaned(spark, base_dir, "erp_px_cat_g1v2", loaded_at=loaded_at),
                   "silver", "erp_px_cat_g1v2", warehouse_root)


def inspect_silver_table(spark: SparkSession, base_dir: str, table: str = "crm_sales_details") -> DataFrame:
    """The whole cleaned customers, sales or demographics table, for inspection."""
    if table not in ("crm_cust_info", "crm_sales_details", "erp_cust_az12"):
        raise ValueError(f"no inspection view for {table}")
    return _inputs.cleaned(spark, base_dir, table)


def dim_customers(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Customer dimension (cleaned CRM customers with ERP birth date, gender and country), published."""
    return _stored(spark, _inputs.customers_dim(spark, base_dir), "gold", "dim_customers", warehouse_root)


DIM_CUSTOMERS_SQL = q.with_(q.DIM_CUSTOMERS) + "SELECT * FROM dim_customers"


def publish_products(spark: SparkSession, base_dir: str, wh: Warehouse, products: DataFrame) -> None:
    """Publish the product dimension ``products`` with a sales fact built over its stored keys, both at once."""
    run_id = new_run_id()
    dimension = wh.store(products, "gold", "dim_products", run_id)
    fact = wh.store(_inputs.sales_fact(spark, base_dir, wh.open(dimension.path)), "gold", "fact_sales", run_id)
    wh.commit(dimension, fact)


def dim_products(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Product dimension of current versions with categories and a dense product_key.

    It is stored, so its keys stay the same on every read. A fact published before is rebuilt with them.
    """
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse", new_run_id()))
    products = _inputs.products_dim(spark, base_dir)
    if wh.exists("gold", "fact_sales"):
        publish_products(spark, base_dir, wh, products)
    else:
        wh.write(products, "gold", "dim_products", new_run_id())
    return wh.read("gold", "dim_products")


DIM_PRODUCTS_SQL = q.with_(q.DIM_PRODUCTS) + "SELECT * FROM dim_products"


def fact_sales(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Sales fact: cleaned order lines keyed to the current product and the customer dimension.

    The product dimension is rebuilt and published with it, so the keys fit.
    """
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse", new_run_id()))
    publish_products(spark, base_dir, wh, _inputs.products_dim(spark, base_dir))
    return wh.read("gold", "fact_sales")


FACT_SALES_SQL = q.with_(q.FACT_SALES) + "SELECT * FROM fact_sales"


def dim_products_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned product version with start and rebuilt end date."""
    return gold.dim_products_history(_inputs.cleaned(spark, base_dir, "crm_prd_info"))


DIM_PRODUCTS_HISTORY_SQL = q.with_(q.SILVER_PRODUCTS) + (
    "SELECT prd_id, cat_id, prd_key, prd_name, prd_cost, prd_line, prd_start_date, prd_end_date "
    "FROM silver_products")


def silver_tables(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                  loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All six cleaned tables, keyed by raw table name."""
    return build_silver(read_raw_tables(spark, base_dir), as_of, loaded_at)
