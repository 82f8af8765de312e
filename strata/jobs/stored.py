"""Jobs over the tables that a load has stored.

Given the ``warehouse_root`` of an earlier load they read its tables as they are; without one they first
load the raw tables of ``base_dir`` into a warehouse of their own.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import _sql as q
from strata.jobs import reports
from strata.plans import loads, stored
from strata.schemas import RAW_SCHEMAS
from strata.session import scratch_path
from strata.sources.raw import read_raw_tables
from strata.sources.warehouse import Warehouse, new_run_id


def _loaded(spark: SparkSession, base_dir: str, warehouse_root: str | None, as_of: dt.date | None = None) -> Warehouse:
    """The warehouse under ``warehouse_root``, or one that holds the raw tables of ``base_dir``, cleaned and as a star."""
    if warehouse_root is not None:
        return Warehouse(spark, warehouse_root)
    wh = Warehouse(spark, scratch_path(spark, "warehouse", new_run_id()), register=False)
    run_id = new_run_id()
    loads.load_silver(spark, read_raw_tables(spark, base_dir), wh, run_id, as_of)
    loads.publish_gold(spark, loads.read_layer(wh, "silver", list(RAW_SCHEMAS)), wh, run_id)
    return wh


def check_stored_tables(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                        warehouse_root: str | None = None) -> DataFrame:
    """Violations per check of the stored cleaned tables and the published fact."""
    wh = _loaded(spark, base_dir, warehouse_root, as_of)
    return stored.check_stored_tables(loads.read_layer(wh, "silver", list(RAW_SCHEMAS)), wh.star(), as_of)


def _violations(name: str, table: str, rows: str) -> str:
    return f"SELECT '{name}' AS check_name, '{table}' AS table_name, count(*) AS violations FROM ({rows})"


def _outer_spaces(*columns: str) -> str:
    return " OR ".join(f"{c} <> trim({c}, ' ')" for c in columns)


CHECK_STORED_TABLES_SQL = q.with_(q.FACT_SALES, q.SILVER_DEMOGRAPHICS) + "\nUNION ALL ".join([
    _violations("customer_ids", "crm_cust_info", "SELECT cst_id FROM silver_customers GROUP BY 1 HAVING cst_id IS NULL OR count(*) > 1"),
    _violations("customer_spaces", "crm_cust_info",
                f"FROM silver_customers WHERE {_outer_spaces('cst_firstname', 'cst_lastname', 'cst_gndr')}"),
    _violations("product_ids", "crm_prd_info", "SELECT prd_id FROM silver_products GROUP BY 1 HAVING prd_id IS NULL OR count(*) > 1"),
    _violations("product_names", "crm_prd_info", f"FROM silver_products WHERE {_outer_spaces('prd_name')}"),
    _violations("product_costs", "crm_prd_info", "FROM silver_products WHERE prd_cost IS NULL OR prd_cost < 0"),
    _violations("product_dates", "crm_prd_info", "FROM silver_products WHERE prd_end_date < prd_start_date"),
    _violations("order_dates", "crm_sales_details",
                "FROM silver_sales WHERE sls_order_dt < DATE '1900-01-01' OR sls_order_dt > DATE '2050-01-01'"),
    _violations("sales_dates", "crm_sales_details", "FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"),
    _violations("sales_amounts", "crm_sales_details", """SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
  WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR least(sls_sales, sls_quantity, sls_price) <= 0
  OR sls_sales <> CAST(sls_quantity AS BIGINT) * sls_price"""),
    _violations("birth_dates", "erp_cust_az12",
                "SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' OR bdate > current_date"),
    _violations("fact_products", "fact_sales",
                "FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)"),
])


def check_star_links(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Pairs of orders with products and customers that the star keeps, loses or makes up."""
    wh = _loaded(spark, base_dir, warehouse_root)
    return stored.check_star_links(wh.read("silver", "crm_sales_details"), wh.star())


def _links_sql(link: str, sold: str, star: str) -> str:
    return f"""SELECT '{link}' AS link, count(*) FILTER (WHERE side = 3) AS right_pairs,
  count(*) FILTER (WHERE side = 1) AS lost_pairs, count(*) FILTER (WHERE side = 2) AS wrong_pairs
FROM (SELECT o, i, sum(side) AS side FROM (SELECT DISTINCT *, 1 AS side FROM ({sold}) UNION ALL SELECT DISTINCT *, 2 FROM ({star}))
  WHERE i IS NOT NULL GROUP BY o, i)"""


CHECK_STAR_LINKS_SQL = q.with_(q.FACT_SALES) + _links_sql(
    "product", "SELECT sls_ord_num AS o, sls_prd_key AS i FROM silver_sales",
    "SELECT order_number, product_number FROM fact_sales JOIN dim_products USING (product_key)") + "\nUNION ALL " + _links_sql(
    "customer", "SELECT sls_ord_num AS o, sls_cust_id AS i FROM silver_sales",
    "SELECT order_number, customer_id FROM fact_sales JOIN dim_customers USING (customer_id)")


def refresh_star_reports(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuild the five business reports from one published star, as tables of the gold layer.

    Returns ``report``, ``rows_written`` and ``sales_amount``, the sum over the stored report.
    """
    wh = _loaded(spark, base_dir, warehouse_root)
    run_id = new_run_id()
    tables = stored.star_reports(wh.star())
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        written = dict(zip(tables, pool.map(lambda name: wh.write(tables[name], "gold", name, run_id), tables)))

    def line(name: str) -> DataFrame:
        table = wh.read("gold", name)
        amount = F.sum("sales_amount") if "sales_amount" in table.columns else F.lit(None)
        return table.agg(F.lit(name).alias("report"), F.lit(written[name]).cast("long").alias("rows_written"),
                         amount.cast("long").alias("sales_amount"))

    first, *rest = map(line, tables)
    for more in rest:
        first = first.unionByName(more)
    return first


REFRESH_STAR_REPORTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS rows_written, {amount} AS sales_amount FROM ({sql})"
    for name, sql, amount in [
        ("revenue_by_category_year", reports.REVENUE_BY_CATEGORY_YEAR_SQL, "CAST(sum(sales_amount) AS BIGINT)"),
        ("revenue_by_country_month", reports.REVENUE_BY_COUNTRY_MONTH_SQL, "CAST(sum(sales_amount) AS BIGINT)"),
        ("top_products_by_revenue", reports.TOP_PRODUCTS_BY_REVENUE_SQL, "CAST(sum(sales_amount) AS BIGINT)"),
        ("customer_sales_summary", reports.CUSTOMER_SALES_SUMMARY_SQL, "CAST(sum(sales_amount) AS BIGINT)"),
        ("customer_country_profile", reports.CUSTOMER_COUNTRY_PROFILE_SQL, "CAST(NULL AS BIGINT)"),
    ])
