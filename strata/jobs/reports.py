"""Report jobs over the star schema and the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import price_needs_repair, sales_needs_repair
from strata.jobs import _inputs
from strata.jobs import _sql as q
from strata.jobs.layers import silver_tables
from strata.plans import gold, reports


def revenue_by_category_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales amount, units and lines per product category and order year."""
    products = _inputs.products_dim(spark, base_dir)
    return reports.revenue_by_category_year(_inputs.sales_fact(spark, base_dir, products), products)


REVENUE_BY_CATEGORY_YEAR_SQL = q.with_(q.FACT_SALES) + """SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
  CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount, CAST(sum(f.quantity) AS BIGINT) AS quantity,
  count(*) AS order_lines
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY 1, 2"""


def revenue_by_country_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales amount and distinct customers per customer country and order month."""
    return reports.revenue_by_country_month(_inputs.sales_fact(spark, base_dir), _inputs.customers_dim(spark, base_dir))


REVENUE_BY_COUNTRY_MONTH_SQL = q.with_(q.FACT_SALES) + """SELECT c.country, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
  CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount, count(DISTINCT f.customer_id) AS customers
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_id = f.customer_id GROUP BY 1, 2"""


def top_products_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products with the highest sales amount in each category."""
    products = _inputs.products_dim(spark, base_dir)
    return reports.top_products_by_revenue(_inputs.sales_fact(spark, base_dir, products), products)


TOP_PRODUCTS_BY_REVENUE_SQL = q.with_(q.FACT_SALES) + """SELECT category, CAST(rank AS INTEGER) AS rank, product_key, product_number, sales_amount FROM (
  SELECT p.category, t.product_key, p.product_number, t.sales_amount,
    row_number() OVER (PARTITION BY p.category ORDER BY t.sales_amount DESC, p.product_number ASC NULLS FIRST,
                       t.product_key ASC) AS rank
  FROM (SELECT product_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount FROM fact_sales
        WHERE product_key IS NOT NULL GROUP BY 1) t
  LEFT JOIN dim_products p ON p.product_key = t.product_key) WHERE rank <= 10"""


def customer_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines, amount and first and last order date per customer."""
    return reports.customer_sales_summary(_inputs.sales_fact(spark, base_dir))


CUSTOMER_SALES_SUMMARY_SQL = q.with_(q.FACT_SALES) + """SELECT customer_id, count(DISTINCT order_number) AS orders, count(*) AS order_lines,
  CAST(sum(sales_amount) AS BIGINT) AS sales_amount, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1"""


def customer_country_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers per country and CRM gender."""
    return reports.customer_country_profile(_inputs.customers_dim(spark, base_dir))


CUSTOMER_COUNTRY_PROFILE_SQL = q.with_(q.DIM_CUSTOMERS) + (
    "SELECT country, gender, count(DISTINCT customer_id) AS customers FROM dim_customers GROUP BY 1, 2")


def order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order: lines, amount, units, customers and order date."""
    return reports.order_summary(_inputs.cleaned(spark, base_dir, "crm_sales_details"))


ORDER_SUMMARY_SQL = q.with_(q.SILVER_SALES) + """SELECT sls_ord_num, count(*) AS order_lines, CAST(sum(sls_sales) AS BIGINT) AS sales_amount,
  CAST(sum(sls_quantity) AS BIGINT) AS quantity, count(DISTINCT sls_cust_id) AS customers, min(sls_order_dt) AS order_date
FROM silver_sales GROUP BY 1"""


def fact_sales_point_in_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order line linked to the product version valid on its order date."""
    return reports.point_in_time_sales(_inputs.cleaned(spark, base_dir, "crm_sales_details"),
                                       _inputs.cleaned(spark, base_dir, "crm_prd_info"))


FACT_SALES_POINT_IN_TIME_SQL = q.with_(q.SILVER_SALES, q.SILVER_PRODUCTS) + """SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, p.prd_id, p.prd_cost, s.sls_sales, s.sls_quantity
FROM silver_sales s LEFT JOIN silver_products p ON p.prd_key = s.sls_prd_key AND p.prd_start_date <= s.sls_order_dt
  AND (p.prd_end_date IS NULL OR p.prd_end_date >= s.sls_order_dt)"""


def product_margin_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, cost and margin per product and order year, at the cost valid on each order date."""
    return reports.product_margin_by_year(fact_sales_point_in_time(spark, base_dir))


PRODUCT_MARGIN_BY_YEAR_SQL = f"""SELECT product_number, order_year, sales_amount, cost_amount,
  sales_amount - cost_amount AS margin, uncosted_lines FROM (
  SELECT sls_prd_key AS product_number, CAST(year(sls_order_dt) AS INTEGER) AS order_year,
    CAST(sum(sls_sales) FILTER (WHERE costed) AS BIGINT) AS sales_amount,
    CAST(sum(CAST(prd_cost AS BIGINT) * sls_quantity) FILTER (WHERE costed) AS BIGINT) AS cost_amount,
    count(*) FILTER (WHERE NOT costed) AS uncosted_lines
  FROM (SELECT *, sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND prd_cost IS NOT NULL AS costed
        FROM ({FACT_SALES_POINT_IN_TIME_SQL})) GROUP BY 1, 2)"""


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, with how often and how much more often than by chance."""
    return reports.products_bought_together(_inputs.raw(spark, base_dir, "crm_sales_details"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH l AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM l GROUP BY p),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders FROM l a JOIN l b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT product_a, product_b, orders, CAST(orders AS DOUBLE) * (SELECT count(DISTINCT o) FROM l)
  / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN n a ON a.p = product_a JOIN n b ON b.p = product_b"""



def sales_repair_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order lines counted by which amount repairs cleaning applies."""
    raw = _inputs.raw(spark, base_dir, "crm_sales_details")
    return raw.groupBy(
        sales_needs_repair("sls_sales", "sls_quantity", "sls_price").alias("sales_repaired"),
        price_needs_repair("sls_price").alias("price_repaired"),
    ).agg(F.count(F.lit(1)).alias("row_count"))


SALES_REPAIR_SUMMARY_SQL = f"""SELECT coalesce({q.SALES_BAD}, false) AS sales_repaired,
  coalesce(sls_price IS NULL OR sls_price <= 0, false) AS price_repaired, count(*) AS row_count
FROM crm_sales_details GROUP BY 1, 2"""


def duplicate_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order lines delivered more than once with identical content, with copy counts."""
    raw = _inputs.raw(spark, base_dir, "crm_sales_details")
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


DUPLICATE_SALES_LINES_SQL = """SELECT *, count(*) AS copies FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1"""


def layer_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts in and out of every step from raw to cleaned to star."""
    steps = []
    silver = silver_tables(spark, base_dir)
    for name, cleaned in silver.items():
        steps.append((name, _inputs.raw(spark, base_dir, name), cleaned))
    # The star is built from the same cleaned DataFrames that are counted above.
    products = gold.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    customers = gold.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    steps.append(("dim_customers", silver["crm_cust_info"], customers))
    steps.append(("dim_products", silver["crm_prd_info"].where(F.col("prd_end_date").isNull()), products))
    steps.append(("fact_sales", silver["crm_sales_details"],
                  gold.fact_sales(silver["crm_sales_details"], products, customers)))
    out = None
    for step, before, after in steps:
        counted = before.agg(F.count(F.lit(1)).alias("input_rows")).select(
            F.lit(step).alias("step"), "input_rows", F.lit(None).cast("long").alias("output_rows")).unionByName(
            after.agg(F.count(F.lit(1)).alias("output_rows")).select(
                F.lit(step).alias("step"), F.lit(None).cast("long").alias("input_rows"), "output_rows"))
        out = counted if out is None else out.unionByName(counted)
    return out.groupBy("step").agg(F.max("input_rows").alias("input_rows"), F.max("output_rows").alias("output_rows"))


LAYER_RECONCILIATION_SQL = q.with_(q.FACT_SALES, q.SILVER_LOCATIONS, q.SILVER_CATEGORIES) + """SELECT 'crm_cust_info' AS step, (SELECT count(*) FROM crm_cust_info) AS input_rows, (SELECT count(*) FROM silver_customers) AS output_rows
UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM silver_demographics)
UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM silver_locations)
UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM silver_categories)
UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM silver_customers), (SELECT count(*) FROM dim_customers)
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM silver_products WHERE prd_end_date IS NULL), (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM silver_sales), (SELECT count(*) FROM fact_sales)"""


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    return reports.customer_retention(_inputs.sales_fact(spark, base_dir))


CUSTOMER_RETENTION_SQL = q.with_(q.FACT_SALES) + """SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, f.order_date) AS INTEGER) AS months_since,
  any_value(c.cohort_customers) AS cohort_customers, count(DISTINCT f.customer_id) AS active_customers, count(DISTINCT f.order_number) AS orders
FROM fact_sales f JOIN (
  SELECT customer_id, cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_customers FROM (
    SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM fact_sales
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)) c ON c.customer_id = f.customer_id
WHERE f.order_date IS NOT NULL GROUP BY 1, 2"""
