"""Data-quality check jobs over the raw tables and the layers built from them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import COUNTRY_CODES, CRM_GENDER_CODES, decode, trim_spaces
from strata.functions.codes import MARITAL_CODES
from strata.jobs import _inputs
from strata.jobs import _sql as q
from strata.operators import connected_components
from strata.functions.text import normalize_customer_number
from strata.plans import checks
from strata.plans.silver import latest_customer_rows, with_rebuilt_end_dates

BIRTH_DATE_FLOOR = dt.date(1924, 1, 1)


def check_customer_id_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw customer ids that are NULL or repeated."""
    return checks.check_primary_key(_inputs.raw(spark, base_dir, "crm_cust_info"), "cst_id")


CHECK_CUSTOMER_ID_KEYS_SQL = """SELECT cst_id, count(*) AS record_count FROM crm_cust_info
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL"""


def check_product_id_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw product version ids that are NULL or repeated."""
    return checks.check_primary_key(_inputs.raw(spark, base_dir, "crm_prd_info"), "prd_id")


CHECK_PRODUCT_ID_KEYS_SQL = """SELECT prd_id, count(*) AS record_count FROM crm_prd_info
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"""


def check_untrimmed_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names and codes with outer spaces in raw customers and products."""
    cust = checks.untrimmed_values(_inputs.raw(spark, base_dir, "crm_cust_info"), "crm_cust_info",
                                   ["cst_firstname", "cst_lastname", "cst_gndr"])
    prod = checks.untrimmed_values(_inputs.raw(spark, base_dir, "crm_prd_info"), "crm_prd_info", ["prd_name"])
    return cust.unionByName(prod)


def _untrimmed_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS row_count "
            f"FROM {table} WHERE {column} <> trim({column}, ' ') GROUP BY {column}")


CHECK_UNTRIMMED_TEXT_SQL = "\nUNION ALL\n".join([
    _untrimmed_sql("crm_cust_info", "cst_firstname"), _untrimmed_sql("crm_cust_info", "cst_lastname"),
    _untrimmed_sql("crm_cust_info", "cst_gndr"), _untrimmed_sql("crm_prd_info", "prd_name")])


def check_product_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned product versions whose cost is negative or missing."""
    return checks.negative_or_missing(_inputs.cleaned(spark, base_dir, "crm_prd_info"), "prd_cost",
                                      ["prd_id", "prd_key", "prd_cost"])


CHECK_PRODUCT_COST_SQL = q.with_(q.SILVER_PRODUCTS) + (
    "SELECT prd_id, prd_key, prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL")


def check_product_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned product versions whose rebuilt validity ends before it starts."""
    return checks.ends_before_start(_inputs.cleaned(spark, base_dir, "crm_prd_info"), "prd_start_date",
                                    "prd_end_date", ["prd_id", "prd_key", "prd_start_date", "prd_end_date"])


CHECK_PRODUCT_VALIDITY_SQL = q.with_(q.SILVER_PRODUCTS) + (
    "SELECT prd_id, prd_key, prd_start_date, prd_end_date FROM silver_products WHERE prd_end_date < prd_start_date")


def check_sales_date_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned order lines ordered after they shipped or fell due."""
    return checks.dates_out_of_order(
        _inputs.cleaned(spark, base_dir, "crm_sales_details"), "sls_order_dt", ["sls_ship_dt", "sls_due_dt"],
        ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt"])


CHECK_SALES_DATE_ORDER_SQL = q.with_(q.SILVER_SALES) + (
    "SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt FROM silver_sales "
    "WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt")


def check_order_date_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order-date texts that are zero, malformed, out of range or impossible."""
    return checks.invalid_compact_dates(_inputs.raw(spark, base_dir, "crm_sales_details"), "sls_order_dt")


def check_ship_date_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw ship-date texts that are zero, malformed, out of range or impossible."""
    return checks.invalid_compact_dates(_inputs.raw(spark, base_dir, "crm_sales_details"), "sls_ship_dt")


def _date_text_sql(c: str) -> str:
    n = f"TRY_CAST(trim({c}, ' ') AS BIGINT)"
    valid = (f"({n} IS NOT NULL AND {n} > 0 AND length(rtrim({c}, ' ')) = 8 AND {n} BETWEEN 19000101 AND 20500101 "
             f"AND {q.compact_date(c)} IS NOT NULL)")
    return (f"SELECT CASE WHEN {n} = 0 THEN NULL ELSE {c} END AS {c} FROM crm_sales_details "
            f"WHERE {c} IS NOT NULL AND NOT {valid}")


CHECK_ORDER_DATE_TEXT_SQL = _date_text_sql("sls_order_dt")
CHECK_SHIP_DATE_TEXT_SQL = _date_text_sql("sls_ship_dt")


def check_birth_dates(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Distinct cleaned birth dates before 1924 or after the run date."""
    demo = _inputs.cleaned(spark, base_dir, "erp_cust_az12", as_of=as_of)
    return checks.dates_outside(demo, "bdate", BIRTH_DATE_FLOOR, as_of)


CHECK_BIRTH_DATES_SQL = q.with_(q.SILVER_DEMOGRAPHICS) + (
    "SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' OR bdate > current_date")


def check_sales_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cleaned (sales, quantity, price) triples that are inconsistent or not positive."""
    return checks.inconsistent_amounts(_inputs.cleaned(spark, base_dir, "crm_sales_details"))


CHECK_SALES_AMOUNTS_SQL = q.with_(q.SILVER_SALES) + (
    "SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales WHERE sls_sales IS NULL "
    "OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0 "
    "OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)")


def orphan_product_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw product versions whose derived category id is not a raw category id."""
    return checks.orphan_product_categories(_inputs.raw(spark, base_dir, "crm_prd_info"),
                                            _inputs.raw(spark, base_dir, "erp_px_cat_g1v2"))


_SPLIT_PRODUCTS = f"SELECT *, {q.CATEGORY_ID} AS cat_id, {q.PRODUCT_NUMBER} AS product_number FROM crm_prd_info"

ORPHAN_PRODUCT_CATEGORIES_SQL = (
    f"SELECT * FROM ({_SPLIT_PRODUCTS}) WHERE cat_id NOT IN (SELECT id FROM erp_px_cat_g1v2)")


def products_with_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw product versions whose product number was sold at least once."""
    return checks.products_with_sales(_inputs.raw(spark, base_dir, "crm_prd_info"),
                                      _inputs.raw(spark, base_dir, "crm_sales_details"))


PRODUCTS_WITH_SALES_SQL = (
    f"SELECT * FROM ({_SPLIT_PRODUCTS}) WHERE product_number IN (SELECT sls_prd_key FROM crm_sales_details)")


def orphan_sales_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order lines whose customer id is not a cleaned customer id."""
    return checks.orphan_sales_customers(_inputs.raw(spark, base_dir, "crm_sales_details"),
                                         _inputs.cleaned(spark, base_dir, "crm_cust_info"))


ORPHAN_SALES_CUSTOMERS_SQL = q.with_(q.SILVER_CUSTOMERS) + (
    "SELECT * FROM crm_sales_details WHERE sls_cust_id NOT IN (SELECT cst_id FROM silver_customers)")


def orphan_sales_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order lines whose product number is not a cleaned product number."""
    return checks.orphan_sales_products(_inputs.raw(spark, base_dir, "crm_sales_details"),
                                        _inputs.cleaned(spark, base_dir, "crm_prd_info"))


ORPHAN_SALES_PRODUCTS_SQL = q.with_(q.SILVER_PRODUCTS) + (
    "SELECT * FROM crm_sales_details WHERE sls_prd_key NOT IN (SELECT prd_key FROM silver_products)")


def orphan_erp_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw ERP demographic rows whose stripped id is not a cleaned customer number."""
    return checks.orphan_erp_customers(_inputs.raw(spark, base_dir, "erp_cust_az12"),
                                       _inputs.cleaned(spark, base_dir, "crm_cust_info"))


ORPHAN_ERP_CUSTOMERS_SQL = q.with_(q.SILVER_CUSTOMERS) + (
    "SELECT bdate, gen, cid FROM (SELECT bdate, gen, "
    "CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid FROM erp_cust_az12) "
    "WHERE cid NOT IN (SELECT cst_key FROM silver_customers)")


def orphan_location_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw ERP location rows whose id matches no cleaned customer number."""
    return checks.orphan_location_customers(_inputs.raw(spark, base_dir, "erp_loc_a101"),
                                            _inputs.cleaned(spark, base_dir, "crm_cust_info"))


ORPHAN_LOCATION_CUSTOMERS_SQL = q.with_(q.SILVER_CUSTOMERS) + (
    "SELECT l.cid, l.cntry FROM erp_loc_a101 l WHERE NOT EXISTS "
    "(SELECT 1 FROM silver_customers c WHERE c.cst_key = l.cid)")


def profile_gender_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct CRM and ERP gender pairs with the resolved gender, CRM first; sorted."""
    cust = _inputs.cleaned(spark, base_dir, "crm_cust_info")
    demo = _inputs.cleaned(spark, base_dir, "erp_cust_az12").select(F.col("cid"), "gen")
    joined = cust.join(demo, cust["cst_key"] == demo["cid"], "left")
    resolved = F.when(F.col("cst_gndr") != "n/a", F.col("cst_gndr")).otherwise(F.coalesce(F.col("gen"),
                                                                                         F.lit("n/a")))
    return (joined.select("cst_gndr", "gen", resolved.alias("resolved")).distinct()
            .orderBy(F.col("cst_gndr").asc_nulls_first(), F.col("gen").asc_nulls_first()))


PROFILE_GENDER_SOURCES_SQL = q.with_(q.SILVER_CUSTOMERS, q.SILVER_DEMOGRAPHICS) + (
    "SELECT DISTINCT c.cst_gndr, d.gen, CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') "
    "END AS resolved FROM silver_customers c LEFT JOIN silver_demographics d ON d.cid = c.cst_key "
    "ORDER BY 1 NULLS FIRST, 2 NULLS FIRST")


def check_fact_product_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales fact rows linked to no product dimension row."""
    products = _inputs.products_dim(spark, base_dir)
    return checks.unlinked_facts(_inputs.sales_fact(spark, base_dir, products), products)


CHECK_FACT_PRODUCT_LINKS_SQL = q.with_(q.FACT_SALES) + (
    "SELECT f.* FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)")


def preview_customer_cleansing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer cleansing on raw rows, NULL id kept as one group and the date left as text."""
    latest = latest_customer_rows(_inputs.raw(spark, base_dir, "crm_cust_info"), drop_null_ids=False)
    return latest.select(
        "cst_id", "cst_key", "cst_create_date",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_CODES).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER_CODES).alias("cst_gndr"),
    )


PREVIEW_CUSTOMER_CLEANSING_SQL = q.with_(q.LATEST_CUSTOMERS) + (
    "SELECT cst_id, cst_key, cst_create_date, trim(cst_firstname, ' ') AS cst_firstname, "
    f"trim(cst_lastname, ' ') AS cst_lastname, {q.decode('cst_marital_status', q.MARITAL)} AS cst_marital_status, "
    f"{q.decode('cst_gndr', q.CRM_GENDER)} AS cst_gndr FROM latest_customers")


def preview_product_cleansing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw product columns beside the split key, with missing cost shown as 0."""
    split = checks.with_split_key(_inputs.raw(spark, base_dir, "crm_prd_info"))
    return split.withColumn("prd_cost", F.coalesce(F.col("prd_cost"), F.lit(0)))


PREVIEW_PRODUCT_CLEANSING_SQL = (
    "SELECT prd_id, prd_key, prd_name, coalesce(prd_cost, 0) AS prd_cost, prd_line, prd_start_date, prd_end_date, "
    f"{q.CATEGORY_ID} AS cat_id, {q.PRODUCT_NUMBER} AS product_number FROM crm_prd_info")


def preview_product_end_dates(spark: SparkSession, base_dir: str, keys: Sequence[str] | None = None
                              ) -> DataFrame:
    """The feed's end date beside the rebuilt one, for the given raw product keys (all keys by default)."""
    raw = checks.products_for_keys(_inputs.raw(spark, base_dir, "crm_prd_info"), keys)
    dated = with_rebuilt_end_dates(raw, "prd_end_date_test")
    return dated.select("prd_id", "prd_key", "prd_name", "prd_start_date", "prd_end_date", "prd_end_date_test")


PREVIEW_PRODUCT_END_DATES_SQL = (
    f"SELECT prd_id, prd_key, prd_name, prd_start_date, prd_end_date, {q.REBUILT_END} AS prd_end_date_test "
    "FROM crm_prd_info")


def check_lookup_key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated join keys in the cleaned lookups and the product dimension."""
    parts = [
        checks.repeated_keys(_inputs.cleaned(spark, base_dir, "erp_cust_az12"), "erp_cust_az12", "cid"),
        checks.repeated_keys(_inputs.cleaned(spark, base_dir, "erp_loc_a101"), "erp_loc_a101", "cid"),
        checks.repeated_keys(_inputs.cleaned(spark, base_dir, "erp_px_cat_g1v2"), "erp_px_cat_g1v2", "id"),
        checks.repeated_keys(_inputs.products_dim(spark, base_dir), "dim_products", "product_number"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _repeated_sql(table: str, source: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, count(*) AS record_count "
            f"FROM {source} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1")


CHECK_LOOKUP_KEY_UNIQUENESS_SQL = q.with_(q.SILVER_DEMOGRAPHICS, q.SILVER_LOCATIONS, q.DIM_PRODUCTS) + (
    "\nUNION ALL\n".join([
        _repeated_sql("erp_cust_az12", "silver_demographics", "cid"),
        _repeated_sql("erp_loc_a101", "silver_locations", "cid"),
        _repeated_sql("erp_px_cat_g1v2", "erp_px_cat_g1v2", "id"),
        _repeated_sql("dim_products", "dim_products", "product_number"),
    ]))


def fact_fanout_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales keys matching more than one dimension row, with the sales rows they multiply."""
    sales = _inputs.cleaned(spark, base_dir, "crm_sales_details")
    product_side = checks.fanout("product", sales, "sls_prd_key", _inputs.products_dim(spark, base_dir),
                                 "product_number")
    customer_side = checks.fanout("customer", sales, "sls_cust_id", _inputs.customers_dim(spark, base_dir),
                                  "customer_id")
    return product_side.unionByName(customer_side)


FACT_FANOUT_CHECK_SQL = q.with_(q.FACT_SALES) + """SELECT 'product' AS side, s.k AS key_value, d.matches, s.sales_rows
FROM (SELECT sls_prd_key AS k, count(*) AS sales_rows FROM silver_sales WHERE sls_prd_key IS NOT NULL GROUP BY 1) s
JOIN (SELECT product_number AS k, count(*) AS matches FROM dim_products GROUP BY 1 HAVING count(*) > 1) d ON d.k = s.k
UNION ALL
SELECT 'customer', CAST(s.k AS VARCHAR), d.matches, s.sales_rows
FROM (SELECT sls_cust_id AS k, count(*) AS sales_rows FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY 1) s
JOIN (SELECT customer_id AS k, count(*) AS matches FROM dim_customers GROUP BY 1 HAVING count(*) > 1) d ON d.k = s.k"""


def current_product_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product numbers with more than one current version in the cleaned products."""
    return checks.current_product_conflicts(_inputs.cleaned(spark, base_dir, "crm_prd_info"))


CURRENT_PRODUCT_CONFLICTS_SQL = q.with_(q.SILVER_PRODUCTS) + (
    "SELECT prd_key AS product_number, count(*) AS current_versions, "
    "list_sort(list_distinct(list(cat_id) FILTER (WHERE cat_id IS NOT NULL))) AS cat_ids "
    "FROM silver_products WHERE prd_end_date IS NULL AND prd_key IS NOT NULL GROUP BY prd_key HAVING count(*) > 1")


def customer_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of CRM ids and CRM/ERP customer numbers that refer to one customer.

    Nodes are ``id:<cst_id>`` and ``key:<normalised number>``; each CRM row links
    its id to its number; a cluster is named by its smallest node.
    """
    cust = _inputs.raw(spark, base_dir, "crm_cust_info")
    id_node = F.concat(F.lit("id:"), F.col("cst_id").cast("string"))

    def key_node(c):
        n = normalize_customer_number(c)
        return F.when(n.isNotNull(), F.concat(F.lit("key:"), n))

    crm = cust.select(id_node.alias("a"), key_node("cst_key").alias("b"))
    erp = (_inputs.raw(spark, base_dir, "erp_cust_az12").select(key_node("cid").alias("node"))
           .unionByName(_inputs.raw(spark, base_dir, "erp_loc_a101").select(key_node("cid").alias("node"))))
    nodes = (crm.select(F.col("a").alias("node")).unionByName(crm.select(F.col("b").alias("node")))
             .unionByName(erp).where(F.col("node").isNotNull()))
    edges = crm.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    return connected_components(nodes, edges).select("node", F.col("component").alias("cluster"))


def check_country_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw location country values that decode to unknown (names, other codes, blanks), with row counts."""
    raw = _inputs.raw(spark, base_dir, "erp_loc_a101")
    unknown = raw.where(decode("cntry", COUNTRY_CODES) == "n/a")
    return unknown.groupBy("cntry").agg(F.count(F.lit(1)).alias("row_count"))


CHECK_COUNTRY_CODES_SQL = (f"SELECT cntry, count(*) AS row_count FROM erp_loc_a101 "
                           f"WHERE {q.decode('cntry', q.COUNTRY)} = 'n/a' GROUP BY cntry")
