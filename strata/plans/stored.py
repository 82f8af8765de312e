"""Checks and reports over tables as a load has stored them; nothing is cleaned again."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans import reports
from strata.plans.silver import run_date

EARLIEST_ORDER, LATEST_ORDER, EARLIEST_BIRTH = dt.date(1900, 1, 1), dt.date(2050, 1, 1), dt.date(1924, 1, 1)


def _rows(condition: Column) -> Column:
    """Rows of a group that meet a condition; null does not."""
    return F.count(F.when(condition, 1))


def _outer_spaces(*columns: str) -> Column:
    return reduce(Column.__or__, [F.coalesce(F.col(c) != F.trim(c), F.lit(False)) for c in columns])


def _table_checks(table: DataFrame, name: str, key: list[str], bad_key: Column, key_check: str,
                  rows: dict[str, Column]) -> DataFrame:
    """One scan for all checks of a table: bad rows are added up per key, then bad keys are counted with them.

    ``bad_key`` may use ``copies``, the rows of a key.
    """
    keys = table.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), *[_rows(bad).alias(c) for c, bad in rows.items()])
    totals = keys.agg(_rows(bad_key).alias(key_check), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in rows])
    counts = F.array(*[F.struct(F.lit(c).alias("check_name"), F.lit(name).alias("table_name"), F.col(c).alias("violations"))
                       for c in (key_check, *rows)])
    return totals.select(F.inline(counts))


def check_stored_tables(silver: dict[str, DataFrame], star: dict[str, DataFrame], as_of: dt.date | None = None) -> DataFrame:
    """Violations per check of the stored cleaned tables and the sales fact: ``check_name``, ``table_name``, ``violations``.

    Ids, birth dates and amounts count once per distinct value, all other checks count rows.
    """
    amounts = ["sls_sales", "sls_quantity", "sls_price"]
    sales, quantity, price = (F.col(c).cast("long") for c in amounts)
    sound = (sales > 0) & (quantity > 0) & (price > 0) & (sales == quantity * price)
    products = star["dim_products"].select("product_key").distinct().withColumn("known", F.lit(True))
    links = star["fact_sales"].groupBy("product_key").agg(F.count(F.lit(1)).alias("n")).join(products, "product_key", "left")
    checks = [
        _table_checks(silver["crm_cust_info"], "crm_cust_info", ["cst_id"], F.col("cst_id").isNull() | (F.col("copies") > 1),
                      "customer_ids", {"customer_spaces": _outer_spaces("cst_firstname", "cst_lastname", "cst_gndr")}),
        _table_checks(silver["crm_prd_info"], "crm_prd_info", ["prd_id"], F.col("prd_id").isNull() | (F.col("copies") > 1),
                      "product_ids", {"product_names": _outer_spaces("prd_name"),
                                      "product_costs": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
                                      "product_dates": F.col("prd_end_date") < F.col("prd_start_date")}),
        _table_checks(silver["crm_sales_details"], "crm_sales_details", amounts, ~F.coalesce(sound, F.lit(False)), "sales_amounts",
                      {"order_dates": (F.col("sls_order_dt") < EARLIEST_ORDER) | (F.col("sls_order_dt") > LATEST_ORDER),
                       "sales_dates": (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt"))}),
        _table_checks(silver["erp_cust_az12"], "erp_cust_az12", ["bdate"],
                      (F.col("bdate") < EARLIEST_BIRTH) | (F.col("bdate") > run_date(as_of)), "birth_dates", {}),
        links.agg(F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("violations")).select(
            F.lit("fact_products").alias("check_name"), F.lit("fact_sales").alias("table_name"), "violations"),
    ]
    return reduce(DataFrame.unionByName, checks)


def check_star_links(sales: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Whether the star leads orders to what was sold: pairs of order and product, and of order and customer.

    ``right_pairs`` are in the cleaned sales and in the star, ``lost_pairs`` only in the sales (their
    product or customer is in no dimension), ``wrong_pairs`` only in the star.
    """
    fact = star["fact_sales"].select(F.col("order_number").alias("number"), "product_key", "customer_id")

    def compare(link: str, sold: DataFrame, led: DataFrame) -> DataFrame:
        sides = sold.select("number", "item", F.lit(1).alias("side")).unionByName(led.select("number", "item", F.lit(2).alias("side")))
        pairs = sides.where("item IS NOT NULL").groupBy("number", "item").agg(F.bit_or("side").alias("side"))
        return pairs.agg(*[_rows(F.col("side") == side).alias(name) for name, side in
                           (("right_pairs", 3), ("lost_pairs", 1), ("wrong_pairs", 2))]).select(F.lit(link).alias("link"), "*")

    def sold(column: str) -> DataFrame:
        return sales.select(F.col("sls_ord_num").alias("number"), F.col(column).alias("item"))

    products = star["dim_products"].select("product_key", F.col("product_number").alias("item"))
    customers = star["dim_customers"].select("customer_id", F.col("customer_id").alias("item")).distinct()
    return compare("product", sold("sls_prd_key"), fact.join(products, "product_key")).unionByName(
        compare("customer", sold("sls_cust_id"), fact.join(customers, "customer_id")))


def star_reports(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The business reports over one published star, by name."""
    fact, products, customers = star["fact_sales"], star["dim_products"], star["dim_customers"]
    return {
        "revenue_by_category_year": reports.revenue_by_category_year(fact, products),
        "revenue_by_country_month": reports.revenue_by_country_month(fact, customers),
        "top_products_by_revenue": reports.top_products_by_revenue(fact, products),
        "customer_sales_summary": reports.customer_sales_summary(fact),
        "customer_country_profile": reports.customer_country_profile(customers),
    }
