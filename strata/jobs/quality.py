"""The data-quality suite: every check run over one load, with violation counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import checks
from strata.session import scratch_path
from strata.sources.warehouse import new_run_id


SUITE: dict[str, Callable[..., DataFrame]] = {
    "check_customer_id_keys": checks.check_customer_id_keys,
    "check_product_id_keys": checks.check_product_id_keys,
    "check_untrimmed_text": checks.check_untrimmed_text,
    "check_product_cost": checks.check_product_cost,
    "check_product_validity": checks.check_product_validity,
    "check_sales_date_order": checks.check_sales_date_order,
    "check_order_date_text": checks.check_order_date_text,
    "check_ship_date_text": checks.check_ship_date_text,
    "check_birth_dates": checks.check_birth_dates,
    "check_sales_amounts": checks.check_sales_amounts,
    "orphan_product_categories": checks.orphan_product_categories,
    "orphan_sales_customers": checks.orphan_sales_customers,
    "orphan_sales_products": checks.orphan_sales_products,
    "orphan_erp_customers": checks.orphan_erp_customers,
    "check_fact_product_links": checks.check_fact_product_links,
}


def run_suite(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
              keep_rows_under: str | None = None) -> DataFrame:
    """One row per check: check_name, violations, passed.

    With ``keep_rows_under``, each check's offending rows are also stored there
    (one folder per check) for review.
    """
    def count(name: str) -> tuple[str, int]:
        check = SUITE[name]
        rows = check(spark, base_dir, as_of=as_of) if name == "check_birth_dates" else check(spark, base_dir)
        if keep_rows_under:
            rows.write.mode("errorifexists").parquet(f"{keep_rows_under.rstrip('/')}/{name}")
            rows = spark.read.parquet(f"{keep_rows_under.rstrip('/')}/{name}")
        return name, rows.count()

    # The checks are independent Spark jobs; running them side by side keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = list(pool.map(count, SUITE))
    report = spark.createDataFrame(counts, "check_name string, violations long")
    return report.withColumn("passed", F.col("violations") == 0)


def data_quality_report(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                        quality_root: str | None = None) -> DataFrame:
    """Violation counts of the whole suite.

    Each run keeps every check's offending rows under ``<quality_root>/rows/<run>/<check>``
    and appends its report, with the run time, to ``<quality_root>/history``. The
    root defaults to a folder under the session's shared folder.
    """
    root = (quality_root or scratch_path(spark, "quality")).rstrip("/")
    run_id = new_run_id()
    report = run_suite(spark, base_dir, as_of, keep_rows_under=f"{root}/rows/{run_id}")
    stamped = report.select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("run_at"), "*")
    stamped.coalesce(1).write.mode("errorifexists").parquet(f"{root}/history/{run_id}")
    return spark.read.parquet(f"{root}/history/{run_id}").select("check_name", "violations", "passed")


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS check_name, (SELECT count(*) FROM ({sql})) AS violations"


_SUITE_SQL = {
    "check_customer_id_keys": checks.CHECK_CUSTOMER_ID_KEYS_SQL,
    "check_product_id_keys": checks.CHECK_PRODUCT_ID_KEYS_SQL,
    "check_untrimmed_text": checks.CHECK_UNTRIMMED_TEXT_SQL,
    "check_product_cost": checks.CHECK_PRODUCT_COST_SQL,
    "check_product_validity": checks.CHECK_PRODUCT_VALIDITY_SQL,
    "check_sales_date_order": checks.CHECK_SALES_DATE_ORDER_SQL,
    "check_order_date_text": checks.CHECK_ORDER_DATE_TEXT_SQL,
    "check_ship_date_text": checks.CHECK_SHIP_DATE_TEXT_SQL,
    "check_birth_dates": checks.CHECK_BIRTH_DATES_SQL,
    "check_sales_amounts": checks.CHECK_SALES_AMOUNTS_SQL,
    "orphan_product_categories": checks.ORPHAN_PRODUCT_CATEGORIES_SQL,
    "orphan_sales_customers": checks.ORPHAN_SALES_CUSTOMERS_SQL,
    "orphan_sales_products": checks.ORPHAN_SALES_PRODUCTS_SQL,
    "orphan_erp_customers": checks.ORPHAN_ERP_CUSTOMERS_SQL,
    "check_fact_product_links": checks.CHECK_FACT_PRODUCT_LINKS_SQL,
}

DATA_QUALITY_REPORT_SQL = "SELECT check_name, violations, violations = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    _count_sql(n, s) for n, s in _SUITE_SQL.items()) + ")"


