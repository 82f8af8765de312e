"""Checks over stored tables find faults that only the stored tables have; reports keep to one star."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.jobs import stored as jobs
from strata.plans import loads, reports, stored
from strata.schemas import RAW_SCHEMAS
from strata.sources.raw import read_raw_tables
from strata.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("stored")), register=False)
    loads.load_silver(spark, read_raw_tables(spark, f"{data_dir}/sf0.001"), wh, "first")
    loads.publish_gold(spark, loads.read_layer(wh, "silver", list(RAW_SCHEMAS)), wh, "first")
    return wh


def test_faults_planted_in_stored_tables_are_found(spark, loaded):
    silver, star = loads.read_layer(loaded, "silver", list(RAW_SCHEMAS)), loaded.star()
    before = {r["check_name"]: r["violations"] for r in stored.check_stored_tables(silver, star).collect()}
    # One faulty row more per table, made up for the test.
    planted = {
        "crm_cust_info": silver["crm_cust_info"].limit(1).withColumn("cst_firstname", F.lit(" Mira")),
        "crm_prd_info": silver["crm_prd_info"].limit(1).withColumns({
            "prd_id": F.lit(None).cast("long"), "prd_name": F.lit("Lamp "), "prd_cost": F.lit(-1),
            "prd_start_date": F.lit(dt.date(2020, 1, 2)), "prd_end_date": F.lit(dt.date(2020, 1, 1))}),
        "crm_sales_details": silver["crm_sales_details"].limit(1).withColumns({
            "sls_sales": F.lit(7777), "sls_quantity": F.lit(2), "sls_price": F.lit(3), "sls_order_dt": F.lit(dt.date(2051, 1, 1)),
            "sls_ship_dt": F.lit(dt.date(2020, 1, 1))}),
        "erp_cust_az12": silver["erp_cust_az12"].limit(1).withColumn("bdate", F.lit(dt.date(1899, 1, 1))),
    }
    faulty = silver | {t: silver[t].unionByName(row) for t, row in planted.items()}
    fact = star["fact_sales"].unionByName(star["fact_sales"].limit(1).withColumn("product_key", F.lit(-5).cast("long")))
    after = {r["check_name"]: r["violations"] for r in stored.check_stored_tables(faulty, star | {"fact_sales": fact}).collect()}
    assert len(before) == 11 and before["customer_ids"] == 0
    null_ids = silver["crm_prd_info"].where("prd_id IS NULL").count()
    assert {c: after[c] - before[c] for c in before} == {c: int(c != "product_ids" or not null_ids) for c in before}


def test_shifted_keys_are_found(spark, loaded):
    sales, star = loaded.read("silver", "crm_sales_details"), loaded.star()
    sound = {r["link"]: r for r in stored.check_star_links(sales, star).collect()}
    assert all(r["wrong_pairs"] == 0 and r["right_pairs"] > 0 for r in sound.values())
    shifted = star["dim_products"].withColumn("product_key", F.col("product_key") + 1)
    found = {r["link"]: r for r in stored.check_star_links(sales, star | {"dim_products": shifted}).collect()}
    assert found["product"]["wrong_pairs"] > 0 and found["customer"] == sound["customer"]


def test_reports_are_stored_in_the_warehouse(spark, loaded):
    report = {r["report"]: r["rows_written"] for r in jobs.refresh_star_reports(spark, "", loaded.root).collect()}
    assert len(report) == 5 and {n: loaded.read("gold", n).count() for n in report} == report


def test_pairs_of_a_large_order_do_not_depend_on_blocks(spark):
    lines = [("A", f"P{i % 40}") for i in range(60)] + [("B", "P1"), ("B", "P2"), ("C", None), (None, "P1"), ("D", "P3")]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string")
    whole = sorted(map(tuple, reports.products_bought_together(sales).collect()))
    assert whole == sorted(map(tuple, reports.products_bought_together(sales, block=6).collect()))
    assert len(whole) == 40 * 39 // 2
    assert ("P1", "P2", 2, 2 * 3 / (2 * 2)) in whole
