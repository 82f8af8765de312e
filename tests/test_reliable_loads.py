"""Loads keep every line and every column, whatever arrives when and wherever they run."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from strata.functions import parse_compact_date, parse_iso_date
from strata.jobs.feeds import feed_lines
from strata.jobs.profiles import sample_rows_for_review
from strata.plans.loads import LoadFailed, load_bronze, publish_gold
from strata.plans.silver import build_silver, load_time, silver_sales
from strata.schemas import RAW_SCHEMAS
from strata.sources.raw import read_raw, read_raw_tables
from strata.sources.warehouse import Warehouse


def test_load_time_is_stored_as_given_in_any_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        given = dt.datetime(2025, 3, 1, 6, 0)
        shown = spark.range(1).select(load_time(given).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert shown == "2025-03-01 06:00:00"


def test_raw_table_with_a_missing_column_is_refused(spark, data_dir, scratch):
    spark.read.parquet(f"{data_dir}/sf0.001/crm_cust_info.parquet").drop("cst_gndr").write.parquet(
        f"{scratch}/crm_cust_info.parquet")
    with pytest.raises(ValueError, match="cst_gndr"):
        read_raw(spark, scratch, "crm_cust_info")


def test_dates_end_where_they_end(spark):
    # Made-up date texts with a stray carriage return or an impossible clock time.
    texts = ["2020-01-31", "2020-01-31\r", "2020-01-31 99:99", "2020-01-31 23:59"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_date("t").isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False, True]
    assert spark.createDataFrame([("20200131\r",)], "t string").select(parse_compact_date("t")).first()[0] is None


def test_review_sample_does_not_depend_on_splits(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = {tuple(r) for r in sample_rows_for_review(spark, base).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        split = {tuple(r) for r in sample_rows_for_review(spark, base).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert whole and whole == split


def test_small_dimension_is_stored_in_few_files(spark, data_dir, scratch):
    from strata.jobs.layers import dim_products
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        dim_products(spark, f"{data_dir}/sf0.001").write.parquet(f"{scratch}/dim")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sum(f.endswith(".parquet") for f in os.listdir(f"{scratch}/dim")) < 10


def test_refreshed_table_stays_in_the_catalog(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    wh.write(spark.range(3), "silver", "refreshed", "first")
    statements = []
    monkeypatch.setattr(wh, "spark", _Recorder(spark, statements))
    wh.write(spark.range(5), "silver", "refreshed", "second")
    assert not any(s.startswith("DROP") for s in statements)
    assert spark.table("silver.refreshed").count() == 5
    wh.write(spark.range(2).withColumn("more", F.lit("x")), "silver", "refreshed", "third")
    assert spark.table("silver.refreshed").columns == ["id", "more"] and spark.table("silver.refreshed").count() == 2


class _Recorder:
    """A session that keeps the SQL statements it is given."""

    def __init__(self, spark, statements):
        self._spark, self._statements = spark, statements

    def sql(self, statement):
        self._statements.append(statement)
        return self._spark.sql(statement)

    def __getattr__(self, name):
        return getattr(self._spark, name)


def test_raw_tables_have_their_declared_columns(spark, data_dir, scratch):
    wh = Warehouse(spark, scratch, register=False)
    load_bronze(spark, feed_lines(spark, f"{data_dir}/sf0.001"), wh, "run")
    assert {name: wh.read("bronze", name).columns for name in RAW_SCHEMAS} == {
        name: schema.names for name, schema in RAW_SCHEMAS.items()}


def _published_products(spark, star):
    """(order number, product number) pairs that the fact leads to."""
    return star["fact_sales"].join(star["dim_products"], "product_key").select("order_number", "product_number").distinct()


def test_star_changes_as_one(spark, data_dir, scratch, monkeypatch):
    """When the fact cannot be built, its orders still lead to their products, though a new product shifted all keys."""
    base = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, scratch)
    silver = build_silver(read_raw_tables(spark, base))
    publish_gold(spark, silver, wh, "first")
    before = {tuple(r) for r in _published_products(spark, wh.star()).collect()}
    pinned, keys = wh.star(), {tuple(r) for r in wh.read("gold", "dim_products").collect()}

    oldest = silver["crm_prd_info"].limit(1).withColumn("prd_start_date", F.lit(dt.date(1990, 1, 1))).withColumn(
        "prd_end_date", F.lit(None).cast("date")).withColumn("prd_key", F.lit("A-NEW-ONE"))
    changed = silver | {"crm_prd_info": silver["crm_prd_info"].unionByName(oldest)}
    unreadable = changed | {"crm_sales_details": silver["crm_sales_details"].drop("sls_price")}
    with pytest.raises(LoadFailed):
        publish_gold(spark, unreadable, wh, "second")
    assert {tuple(r) for r in wh.read("gold", "dim_products").collect()} == keys
    tables = {t: spark.table(f"gold.{t}") for t in ("fact_sales", "dim_products")}
    assert {tuple(r) for r in _published_products(spark, tables).collect()} == before
    assert {r["status"] for r in wh.audit("second").collect()} == {"failed"}

    publish_gold(spark, changed, wh, "third")
    assert {tuple(r) for r in wh.read("gold", "dim_products").collect()} != keys
    assert {tuple(r) for r in _published_products(spark, wh.star()).collect()} == before
    assert {tuple(r) for r in _published_products(spark, {t: spark.table(f"gold.{t}") for t in tables}).collect()} == before
    assert {tuple(r) for r in pinned["dim_products"].collect()} == keys  # a reader of the old star keeps it
