"""Feed-line judging, the versioned warehouse, restarts and the streaming job."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import loads
from strata.sources import feeds
from strata.sources.warehouse import Warehouse

LINES = "line_id long, feed string, file_name string, line_no int, received_at timestamp, line string"
T0 = dt.datetime(2025, 7, 1, 8, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_judging_rules(spark):
    # Made-up delivered lines covering each rejection reason.
    rows = [
        (1, "crm_sales_details", "s.csv", 1, T0, "sls_ord_num,sls_prd_key,sls_cust_id,a,b,c,d,e,f"),
        (2, "crm_sales_details", "s.csv", 2, T0, "SO1,P-1, 12 ,20250101,20250102,20250103,10,1,10\r"),
        (3, "crm_sales_details", "s.csv", 3, T0, ""),
        (4, "crm_sales_details", "s.csv", 4, T0, "SO1,P-1,12,20250101,20250102,20250103,10,1"),
        (5, "crm_sales_details", "s.csv", 5, T0, 'SO1,P-1,"12 ""jr""",20250101,20250102,20250103,10,1,10'),
        (6, "crm_sales_details", "s.csv", 6, T0, "SO1,P-1,12,20250101,20250102,20250103,\"1,234\",1,10"),
        (7, "crm_sales_details", "s.csv", 7, T0, "SO1,P-1,,20250101,20250102,20250103,99999999999,1,10"),
        (8, "erp_cust_az12", "c.csv", 2, T0, "NASCS1,1975-01-30,F"),
        (9, "erp_cust_az12", "c.csv", 3, T0, "NASCS1,30/01/1975,F"),
        (10, "erp_cust_az12", "c.csv", 4, T0, "NASCS1,,F"),
        (11, "crm_sales_details", "s.csv", 8, T0, "SO1,P-1,+12,20250101,20250102,20250103,10,1,10"),
    ]
    judged = {r["line_id"]: r["reason"] for r in feeds.judge_lines(_lines(spark, rows)).collect()}
    assert 1 not in judged
    assert judged == {2: None, 3: "blank", 4: "field_count", 5: "bad_integer", 6: "field_count",
                      7: "bad_integer", 8: None, 9: "bad_date", 10: None, 11: "bad_integer"}
    typed = feeds.typed_rows(feeds.judge_lines(_lines(spark, rows)), "crm_sales_details").collect()
    assert len(typed) == 1 and typed[0]["sls_cust_id"] == 12 and typed[0]["sls_price"] == 10
    assert typed[0]["sls_prd_key"] == "P-1" and typed[0]["line_no"] == 2


def test_repeated_delivery_is_recognised(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        (1, "erp_loc_a101", "l.csv", 1, T0, "CID,CNTRY"),
        (2, "erp_loc_a101", "l.csv", 2, T0 + dt.timedelta(milliseconds=1), "CS1,US"),
        (3, "erp_loc_a101", "l.csv", 1, later, "CID,CNTRY"),
        (4, "erp_loc_a101", "l.csv", 2, later + dt.timedelta(milliseconds=1), "CS1,US"),
    ]
    lines = _lines(spark, rows)
    tagged = {r["line_id"]: r[feeds.DELIVERY] for r in feeds.assign_deliveries(lines).collect()}
    assert tagged == {1: T0, 2: T0, 3: later, 4: later}
    first = feeds.first_deliveries(feeds.deliveries(lines)).collect()
    assert [(r["file_name"], r[feeds.DELIVERY]) for r in first] == [("l.csv", T0)]
    newest = feeds.newest_files(feeds.deliveries(lines)).collect()
    assert newest[0]["file_name"] == "l.csv" and newest[0][feeds.DELIVERY] == later


def test_failed_write_keeps_previous_version(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", register=False)
    good = spark.createDataFrame([(1,), (2,)], "x int")
    assert wh.write(good, "silver", "t", "run1") == 2
    bad = spark.createDataFrame([("a",)], "s string").select(F.col("s").cast("int").alias("x"))
    with pytest.raises(Exception):
        wh.write(bad, "silver", "t", "run2")
    assert sorted(r["x"] for r in wh.read("silver", "t").collect()) == [1, 2]
    assert list(wh.completed("run1")) == [("silver", "t")] and wh.completed("run2") == {}


def test_full_load_rerun_and_resume(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/feed_lines.parquet")
    wh = Warehouse(spark, f"{scratch}/wh", register=False)
    report = {(r["layer"], r["table_name"]): r["rows_written"]
              for r in loads.full_load(spark, lines, wh, run_id="first").collect()}
    assert len(report) == 15 and report[("gold", "fact_sales")] == report[("silver", "crm_sales_details")]
    # A run stopped after its raw layer, then resumed under the same run id.
    loads.load_bronze(spark, lines, wh, "second")
    resumed = {(r["layer"], r["table_name"]): r["rows_written"]
               for r in loads.full_load(spark, lines, wh, run_id="second", resume=True).collect()}
    assert resumed == report
    audit = loads.run_audit(wh, "second").collect()
    assert len(audit) == 18 and all(r["status"] == "ok" for r in audit)
    # Reading the silver table back gives exactly one copy of every row.
    assert wh.read("silver", "crm_sales_details").count() == report[("silver", "crm_sales_details")]


def test_csv_feed_round_trip(spark, scratch):
    from strata.sources.csv import read_feed_csv, split_good_and_bad
    # Made-up product file: header names differ from the table, padding and a bad cost line.
    text = ["prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
            "210,WR-TT-QX-0042-50,Quill Frame - Teal- 50,,R ,2019-07-01,",
            "211,WR-TT-QX-0043-50, Quill Frame - Plum- 50 ,12,R ,2019-07-01,2018-12-28",
            "212,GT-MT-ZL-0077,Zephyr Lamp,abc,S ,2021-07-01,"]
    spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.text(f"{scratch}/prd")
    good, bad = split_good_and_bad(read_feed_csv(spark, f"{scratch}/prd", "crm_prd_info"))
    rows = {r["prd_id"]: r for r in good.collect()}
    assert sorted(rows) == [210, 211]
    assert rows[210]["prd_cost"] is None and rows[210]["prd_line"] == "R " and rows[210]["prd_end_date"] is None
    assert rows[211]["prd_name"] == " Quill Frame - Plum- 50 "
    assert [r["line"] for r in bad.collect()] == [text[3]]


def test_bronze_from_csv_folder(spark, scratch):
    from strata.schemas import FEED_FILES
    # Made-up source files, one per feed; the categories file carries one unreadable line.
    files = {
        "crm_cust_info": ["cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
                          "501,CS0000000501, Mira,Tolan ,M,F,2025-10-06", "502,CS0000000502,Odo,Vesk,S,M,"],
        "crm_prd_info": ["prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
                         "210,WR-TT-QX-0042-50,Quill Frame,,R ,2019-07-01,"],
        "crm_sales_details": ["sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,"
                              "sls_quantity,sls_price", "SO900001,QX-0042-50,501,20250105,20250110,20250117,120,2,60"],
        "erp_cust_az12": ["CID,BDATE,GEN", "NASCS0000000501,1981-03-14,Female"],
        "erp_loc_a101": ["CID,CNTRY", "CS-0000000501,FR"],
        "erp_px_cat_g1v2": ["ID,CAT,SUBCAT,MAINTENANCE", "WR_TT,Wheels,Tyres,Yes"],
    }
    for name, text in files.items():
        spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.text(
            f"{scratch}/in/{FEED_FILES[name]}")
    wh = Warehouse(spark, f"{scratch}/wh", register=False)
    report = {r["table_name"]: (r["rows_loaded"], r["rows_rejected"])
              for r in loads.load_bronze_from_csv(spark, f"{scratch}/in", wh, "r1").collect()}
    assert report["crm_cust_info"] == (2, 0) and report["erp_px_cat_g1v2"] == (1, 0)
    cust = {r["cst_id"]: r for r in wh.read("bronze", "crm_cust_info").collect()}
    assert cust[501]["cst_firstname"] == " Mira" and cust[502]["cst_create_date"] is None
    # With a limit, a file whose lines cannot be typed fails and the previous version stays current.
    bad = ["ID,CAT,SUBCAT,MAINTENANCE", "WR_TT,Wheels,Tyres,Yes,extra,fields"]
    spark.createDataFrame([(t,) for t in bad], "value string").coalesce(1).write.mode("overwrite").text(
        f"{scratch}/in/{FEED_FILES['erp_px_cat_g1v2']}")
    with pytest.raises(loads.LoadFailed):
        loads.load_bronze_from_csv(spark, f"{scratch}/in", wh, "r2", max_rejected_share=0.01)
    assert [r["id"] for r in wh.read("bronze", "erp_px_cat_g1v2").collect()] == ["WR_TT"]
    assert wh.read("bronze", "erp_px_cat_g1v2").count() == 1


def test_missing_feed_gets_an_empty_raw_table(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/feed_lines.parquet").where(F.col("feed") != "erp_loc_a101")
    wh = Warehouse(spark, f"{scratch}/wh", register=False)
    report = {(r["layer"], r["table_name"]): r["rows_written"]
              for r in loads.full_load(spark, lines, wh, run_id="r").collect()}
    assert report[("bronze", "erp_loc_a101")] == 0 and report[("silver", "erp_loc_a101")] == 0
    assert wh.read("bronze", "erp_loc_a101").columns == ["cid", "cntry"]


def test_silver_load_refuses_mismatched_raw_tables(spark, data_dir, scratch):
    from strata.sources.raw import read_table
    stored = {t: read_table(spark, f"{data_dir}/sf0.001", t) for t in
              ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]}
    stored["crm_sales_details"] = stored["crm_sales_details"].withColumn("sls_sales", F.col("sls_sales").cast("string"))
    wh = Warehouse(spark, f"{scratch}/wh", register=False)
    with pytest.raises(loads.LoadFailed, match="sls_sales"):
        loads.load_silver(spark, stored, wh, "r1")
    assert wh.completed("r1") == {}


def test_published_tables_are_in_the_catalog(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/feed_lines.parquet")
    wh = Warehouse(spark, f"{scratch}/wh")
    report = {(r["layer"], r["table_name"]): r["rows_written"]
              for r in loads.full_load(spark, lines, wh, run_id="cat").collect()}
    for layer, table in [("bronze", "crm_prd_info"), ("silver", "crm_cust_info"), ("gold", "fact_sales")]:
        assert spark.table(f"{layer}.{table}").count() == report[(layer, table)]
