"""The second reading of quarantined lines. All delivered lines here are made up for the tests."""

import csv
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.plans import loads
from strata.sources import feeds

COLUMNS = "line_id long, feed string, file_name string, line_no int, line string, received_at timestamp"
SALES_HEADER = "ord,prd,cust,order,ship,due,sales,quantity,price"
DELIVERED = [
    ("crm_sales_details", "wide.csv", [SALES_HEADER + ",note",
                                       "SO1,P-1,7,20250101,20250102,20250103,10,1,10,gift",
                                       "SO2,P-1,7,20250101,20250102,20250103,10,1,10",
                                       'SO3,"P,""1""",7,20250101,20250102,20250103,"1,250",1,"1,250",a\r']),
    ("erp_loc_a101", "quoted.csv", ["cid,cntry", 'AW1,"Korea, Republic of"', 'AW2,Korea, Republic of', "", "AW3,France"]),
    ("erp_cust_az12", "dates.csv", ["cid,bdate,gen", 'AW1,"1980-02-30",F', 'AW2,"1980-02-28","F"']),
    ("unknown", "other.csv", ["a,b", "1,2"]),
]


def delivered_lines(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [(feed, file, at, line) for feed, file, lines in DELIVERED for at, line in enumerate(lines, start=1)]
    return spark.createDataFrame([(i, feed, file, at, line, start + dt.timedelta(seconds=i))
                                  for i, (feed, file, at, line) in enumerate(rows)], COLUMNS)


def contents(wh, table):
    return sorted(map(tuple, wh.read("bronze", table).collect()), key=repr)


def test_quoted_fields_are_split_as_a_csv_reader_splits_them(spark):
    @given(st.lists(st.lists(st.text('a,"ü ', max_size=5), min_size=2, max_size=4), min_size=1, max_size=40))
    @settings(max_examples=8, deadline=None)
    def check(records):
        def written(value):
            return '"' + value.replace('"', '""') + '"' if set(value) & set(',"') else value

        rows = [(i, ",".join(map(written, fields))) for i, fields in enumerate(records)]
        split = spark.createDataFrame(rows, "i int, line string").select("i", feeds.split_quoted_line(F.col("line")).alias("fields"))
        got = {r["i"]: r["fields"] for r in split.collect()}
        assert got == dict(enumerate(records)) == {i: next(csv.reader([line])) for i, line in rows}

    check()


def test_a_very_long_field_is_split(spark):
    line = 'x,"' + 'a""' * 2000 + "b" * 1_000_000 + '",y'
    fields = spark.createDataFrame([(line,)], "line string").select(feeds.split_quoted_line(F.col("line"))).first()[0]
    assert [len(f) for f in fields] == [1, 1_004_000, 1]
