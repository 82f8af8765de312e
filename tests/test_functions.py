"""Column rules on small rows built here, including the awkward cases."""

import datetime as dt
import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from strata.functions import (COUNTRY_CODES, CRM_GENDER_CODES, ERP_GENDER_CODES, MARITAL_CODES, PRODUCT_LINE_CODES,
                              category_id, compact_date_text_invalid, decode, derive_price, is_untrimmed,
                              normalize_customer_number, parse_compact_date, parse_iso_date, prefer_known,
                              product_number, repair_sales, strip_prefix)

N = None


def plan_text(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_sales_and_price_repair_truth_table(spark):
    # (sales, qty, price) -> (repaired sales, derived price)
    cases = [
        ((60, 2, 30), (60, 30)), ((N, 2, 30), (60, 30)), ((0, 2, 30), (60, 30)), ((50, 2, 30), (60, 30)),
        ((60, 2, N), (60, 30)), ((60, 2, -30), (60, 30)), ((60, 2, 0), (0, 30)), ((100, 2, -30), (60, 50)),
        ((-60, 2, -30), (60, -30)), ((N, 2, -30), (60, N)), ((7, 2, N), (7, 3)), ((-7, 2, N), (N, -3)),
        ((60, 0, N), (60, N)), ((60, N, 30), (60, 30)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "s int, q int, p int")
    got = df.select(repair_sales("s", "q", "p").alias("s"), derive_price("s", "q", "p").alias("p")).collect()
    assert [(r["s"], r["p"]) for r in got] == [c[1] for c in cases]


def test_decoders(spark):
    df = _one_col(spark, [" s ", "M", "x", "Single", None, "f", "Female", " male ", "R ", "usa", " de", "Germany"])
    got = df.select(
        decode("x", MARITAL_CODES).alias("m"), decode("x", CRM_GENDER_CODES).alias("g"),
        decode("x", ERP_GENDER_CODES).alias("e"), decode("x", PRODUCT_LINE_CODES).alias("l"),
        decode("x", COUNTRY_CODES).alias("c")).collect()
    assert [r["m"] for r in got][:5] == ["Single", "Married", "n/a", "n/a", "n/a"]
    assert [r["g"] for r in got][5:8] == ["Female", "n/a", "n/a"]
    assert [r["e"] for r in got][5:8] == ["Female", "Female", "Male"]
    assert got[8]["l"] == "Road" and got[0]["l"] == "Other Sales" and got[4]["l"] == "n/a"
    assert [r["c"] for r in got][9:] == ["United States", "Germany", "n/a"]


def test_trim_is_spaces_only(spark):
    df = _one_col(spark, ["a ", " a", "a", "\ta", "a ", None])
    assert [r[0] for r in df.select(is_untrimmed("x")).collect()] == [True, True, False, False, False, False]


def test_iso_dates(spark):
    df = _one_col(spark, ["2020-01-31", " 2020-01-31 ", "2020-01-31 00:00:00", "2021-04-31", "2021-05-32",
                          "31/01/2020", "", None, "2020-1-31"])
    got = [r[0] for r in df.select(parse_iso_date("x")).collect()]
    d = dt.date(2020, 1, 31)
    assert got == [d, d, d, None, None, None, None, None, None]


def test_compact_dates(spark):
    df = _one_col(spark, ["20130228", "20600101", "0", "5489", None, "20130230", "20130228 ", " 20130228",
                          "2013-02-28"])
    got = [r[0] for r in df.select(parse_compact_date("x")).collect()]
    assert got == [dt.date(2013, 2, 28), dt.date(2060, 1, 1), None, None, None, None, dt.date(2013, 2, 28),
                   None, None]


def test_compact_date_check(spark):
    df = _one_col(spark, ["20130228", "0", "-5", "5489", "20600101", "18991231", "20130230", "abc", None,
                          " 20130228", "20130228 "])
    got = [r[0] for r in df.select(compact_date_text_invalid("x")).collect()]
    assert got == [False, True, True, True, True, True, True, True, False, True, False]


def test_key_split_and_prefix(spark):
    df = _one_col(spark, ["AB-CD-X-1", "AB", None, "NASX1", "nasX1", "NASNAS1"])
    got = df.select(category_id("x"), product_number("x"), strip_prefix("x", "NAS")).collect()
    assert tuple(got[0]) == ("AB_CD", "X-1", "AB-CD-X-1")
    assert tuple(got[1]) == ("AB", "", "AB")
    assert tuple(got[2]) == (None, None, None)
    assert [r[2] for r in got[3:]] == ["X1", "X1", "NAS1"]


def test_customer_number_normalisation(spark):
    df = _one_col(spark, ["nasNAScs-0001 ", "CS0001", "NAS", " - ", None])
    assert [r[0] for r in df.select(normalize_customer_number("x")).collect()] == ["CS0001", "CS0001", None,
                                                                                   None, None]


def test_prefer_known(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "n/a")], "a string, b string")
    assert [r[0] for r in df.select(prefer_known("a", "b")).collect()] == ["Male", "Female", "n/a", "n/a"]


def test_no_python_functions_in_rules(spark):
    df = spark.createDataFrame([(1, 2, 3, "x")], "s int, q int, p int, k string")
    plan = plan_text(df.select(repair_sales("s", "q", "p"), derive_price("s", "q", "p"),
                               decode("k", MARITAL_CODES), F.lit(1)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
