"""Physical plans: built-in expressions only, no needless shuffles, no table-sized single-task windows."""

import io
from contextlib import redirect_stdout

import pytest

from strata.jobs import _inputs, checks, reports


def plan_text(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def _cleaned(name):
    return lambda spark, base: _inputs.cleaned(spark, base, name)


@pytest.mark.parametrize("job", [_cleaned("crm_sales_details"), _cleaned("erp_cust_az12"), _cleaned("erp_loc_a101"),
                                 _cleaned("erp_px_cat_g1v2")])
def test_row_wise_silver_tables_do_not_shuffle(spark, base, job):
    plan = plan_text(job(spark, base))
    assert "Exchange" not in plan and "Scan parquet" in plan


@pytest.mark.parametrize("job", [_cleaned("crm_cust_info"), _cleaned("crm_prd_info"), _inputs.sales_fact,
                                 checks.check_untrimmed_text, checks.orphan_sales_customers,
                                 reports.revenue_by_country_month, reports.top_products_by_revenue])
def test_no_python_in_plans(spark, base, job):
    plan = plan_text(job(spark, base))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_product_keys_avoid_a_global_row_number(spark, base):
    plan = plan_text(_inputs.products_dim(spark, base))
    assert "row_number" not in plan


def test_newest_customer_is_combined_before_the_shuffle(spark, base):
    plan = plan_text(_inputs.cleaned(spark, base, "crm_cust_info"))
    assert "partial_max" in plan and "Window" not in plan


def test_scans_read_only_needed_columns(spark, base):
    plan = plan_text(checks.check_order_date_text(spark, base))
    assert "ReadSchema: struct<sls_order_dt:string>" in plan
