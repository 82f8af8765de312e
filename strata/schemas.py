"""Declared schemas of the raw (bronze) and cleaned (silver) tables, and the feeds."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": T.StructType([
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", T.StringType()),
        T.StructField("cst_firstname", T.StringType()),
        T.StructField("cst_lastname", T.StringType()),
        T.StructField("cst_marital_status", T.StringType()),
        T.StructField("cst_gndr", T.StringType()),
        T.StructField("cst_create_date", T.StringType()),
    ]),
    "crm_prd_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_name", T.StringType()),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_date", T.StringType()),
        T.StructField("prd_end_date", T.StringType()),
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.StringType()),
        T.StructField("sls_ship_dt", T.StringType()),
        T.StructField("sls_due_dt", T.StringType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
    ]),
    "erp_cust_az12": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("bdate", T.DateType()),
        T.StructField("gen", T.StringType()),
    ]),
    "erp_loc_a101": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("cntry", T.StringType()),
    ]),
    "erp_px_cat_g1v2": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("subcat", T.StringType()),
        T.StructField("maintenance", T.StringType()),
    ]),
}

RAW_TABLES = list(RAW_SCHEMAS)

# Every cleaned table carries the time of the load that wrote it.
LOAD_TIME_COLUMN = "dwh_create_date"

SILVER_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": T.StructType([
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", T.StringType()),
        T.StructField("cst_firstname", T.StringType()),
        T.StructField("cst_lastname", T.StringType()),
        T.StructField("cst_marital_status", T.StringType()),
        T.StructField("cst_gndr", T.StringType()),
        T.StructField("cst_create_date", T.DateType()),
        T.StructField(LOAD_TIME_COLUMN, T.TimestampNTZType()),
    ]),
    "crm_prd_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("cat_id", T.StringType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_name", T.StringType()),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_date", T.DateType()),
        T.StructField("prd_end_date", T.DateType()),
        T.StructField(LOAD_TIME_COLUMN, T.TimestampNTZType()),
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.DateType()),
        T.StructField("sls_ship_dt", T.DateType()),
        T.StructField("sls_due_dt", T.DateType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
        T.StructField(LOAD_TIME_COLUMN, T.TimestampNTZType()),
    ]),
    "erp_cust_az12": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("bdate", T.DateType()),
        T.StructField("gen", T.StringType()),
        T.StructField(LOAD_TIME_COLUMN, T.TimestampNTZType()),
    ]),
    "erp_loc_a101": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("cntry", T.StringType()),
        T.StructField(LOAD_TIME_COLUMN, T.TimestampNTZType()),
    ]),
    "erp_px_cat_g1v2": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("subcat", T.StringType()),
        T.StructField("maintenance", T.StringType()),
        T.StructField(LOAD_TIME_COLUMN, T.TimestampNTZType()),
    ]),
}

# Number of comma-separated fields a delivered line of each feed carries.
FEED_FIELD_COUNTS = {
    "crm_cust_info": 7,
    "crm_prd_info": 7,
    "crm_sales_details": 9,
    "erp_cust_az12": 3,
    "erp_loc_a101": 2,
    "erp_px_cat_g1v2": 4,
}

# Raw columns read as integers when a delivered line is typed.
INTEGER_COLUMNS = ("cst_id", "prd_id", "prd_cost", "sls_cust_id", "sls_sales",
                   "sls_quantity", "sls_price")

# Raw columns read as yyyy-MM-dd dates when a delivered line is typed.
DATE_COLUMNS = ("bdate",)


def type_family(data_type: T.DataType) -> str:
    """Coarse family of a column type: integer, date, text, or the type's own name."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    if isinstance(data_type, T.DateType):
        return "date"
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    return data_type.simpleString()

# Relative paths of the six source files under a delivery folder, per raw table.
FEED_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}
