"""Profiling, estimation and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import (COUNTRY_CODES, CRM_GENDER_CODES, ERP_GENDER_CODES, MARITAL_CODES, PRODUCT_LINE_CODES,
                              decode, prefer_known, price_needs_repair, sales_needs_repair)
from strata.jobs import _inputs
from strata.jobs import _sql as q
from strata.plans import checks, reports
from strata.schemas import RAW_SCHEMAS, type_family
from strata.sources.raw import conform_to_schema, read_table

# Coded raw columns and the mapping that decodes each.
CODED_COLUMNS = [
    ("crm_cust_info", "cst_marital_status", MARITAL_CODES),
    ("crm_cust_info", "cst_gndr", CRM_GENDER_CODES),
    ("crm_prd_info", "prd_line", PRODUCT_LINE_CODES),
    ("erp_cust_az12", "gen", ERP_GENDER_CODES),
    ("erp_loc_a101", "cntry", COUNTRY_CODES),
]


def _coded_values(spark: SparkSession, base_dir: str) -> DataFrame:
    out = None
    for table in dict.fromkeys(t for t, _, _ in CODED_COLUMNS):
        cols = [c for t, c, _ in CODED_COLUMNS if t == table]
        counts = checks.value_counts(_inputs.raw(spark, base_dir, table), table, cols)
        out = counts if out is None else out.unionByName(counts)
    return out


def profile_code_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw values of every coded column, NULL included, with row counts."""
    return _coded_values(spark, base_dir)


def _profile_sql(table: str, column: str, decoded: str | None = None) -> str:
    extra = f", {decoded} AS decoded" if decoded else ""
    name = "raw_value" if decoded else "value"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS {name}{extra}, "
            f"count(*) AS row_count FROM {table} GROUP BY {column}")


PROFILE_CODE_VALUES_SQL = "\nUNION ALL\n".join(_profile_sql(t, c) for t, c, _ in CODED_COLUMNS)


def decode_value_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw code value next to its decoded value, with row counts."""
    by_column = {(t, c): m for t, c, m in CODED_COLUMNS}
    counts = _coded_values(spark, base_dir)
    decoded = None
    for (table, column), mapping in by_column.items():
        branch = (F.col("table_name") == table) & (F.col("column_name") == column)
        decoded = (F.when(branch, decode("value", mapping)) if decoded is None
                   else decoded.when(branch, decode("value", mapping)))
    return counts.select("table_name", "column_name", F.col("value").alias("raw_value"),
                         decoded.alias("decoded"), "row_count")


DECODE_VALUE_MAP_SQL = "\nUNION ALL\n".join(
    _profile_sql(t, c, q.decode(c, mapping)) for t, c, mapping in CODED_COLUMNS)


def customer_gender_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dimension customer's gender: CRM first, ERP as fallback."""
    dim = _inputs.customers_dim(spark, base_dir)
    return dim.select("customer_id", "gender", "gender_erp",
                      prefer_known("gender", "gender_erp").alias("gender_resolved"))


CUSTOMER_GENDER_RESOLUTION_SQL = q.with_(q.DIM_CUSTOMERS) + (
    "SELECT customer_id, gender, gender_erp, coalesce(nullif(gender, 'n/a'), nullif(gender_erp, 'n/a'), 'n/a') "
    "AS gender_resolved FROM dim_customers")


def approx_distinct_customers_by_country(spark: SparkSession, base_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct customers per country (HyperLogLog++, relative error ``rsd``)."""
    dim = _inputs.customers_dim(spark, base_dir)
    return dim.groupBy("country").agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                                      .alias("customers_approx"))


def approx_sales_quantiles_by_category(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per category (Greenwald-Khanna sketches)."""
    products = _inputs.products_dim(spark, base_dir)
    rows = reports.with_category(_inputs.sales_fact(spark, base_dir, products), products)
    pct = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    return rows.where(F.col("sales_amount").isNotNull()).groupBy("category").agg(pct.alias("_p")).select(
        "category", *[F.col("_p")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_products(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Product numbers holding at least ``share`` of all raw order lines, with their line counts.

    Lines are counted per product number with a map-side combined aggregate, so
    the hottest product costs one partial count per input partition.
    """
    raw = _inputs.raw(spark, base_dir, "crm_sales_details")
    total = raw.count()
    counts = raw.where(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key").agg(
        F.count(F.lit(1)).alias("lines_approx"))
    return counts.where(F.col("lines_approx") >= F.lit(share * total))


def sample_rows_for_review(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of raw order lines that fail the amount checks.

    A line is drawn by its place in the stored files, so the sample does not depend on how they are split.
    """
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    stored = read_table(spark, base_dir, "crm_sales_details")
    drawn = stored.where(F.pmod(place, F.lit(1_000_000)) < F.lit(fraction * 1_000_000))
    raw = conform_to_schema(drawn, RAW_SCHEMAS["crm_sales_details"])
    failing = sales_needs_repair("sls_sales", "sls_quantity", "sls_price") | price_needs_repair("sls_price")
    return raw.where(failing)


# Declared type family of every raw column.
def declared_families() -> list[tuple[str, str, str]]:
    out = []
    for table, schema in RAW_SCHEMAS.items():
        for field in schema.fields:
            out.append((table, field.name, type_family(field.dataType)))
    return out


def raw_schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each declared raw column beside the type family found in the stored table."""
    rows = []
    for table, schema in RAW_SCHEMAS.items():
        stored = {f.name.lower(): f for f in read_table(spark, base_dir, table).schema.fields}
        for field in schema.fields:
            found = stored.get(field.name.lower())
            declared = type_family(field.dataType)
            found_family = type_family(found.dataType) if found is not None else None
            rows.append((table, field.name, declared, found_family, found_family == declared))
    return spark.createDataFrame(rows, "table_name string, column_name string, declared string, found string, "
                                       "matches boolean")
