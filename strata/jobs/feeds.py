"""Jobs over delivered feed lines: parsing, loading and the full warehouse load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import _sql as q
from strata.plans import increments, loads
from strata.plans.silver import build_silver
from strata.schemas import FEED_FIELD_COUNTS, RAW_SCHEMAS
from strata.session import scratch_path
from strata.sources import feeds
from strata.sources.raw import read_raw_tables, read_table
from strata.sources.warehouse import Warehouse, new_run_id


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or scratch_path(spark, "warehouse", new_run_id()))


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_lines")


def ingest_feed_lines(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Judge every delivered data line; typed accepted lines go to their raw table, the rest to quarantine."""
    wh = _warehouse(spark, warehouse_root)
    run_id = new_run_id()
    judged = loads.stage_judged_lines(feed_lines(spark, base_dir), wh, run_id)
    loads.write_ingested(judged, wh, run_id)
    return judged.select("line_id", "feed", "file_name", "line_no", "accepted", "reason")


def _expected_sql() -> str:
    return "CASE feed " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in FEED_FIELD_COUNTS.items()) + " END"


def _judge_sql(source: str, fields: str = "string_split(regexp_replace(line, '\\r$', ''), ',')",
               expected: str = _expected_sql()) -> str:
    """Judgement of data lines in SQL, for tests with an independent engine."""
    ints = {"crm_cust_info": [(1, "BIGINT")], "crm_prd_info": [(1, "BIGINT"), (4, "INTEGER")],
            "crm_sales_details": [(3, "BIGINT"), (7, "INTEGER"), (8, "INTEGER"), (9, "INTEGER")]}

    def int_ok(i, t):
        f = f"trim(replace(f[{i}], ',', ''), ' ')"
        return f"({f} = '' OR (regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS {t}) IS NOT NULL))"

    bad_int = "CASE feed " + " ".join(
        f"WHEN '{feed}' THEN NOT ({' AND '.join(int_ok(i, t) for i, t in cols)})" for feed, cols in ints.items()
    ) + " ELSE false END"
    bad_date = ("(feed = 'erp_cust_az12' AND NOT (f[2] = '' OR (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                "AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL)))")
    return f"""SELECT line_id, feed, file_name, line_no, reason IS NULL AS accepted, reason FROM (
  SELECT *, CASE WHEN t = '' THEN 'blank' WHEN len(f) <> {expected} THEN 'field_count'
    WHEN {bad_int} THEN 'bad_integer' WHEN {bad_date} THEN 'bad_date' END AS reason
  FROM (SELECT *, regexp_replace(line, '\\r$', '') AS t, {fields} AS f
        FROM {source} WHERE line_no > 1))"""


INGEST_FEED_LINES_SQL = _judge_sql("feed_lines")


def recover_rejected_lines(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Read quarantined lines by CSV quoting and their file's own header, and load those that turn out valid.

    Returns each line found in quarantine, why it was rejected, and whether it was recovered or what still
    speaks against it. A warehouse without a quarantine first ingests the delivered lines in ``base_dir``.
    """
    wh = _warehouse(spark, warehouse_root)
    lines = feed_lines(spark, base_dir)
    if not wh.exists("bronze", "quarantine"):
        run_id = new_run_id()
        loads.write_ingested(loads.stage_judged_lines(lines, wh, run_id), wh, run_id)
    again = increments.recover_quarantined(wh, lines)
    return again.select("line_id", "feed", "file_name", "line_no", F.col("first_reason").alias("reason"),
                        F.col("accepted").alias("recovered"), F.col("reason").alias("remaining_reason"))


def _quoted_fields_sql(line: str) -> str:
    """Fields of a line by CSV quoting: the text of a quoted one without outer quotes, then what follows it."""
    quoted = '"([^"]*(?:""[^"]*)*)'
    return f"""list_transform(regexp_extract_all(',' || regexp_replace({line}, '\\r$', ''), ',("[^"]*(?:""[^"]*)*(?:"[^,]*)?|[^,]*)', 1),
    lambda x: CASE WHEN x LIKE '"%' THEN replace(regexp_extract(x, '^{quoted}', 1), '""', '"') || regexp_extract(x, '^{quoted}"?(.*)$', 2)
         ELSE x END)"""


RECOVER_REJECTED_LINES_SQL = f"""WITH first_reading AS ({_judge_sql('feed_lines')}),
headers AS (SELECT file_name, len({_quoted_fields_sql('arg_min(line, received_at)')}) AS width
            FROM feed_lines WHERE line_no = 1 GROUP BY file_name),
rejected AS (SELECT l.*, h.width FROM feed_lines l JOIN first_reading r ON r.line_id = l.line_id AND NOT r.accepted
             LEFT JOIN headers h ON h.file_name = l.file_name),
second_reading AS ({_judge_sql('rejected', _quoted_fields_sql('line'), f'coalesce(width, {_expected_sql()})')})
SELECT s.line_id, s.feed, s.file_name, s.line_no, f.reason, s.accepted AS recovered, s.reason AS remaining_reason
FROM second_reading s JOIN first_reading f ON f.line_id = s.line_id"""


def feed_header_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered files whose header field count differs from their feed's declared count."""
    headers = feeds.header_field_counts(feed_lines(spark, base_dir))
    first = headers.groupBy("file_name").agg(F.min(F.struct("received_at", "feed", "header_fields")).alias("h"))
    expected = None
    for feed, n in FEED_FIELD_COUNTS.items():
        expected = (F.when(F.col("feed") == feed, n) if expected is None else expected.when(F.col("feed") == feed, n))
    out = first.select("file_name", "h.feed", F.col("h.header_fields").cast("int").alias("header_fields"))
    out = out.withColumn("expected_fields", expected.cast("int"))
    return out.where(~F.col("header_fields").eqNullSafe(F.col("expected_fields")))


FEED_HEADER_DRIFT_SQL = f"""SELECT file_name, feed, header_fields, expected_fields FROM (
  SELECT file_name, arg_min(feed, received_at) AS feed,
    CAST(arg_min(len(string_split(regexp_replace(line, '\\r$', ''), ',')), received_at) AS INTEGER) AS header_fields,
    CAST(arg_min({_expected_sql()}, received_at) AS INTEGER) AS expected_fields
  FROM feed_lines WHERE line_no = 1 GROUP BY file_name)
WHERE header_fields IS DISTINCT FROM expected_fields"""


def load_bronze(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Refresh the six raw tables from the newest delivered file of each feed."""
    wh = _warehouse(spark, warehouse_root)
    return loads.load_bronze(spark, feed_lines(spark, base_dir), wh, new_run_id())


def load_silver(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                loaded_at: dt.datetime | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Refresh the six cleaned tables from the raw tables, all stamped with one load time."""
    wh = _warehouse(spark, warehouse_root)
    # The tables go in as stored, so the load can refuse ones whose columns do not match.
    stored = {name: read_table(spark, base_dir, name) for name in RAW_SCHEMAS}
    return loads.load_silver(spark, stored, wh, new_run_id(), as_of, loaded_at)


LOAD_SILVER_SQL = q.with_(q.SILVER_CUSTOMERS, q.SILVER_PRODUCTS, q.SILVER_SALES, q.SILVER_DEMOGRAPHICS,
                          q.SILVER_LOCATIONS, q.SILVER_CATEGORIES) + """SELECT 'crm_cust_info' AS table_name, count(*) AS rows_written FROM silver_customers
UNION ALL SELECT 'crm_prd_info', count(*) FROM silver_products
UNION ALL SELECT 'crm_sales_details', count(*) FROM silver_sales
UNION ALL SELECT 'erp_cust_az12', count(*) FROM silver_demographics
UNION ALL SELECT 'erp_loc_a101', count(*) FROM silver_locations
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM silver_categories"""


def publish_gold(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                 warehouse_root: str | None = None) -> DataFrame:
    """Publish the star (two dimensions and the fact) over the cleaned raw tables."""
    wh = _warehouse(spark, warehouse_root)
    silver = build_silver(read_raw_tables(spark, base_dir), as_of)
    return loads.publish_gold(spark, silver, wh, new_run_id())


PUBLISH_GOLD_SQL = q.with_(q.FACT_SALES) + """SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"""


def full_load(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
              loaded_at: dt.datetime | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Rebuild raw, cleaned and star layers from the delivered feed lines in one run."""
    wh = _warehouse(spark, warehouse_root)
    return loads.full_load(spark, feed_lines(spark, base_dir), wh, as_of, loaded_at)


def full_load_from_folder(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                          loaded_at: dt.datetime | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Build all layers from a root folder with the six source CSV files (``source_crm/``, ``source_erp/``)."""
    return loads.full_load_from_folder(spark, base_dir, _warehouse(spark, warehouse_root), as_of, loaded_at)


def load_audit(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """The audit rows of one full load: rows read and written, status and seconds per table and layer."""
    wh = _warehouse(spark, warehouse_root)
    run_id = new_run_id()
    loads.full_load(spark, feed_lines(spark, base_dir), wh, run_id=run_id)
    return loads.run_audit(wh, run_id)


def resume_full_load(spark: SparkSession, base_dir: str, run_id: str, warehouse_root: str) -> DataFrame:
    """Finish the stopped full load ``run_id`` in ``warehouse_root``, keeping the tables it completed."""
    wh = Warehouse(spark, warehouse_root)
    return loads.full_load(spark, feed_lines(spark, base_dir), wh, run_id=run_id, resume=True)


_DELIVERIES_SQL = """deliveries AS (SELECT feed, file_name, received_at AS delivered_at FROM feed_lines WHERE line_no = 1),
tagged AS (
  SELECT l.*, (SELECT max(d.delivered_at) FROM deliveries d
               WHERE d.file_name = l.file_name AND d.delivered_at <= l.received_at) AS delivered_at
  FROM feed_lines l)"""

LOAD_BRONZE_SQL = f"""WITH {_DELIVERIES_SQL},
latest AS (SELECT feed, file_name, max(delivered_at) AS delivered_at FROM deliveries GROUP BY ALL),
newest AS (SELECT feed, file_name, delivered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY delivered_at DESC, file_name DESC) AS rn FROM latest)
  WHERE rn = 1),
used AS (SELECT t.* FROM tagged t JOIN newest n ON n.file_name = t.file_name AND n.delivered_at = t.delivered_at),
judged AS ({_judge_sql('used')})
SELECT n.feed, n.file_name, count(j.line_id) FILTER (WHERE j.accepted) AS rows_loaded,
       count(j.line_id) FILTER (WHERE NOT j.accepted) AS rows_rejected
FROM newest n LEFT JOIN judged j ON j.file_name = n.file_name GROUP BY n.feed, n.file_name"""

FIRST_DELIVERY_LINES_SQL = f"""{_DELIVERIES_SQL},
first_delivery AS (SELECT file_name, min(delivered_at) AS delivered_at FROM deliveries GROUP BY file_name),
used AS (SELECT t.* FROM tagged t JOIN first_delivery f
         ON f.file_name = t.file_name AND f.delivered_at = t.delivered_at)"""
