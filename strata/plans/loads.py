"""Layer loads: feed lines to bronze, bronze to silver, silver to gold, and the full load.

Every table is written through the versioned ``Warehouse``: it becomes visible
only when completely written, a failure keeps the previous version, and each
step appends audit rows (rows read, rows written, status, seconds).
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import gold
from strata.plans.silver import build_silver, silver_demographics, silver_locations, silver_sales
from strata.schemas import FEED_FIELD_COUNTS, FEED_FILES, RAW_SCHEMAS
from strata.sources import feeds
from strata.sources.csv import read_feed_csv, split_good_and_bad
from strata.sources.raw import conform_to_schema, schema_mismatches
from strata.sources.warehouse import Version, Warehouse, new_run_id

LAYER_ROW = "*"
#: Which delivered line a raw row came from: stored with it but not shown, so that no later job loads the line again.
LINE = ("line_id", "file_name", "line_no")


class LoadFailed(RuntimeError):
    """A table of the load failed; the tables it would have replaced keep their old contents."""


class _Step:
    """Runs the table writes of one layer, recording audit rows and continuing past failures.

    Tables queued with ``table`` are written by ``run`` concurrently: each write is
    its own Spark job, and independent jobs share the cluster instead of queueing.
    """

    def __init__(self, warehouse: Warehouse, run_id: str, layer: str, resume: bool, parallelism: int = 6,
                 together: bool = False):
        self.warehouse, self.run_id, self.layer = warehouse, run_id, layer
        #: Tables written but kept from readers until all of the layer are; None if each shows at once.
        self.stored: dict[str, Version] | None = {} if together else None
        self.done = warehouse.completed(run_id) if resume else {}
        # A resumed run keeps the figures of what it had read before it stopped.
        self.read_before = {(r["layer"], r["table_name"]): r["rows_read"] for r in warehouse.audit(run_id)
                            .where("status = 'ok' AND rows_read IS NOT NULL").collect()} if self.done else {}
        self.audit: list[tuple] = []
        self.written: dict[str, int] = {}
        self.errors: list[str] = []
        self.pending: list[tuple] = []
        self.parallelism = parallelism

    def table(self, name: str, build: Callable[[], DataFrame], rows_read: Callable[[], int] | None = None,
              hidden: tuple[str, ...] = ()) -> None:
        self.pending.append((name, build, rows_read, hidden))

    def run(self) -> None:
        pending, self.pending = self.pending, []
        if not pending:
            return
        with ThreadPoolExecutor(max_workers=min(self.parallelism, len(pending))) as pool:
            list(pool.map(lambda args: self._write(*args), pending))

    def _write(self, name: str, build: Callable[[], DataFrame], rows_read: Callable[[], int] | None,
               hidden: tuple[str, ...]) -> None:
        start = time.monotonic()
        if (self.layer, name) in self.done:
            self.written[name] = self.done[(self.layer, name)]
            self._record(name, self.read_before.get((self.layer, name)), self.written[name], "ok", None, start)
            return
        try:
            version = self.warehouse.store(build(), self.layer, name, self.run_id, hidden=hidden)
            if self.stored is None:
                self.warehouse.commit(version)
            else:
                self.stored[name] = version
            self.written[name] = rows = version.rows
            self._record(name, rows_read() if rows_read else None, rows, "ok", None, start)
        except Exception as exc:
            self.errors.append(f"{self.layer}.{name}: {exc}")
            self._record(name, None, None, "failed", str(exc), start)

    def _record(self, name, read, written, status, error, start):
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.audit.append((self.run_id, self.layer, name, read, written, status, error,
                           time.monotonic() - start, stamp))

    def finish(self) -> None:
        """Append the layer's audit rows, with a layer total row, and raise if any table failed."""
        self.run()
        ok = all(r[5] == "ok" for r in self.audit)
        if ok and self.stored:
            self.warehouse.commit(*self.stored.values())
        elif self.stored:
            self.audit = [(*r[:5], "failed", r[6] or "not published: a table that belongs to it failed", *r[7:])
                          for r in self.audit]
        total_read = sum(r[3] or 0 for r in self.audit)
        total_written = sum(r[4] or 0 for r in self.audit)
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.audit.append((self.run_id, self.layer, LAYER_ROW, total_read, total_written,
                           "ok" if ok else "failed", None if ok else "; ".join(self.errors),
                           sum(r[7] for r in self.audit), stamp))
        self.warehouse.append_audit(self.audit)
        if not ok:
            raise LoadFailed("; ".join(self.errors))


def stage_judged_lines(lines: DataFrame, warehouse: Warehouse, run_id: str, name: str = "judged_lines") -> DataFrame:
    """Judge every data line once and store the judgement partitioned by feed.

    Later per-feed reads prune to their own partition, and the stored copy cuts
    the lineage back to the feed files.
    """
    keep = ["line_id", "feed", "file_name", "line_no", "received_at", "fields", "accepted", "reason"]
    if feeds.DELIVERY in lines.columns:
        keep.append(feeds.DELIVERY)
    judged = feeds.judge_lines(lines).select(*keep)
    path = warehouse.version_path("bronze", f"_{name}", run_id)
    judged.write.mode("errorifexists").partitionBy("feed").parquet(path)
    return warehouse.spark.read.parquet(path)


def load_bronze(spark: SparkSession, lines: DataFrame, warehouse: Warehouse, run_id: str,
                resume: bool = False) -> DataFrame:
    """Replace each raw table with the accepted lines of the newest delivered file of its feed.

    Rejected lines go to the quarantine table with their reason. Returns one row
    per feed: feed, file_name, rows_loaded, rows_rejected.
    """
    warehouse.ensure_layers()
    delivered = feeds.deliveries(lines)
    newest = feeds.newest_files(delivered).collect()  # one row per feed
    tagged = feeds.assign_deliveries(lines, delivered)
    chosen = spark.createDataFrame([(r["file_name"], r[feeds.DELIVERY]) for r in newest],
                                   f"file_name string, {feeds.DELIVERY} timestamp")
    used = tagged.join(F.broadcast(chosen), ["file_name", feeds.DELIVERY], "left_semi")
    judged = stage_judged_lines(used, warehouse, run_id)
    step = _Step(warehouse, run_id, "bronze", resume)
    summary = []
    for r in newest:
        feed = r["feed"]
        if feed not in RAW_SCHEMAS:
            continue
        of_feed = judged.where(F.col("feed") == feed)
        step.table(feed, lambda f=feed, j=of_feed: feeds.typed_rows(j, f, keep=LINE), rows_read=of_feed.count, hidden=LINE)
        summary.append(feed)
    # A feed that has never delivered a file still gets its (empty) raw table.
    for feed, schema in RAW_SCHEMAS.items():
        if feed not in summary and not warehouse.exists("bronze", feed):
            step.table(feed, lambda s=schema: spark.createDataFrame([], s), rows_read=lambda: 0)
    # Rejected lines are kept even if a table then fails.
    warehouse.write(quarantined(judged), "bronze", "quarantine", run_id)
    step.finish()
    counts = judged.groupBy("feed", "file_name").agg(
        F.sum(F.col("accepted").cast("long")).alias("rows_loaded"),
        F.sum((~F.col("accepted")).cast("long")).alias("rows_rejected"))
    heads = spark.createDataFrame([(r["feed"], r["file_name"]) for r in newest], "feed string, file_name string")
    return heads.join(counts, ["feed", "file_name"], "left").fillna(0, subset=["rows_loaded", "rows_rejected"])


def quarantined(judged: DataFrame) -> DataFrame:
    """Rejected lines with their reason, as the quarantine table stores them."""
    return judged.where(~F.col("accepted")).select(
        "line_id", "feed", "file_name", "line_no", "reason", F.array_join("fields", ",").alias("line"))


def write_ingested(judged: DataFrame, warehouse: Warehouse, run_id: str) -> dict[str, int]:
    """Replace each raw table with the typed accepted lines of its feed, and the quarantine with the rejected ones."""
    tables = {feed: feeds.typed_rows(judged.where(F.col("feed") == feed), feed, keep=LINE) for feed in RAW_SCHEMAS}
    tables["quarantine"] = quarantined(judged)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        rows = pool.map(lambda item: warehouse.write(item[1], "bronze", item[0], run_id, hidden=(
            LINE if item[0] in RAW_SCHEMAS else ())), tables.items())
        return dict(zip(tables, rows))


def load_bronze_from_csv(spark: SparkSession, base_path: str, warehouse: Warehouse, run_id: str,
                         max_rejected_share: float = 1.0, resume: bool = False) -> DataFrame:
    """Replace each raw table with its CSV file under ``base_path`` (see ``FEED_FILES``).

    Lines that cannot be typed go to the quarantine table and the rest is loaded. With a
    ``max_rejected_share`` below 1, a table with a larger share of such lines fails and keeps
    its old contents.
    Returns table_name, rows_loaded and rows_rejected.
    """
    warehouse.ensure_layers()
    step = _Step(warehouse, run_id, "bronze", resume)
    counts: dict[str, tuple[int, int]] = {}

    def build(name: str) -> DataFrame:
        good, bad = split_good_and_bad(read_feed_csv(spark, f"{base_path.rstrip('/')}/{FEED_FILES[name]}", name))
        n_good, n_bad = good.count(), bad.count()
        counts[name] = (n_good, n_bad)
        if n_bad:
            warehouse.write(bad.select(F.lit(name).alias("feed"), "line"), "bronze", f"quarantine_{name}", run_id)
        if n_bad > max_rejected_share * max(n_good + n_bad, 1):
            raise LoadFailed(f"{name}: {n_bad} of {n_good + n_bad} lines could not be read")
        return good

    for name in FEED_FILES:
        step.table(name, lambda n=name: build(n), rows_read=lambda n=name: sum(counts.get(n, (0, 0))))
    try:
        step.finish()
    finally:
        summary = [(n, *counts.get(n, (None, None))) for n in FEED_FILES]
    return spark.createDataFrame(summary, "table_name string, rows_loaded long, rows_rejected long")


def read_layer(warehouse: Warehouse, layer: str, tables: list[str]) -> dict[str, DataFrame]:
    return {t: warehouse.read(layer, t) for t in tables}


def load_silver(spark: SparkSession, raw: dict[str, DataFrame], warehouse: Warehouse, run_id: str,
                as_of: dt.date | None = None, loaded_at: dt.datetime | None = None,
                resume: bool = False) -> DataFrame:
    """Refresh the six cleaned tables from raw tables, every row stamped with one load time."""
    warehouse.ensure_layers()
    mismatches = schema_mismatches(raw)
    if mismatches:
        raise LoadFailed("raw tables do not match their declared schemas: " + "; ".join(mismatches))
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    conformed = {name: conform_to_schema(df, RAW_SCHEMAS[name]) for name, df in raw.items()}
    silver = build_silver(conformed, as_of, loaded_at)
    # Tables cleaned row by row keep where rows came from, so that later deliveries leave out what this load has read.
    origin = {name: tuple(c for c in ("file_name", "line_no") if c in raw[name].columns) for name in silver}

    def traced(name: str) -> DataFrame:
        return conform_to_schema(raw[name], RAW_SCHEMAS[name], keep=origin[name])

    silver |= {
        "crm_sales_details": silver_sales(traced("crm_sales_details"), loaded_at, origin["crm_sales_details"]),
        "erp_cust_az12": silver_demographics(traced("erp_cust_az12"), as_of, loaded_at, origin["erp_cust_az12"]),
        "erp_loc_a101": silver_locations(traced("erp_loc_a101"), loaded_at, origin["erp_loc_a101"]),
    }
    step = _Step(warehouse, run_id, "silver", resume)
    for name, df in silver.items():
        step.table(name, lambda d=df: d, rows_read=conformed[name].count,
                   hidden=tuple(c for c in origin[name] if c in df.columns))
    step.finish()
    return spark.createDataFrame(list(step.written.items()), "table_name string, rows_written long")


def publish_gold(spark: SparkSession, silver: dict[str, DataFrame], warehouse: Warehouse, run_id: str,
                 resume: bool = False) -> DataFrame:
    """Publish dim_customers, dim_products and fact_sales together, the fact built with the new product keys.

    Readers see the old star until all three tables are written; if one fails, the old star stays.
    """
    warehouse.ensure_layers()
    step = _Step(warehouse, run_id, "gold", resume, together=True)
    customers = gold.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    step.table("dim_customers", lambda: customers, rows_read=silver["crm_cust_info"].count)
    step.table("dim_products", lambda: gold.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
               rows_read=silver["crm_prd_info"].count)
    step.run()
    if not step.errors:
        # The fact reads the stored dimensions, so its product keys are the ones to be published.
        def dimension(name: str) -> DataFrame:
            return warehouse.open(step.stored[name].path)
        step.table("fact_sales", lambda: gold.fact_sales(silver["crm_sales_details"], dimension("dim_products"),
                                                         dimension("dim_customers")),
                   rows_read=silver["crm_sales_details"].count)
    step.finish()
    return spark.createDataFrame(list(step.written.items()), "table_name string, row_count long")


def full_load(spark: SparkSession, lines: DataFrame, warehouse: Warehouse, as_of: dt.date | None = None,
              loaded_at: dt.datetime | None = None, run_id: str | None = None, resume: bool = False
              ) -> DataFrame:
    """Rebuild raw, cleaned and star layers from delivered feed lines in one run.

    With ``resume`` and the ``run_id`` of a stopped run, tables that run already
    committed are kept and the rest are built. Returns layer, table_name,
    rows_written for every written table.
    """
    run_id = run_id or new_run_id()
    if resume:
        warehouse.republish()
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        warehouse.append_audit([(run_id, "run", "restart", None, None, "ok", None, 0.0, stamp)])
    load_bronze(spark, lines, warehouse, run_id, resume)
    return _load_upper_layers(spark, warehouse, as_of, loaded_at, run_id, resume)


def full_load_from_folder(spark: SparkSession, base_path: str, warehouse: Warehouse, as_of: dt.date | None = None,
                          loaded_at: dt.datetime | None = None, run_id: str | None = None) -> DataFrame:
    """Build raw, cleaned and star layers from the six source CSV files under ``base_path`` in one run.

    A file that cannot be read fails the load before any cleaned table is touched. Returns layer,
    table_name and rows_written for every written table.
    """
    run_id = run_id or new_run_id()
    load_bronze_from_csv(spark, base_path, warehouse, run_id)
    return _load_upper_layers(spark, warehouse, as_of, loaded_at, run_id, False)


def _load_upper_layers(spark: SparkSession, warehouse: Warehouse, as_of: dt.date | None,
                       loaded_at: dt.datetime | None, run_id: str, resume: bool) -> DataFrame:
    """Clean the stored raw tables and publish the star over the stored cleaned ones."""
    raw = {name: warehouse.whole("bronze", name) for name in RAW_SCHEMAS}
    load_silver(spark, raw, warehouse, run_id, as_of, loaded_at, resume)
    silver = {name: warehouse.read("silver", name) for name in RAW_SCHEMAS}
    publish_gold(spark, silver, warehouse, run_id, resume)
    return run_report(warehouse, run_id)


def run_report(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Rows written per table by one run, from the commit log (internal tables left out)."""
    return (warehouse.commits().where((F.col("run_id") == run_id) & ~F.col("table_name").startswith("_")
                                      & ~F.col("table_name").startswith("quarantine"))
            .groupBy("layer", "table_name").agg(F.max("rows").alias("rows_written")))


def run_audit(warehouse: Warehouse, run_id: str) -> DataFrame:
    """The audit rows of one run: the newest row per layer and table."""
    rows = warehouse.audit(run_id).where((F.col("run_id") == run_id) & (F.col("table_name") != "quarantine")
                                   & F.col("layer").isin("bronze", "silver", "gold"))
    latest = rows.groupBy("layer", "table_name").agg(F.max(F.struct("recorded_at", *[
        c for c in rows.columns if c not in ("layer", "table_name", "recorded_at")])).alias("r"))
    return latest.select(F.col("r.run_id").alias("run_id"), "layer", "table_name", "r.rows_read",
                         "r.rows_written", "r.status", "r.error", "r.seconds")


__all__ = ["FEED_FIELD_COUNTS", "LoadFailed", "full_load", "full_load_from_folder", "load_bronze", "load_silver", "publish_gold",
           "run_audit", "run_report", "stage_judged_lines"]
