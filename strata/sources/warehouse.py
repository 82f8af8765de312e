"""A warehouse of versioned Parquet tables under one root folder.

Each write goes to a folder of its own,
``<root>/<layer>/<table>/run=<run_id>/attempt=<id>``, that no other write touches,
so nothing is ever overwritten or deleted. A table only changes once its folder
is complete: the write is committed by
appending one row to the table's commit log (``<root>/_commits/<layer>/<table>``) and repointing the
catalog table ``<layer>.<table>`` at the new folder. Readers therefore never see
a half-written table, a failed write leaves the previous version current, and a
restarted run can tell from the log which tables it already finished. ``append`` adds
files to the current version; earlier files stay as they are.

The tables of the star belong together, since each load numbers the product keys anew. They are
committed by one entry of a common log, so all three change at once or none does. Their catalog
entries are views that follow this log.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = ("layer string, table_name string, run_id string, path string, rows long, "
                 "committed_at timestamp, columns string")
AUDIT_SCHEMA = ("run_id string, layer string, table_name string, rows_read long, rows_written long, "
                "status string, error string, seconds double, recorded_at timestamp")


#: Tables of the gold layer that share product keys and are published together.
STAR = ("dim_customers", "dim_products", "fact_sales")

_CATALOG_LOCK = threading.Lock()


@dataclass(frozen=True)
class Version:
    """A completely written version of a table, current once it is committed."""

    layer: str
    table: str
    run_id: str
    path: str
    rows: int
    schema: T.StructType | None


def _log_name(layer: str, table: str) -> str:
    return "star" if layer == "gold" and table in STAR else table


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


class Warehouse:
    """Versioned tables of the bronze, silver and gold layers under ``root``."""

    LAYERS = ("bronze", "silver", "gold")

    def __init__(self, spark: SparkSession, root: str, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register

    # -- paths and logs -------------------------------------------------------------
    def version_path(self, layer: str, table: str, run_id: str) -> str:
        """A fresh folder for one write attempt of a table in a run."""
        return f"{self.root}/{layer}/{table}/run={run_id}/attempt=a{uuid.uuid4().hex[:12]}"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/_audit"

    def _read_log(self, pattern: str, schema: str) -> DataFrame:
        # Every log entry is a folder of its own, so concurrent commits never share a directory.
        try:
            return self.spark.read.schema(schema).parquet(pattern)
        except Exception as exc:  # no log yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def commits(self, layer: str = "*", table: str = "*") -> DataFrame:
        """Committed table versions (all, or of one table: its log lists only its own entries)."""
        entries = self._read_log(f"{self.commits_path}/{layer}/{_log_name(layer, table)}/*", COMMIT_SCHEMA)
        return entries if table == "*" else entries.where(F.col("table_name") == table)

    def audit(self, run_id: str = "*") -> DataFrame:
        """Audit rows appended so far (all, or of one run)."""
        return self._read_log(f"{self.audit_path}/{run_id}/*", AUDIT_SCHEMA)

    def append_audit(self, rows: list[tuple]) -> None:
        """Append audit rows (see ``AUDIT_SCHEMA``) to the persistent audit table, filed by run."""
        for run_id in sorted({r[0] for r in rows}):
            (self.spark.createDataFrame([r for r in rows if r[0] == run_id], AUDIT_SCHEMA).coalesce(1)
             .write.mode("errorifexists").parquet(f"{self.audit_path}/{run_id}/{uuid.uuid4().hex}"))

    # -- layers and tables ------------------------------------------------------------
    def ensure_layers(self) -> None:
        """Create the three layers as catalog namespaces if missing."""
        if not self.register:
            return
        with _CATALOG_LOCK:
            for layer in self.LAYERS:
                self._create_layer(layer)

    def _create_layer(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/_catalog/{layer}.db'")

    def write(self, df: DataFrame, layer: str, table: str, run_id: str, partition_by: list[str] | None = None,
              hidden: tuple[str, ...] = ()) -> int:
        """Write ``df`` as a new version and commit it; returns the rows written."""
        version = self.store(df, layer, table, run_id, partition_by, hidden)
        self.commit(version)
        return version.rows

    def store(self, df: DataFrame, layer: str, table: str, run_id: str, partition_by: list[str] | None = None,
              hidden: tuple[str, ...] = ()) -> Version:
        """Write ``df`` as a new version that readers see only after ``commit``.

        Columns in ``hidden`` are stored, but ``read`` returns them only on request.
        The row count is observed during the write itself, so the data is read once.
        """
        path = self.version_path(layer, table, run_id)
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        shown = T.StructType([f for f in df.schema.fields if f.name not in hidden])
        return Version(layer, table, run_id, path, int(obs.get["rows"]), None if partition_by and not hidden else shown)

    def commit(self, *versions: Version) -> None:
        """Make stored versions current: one of any table, or several tables of the star at once."""
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        (log,) = {f"{v.layer}/{_log_name(v.layer, v.table)}" for v in versions}
        rows = [(v.layer, v.table, v.run_id, v.path, v.rows, stamp, v.schema and v.schema.json()) for v in versions]
        # One file holds the whole entry, and it appears at once.
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists")
         .parquet(f"{self.commits_path}/{log}/{uuid.uuid4().hex}"))
        for v in versions:
            self._register(v.layer, v.table, v.path, v.schema)

    def _register(self, layer: str, table: str, path: str, schema: T.StructType | None = None) -> None:
        if not self.register:
            return
        # With the written schema at hand the catalog need not read any file footer.
        columns = "" if schema is None else "(" + ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ") "
        with _CATALOG_LOCK:
            self._create_layer(layer)
            if _log_name(layer, table) == "star":
                self._create_star_view(table, schema or self.spark.read.parquet(path).schema)
                return
            if schema is not None and self._has_columns(f"{layer}.{table}", schema):
                # Readers find the old version or the new one, never a missing table.
                self.spark.sql(f"ALTER TABLE {layer}.{table} SET LOCATION '{path}'")
                return
            self.spark.sql(f"DROP TABLE IF EXISTS {layer}.{table}")
            self.spark.sql(f"CREATE TABLE {layer}.{table} {columns}USING parquet LOCATION '{path}'")

    def _create_star_view(self, table: str, schema: T.StructType) -> None:
        """A view of the version that the star's log names last: publishing a star switches all its views at once."""
        columns = ", ".join(f"`{c}`" for c in schema.names)
        stale = self.spark.catalog.tableExists(f"gold.{table}") and self.spark.catalog.getTable(f"gold.{table}").tableType != "VIEW"
        if stale:
            self.spark.sql(f"DROP TABLE gold.{table}")
        self.spark.sql(f"""CREATE OR REPLACE VIEW gold.{table} AS SELECT {columns} FROM parquet.`{self.root}/gold/{table}`
            WHERE attempt = (SELECT substring_index(max_by(path, committed_at), 'attempt=', -1)
                             FROM parquet.`{self.commits_path}/gold/star/*` WHERE table_name = '{table}')""")

    def _has_columns(self, name: str, schema: T.StructType) -> bool:
        """Whether the catalog has a table of this name with exactly these columns."""
        return self.spark.catalog.tableExists(name) and [
            (c.name, c.dataType) for c in self.spark.catalog.listColumns(name)] == [
            (f.name, f.dataType.simpleString()) for f in schema.fields]

    def completed(self, run_id: str) -> dict[tuple[str, str], int]:
        """Tables the run ``run_id`` committed, with their row counts."""
        rows = self.commits().where(F.col("run_id") == run_id).select("layer", "table_name", "rows").collect()
        return {(r["layer"], r["table_name"]): r["rows"] for r in rows}

    def append(self, df: DataFrame, layer: str, table: str) -> int:
        """Add the rows of ``df`` to the current version of a table; returns their number.

        ``df`` may have columns beyond the table's: they are stored, and ``read`` returns them on request.
        """
        obs = Observation(f"appended_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        path = self._current(layer, table)["path"]
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
        if self.register:
            self.spark.catalog.refreshTable(f"{layer}.{table}")
        return int(obs.get["rows"])

    def replace_partitions(self, df: DataFrame, layer: str, table: str, partition: str) -> None:
        """Replace the partitions of the current version that ``df`` has rows of; all others keep their files.

        ``df`` may read the table itself: its files go only when the new ones are written.
        """
        path = self._current(layer, table)["path"]
        (df.repartition(partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(path))
        if self.register:
            self.spark.catalog.refreshTable(f"{layer}.{table}")

    def exists(self, layer: str, table: str) -> bool:
        """Whether a version of the table was committed."""
        return not self.commits(layer, table).isEmpty()

    def _current(self, layer: str, table: str) -> Row:
        latest = self.commits(layer, table).orderBy(F.col("committed_at").desc()).first()
        if latest is None:
            raise KeyError(f"{layer}.{table} has no committed version")
        return latest

    def open(self, path: str, columns: str | None = None, more: tuple[T.StructField, ...] = ()) -> DataFrame:
        """The rows of one stored version, whether it is current or not."""
        if columns is None:
            return self.spark.read.parquet(path)
        fields = [*T.StructType.fromJson(json.loads(columns)).fields, *more]
        return self.spark.read.schema(T.StructType(fields)).parquet(path).select(*[f.name for f in fields])

    def read(self, layer: str, table: str, more: tuple[T.StructField, ...] = ()) -> DataFrame:
        """The newest committed version of a table, with columns ``more`` that appended rows may have (else null)."""
        latest = self._current(layer, table)
        return self.open(latest["path"], latest["columns"], more)

    def whole(self, layer: str, table: str) -> DataFrame:
        """The newest committed version of a table with all stored columns."""
        return self.open(self._current(layer, table)["path"])

    def star(self) -> dict[str, DataFrame]:
        """The three tables of the star as last published, for reads that have to fit each other.

        They stay the same tables when a new star is published meanwhile.
        """
        entries = self._read_log(f"{self.commits_path}/gold/star/*", COMMIT_SCHEMA)
        newest = entries.groupBy("table_name").agg(F.max(F.struct("committed_at", "path", "columns")).alias("v")).collect()
        if len(newest) < len(STAR):
            raise KeyError("no whole star has been published")
        return {r["table_name"]: self.open(r["v"]["path"], r["v"]["columns"]) for r in newest}

    def republish(self) -> None:
        """Point every catalog table at its newest committed version (after a restart)."""
        latest = self.commits().groupBy("layer", "table_name").agg(
            F.max(F.struct("committed_at", "path", "columns")).alias("v")).select("layer", "table_name", "v.*").collect()
        for r in latest:
            self._register(r["layer"], r["table_name"], r["path"], self.open(r["path"], r["columns"]).schema)
