"""CSV feed files read straight into raw tables.

Fields are bound by position to the feed's declared schema; the header is
skipped whatever its names, quoted fields may hold commas and line breaks, and padding is kept, so the
raw layer holds exactly what the source sent. Lines that cannot be typed are
kept in a ``_corrupt_record`` column instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import RAW_SCHEMAS
from strata.sources.feeds import last_field

_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "dateFormat": "yyyy-MM-dd"}


def read_feed_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read CSV files of one feed; adds ``_corrupt_record`` (NULL for good lines).

    Text may be quoted, with quotes inside doubled, and then hold commas and line breaks. Many tasks
    share a large file: Spark splits files at line breaks, and where a quoted field holds some, its lines
    are put together again first. A quote that is never closed takes the rest of its file into one field.
    """
    schema = T.StructType(RAW_SCHEMAS[feed].fields + [T.StructField("_corrupt_record", T.StringType())])
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("at")))
    if lines.where(_ends_in_quotes(F.col("value"))).isEmpty():
        return spark.read.schema(schema).options(header=True, enforceSchema=True, **_OPTIONS).csv(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    records = join_quoted_lines(lines).where("NOT (block = 0 AND record = 1) AND trim(text) NOT IN ('', '\r')")
    return records.select(F.from_csv(F.regexp_replace("text", r"\r\z", ""), columns, _OPTIONS).alias("row")).select("row.*")


def _ends_in_quotes(line: Column) -> Column:
    """Whether the last field of a line opens a quote and does not close it."""
    return line.contains('"') & last_field(line).rlike(r'^"[^"]*+(?:""[^"]*+)*+\z')


def _with_states(steps: DataFrame, order: Window) -> DataFrame:
    """Adds ``after_0`` and ``after_1``: the state (1: in quotes) after each step, if it is 0 or 1 before the first.

    A step leads from state 0 to ``from_0`` and from 1 to ``from_1``: it sets the state, keeps it or switches it.
    So the state is the one last set, switched as often as there were switches since.
    """
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    counted = steps.withColumn("switches", F.sum(F.expr("int(from_0 > from_1)")).over(so_far))
    based = counted.withColumn("base", F.when(F.col("from_0") == F.col("from_1"), (F.col("from_0") + F.col("switches")) % 2))
    last_set = F.last("base", ignorenulls=True).over(so_far)
    return based.withColumns({f"after_{start}": (F.coalesce(last_set, F.lit(start)) + F.col("switches")) % 2
                              for start in (0, 1)}).drop("base", "switches")


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Records of CSV files from their lines: ``file``, ``block``, ``record`` (from 1 in its block) and ``text``.

    ``lines`` has ``value``, ``file``, the ``block`` of the file and ``at``, which orders the lines of a block. No
    task needs a whole file: each block is read as if it began outside quotes and as if inside, and the
    blocks' outcomes, one row each, then tell which reading holds.
    """
    # A line that begins in quotes reads like one whose first field has just opened them.
    steps = lines.withColumns({"from_0": _ends_in_quotes(F.col("value")).cast("int"),
                               "from_1": _ends_in_quotes(F.concat(F.lit('"'), "value")).cast("int")})
    rows = Window.partitionBy("file", "block").orderBy("at")
    read = _with_states(steps, rows)
    for start in (0, 1):
        begins = 1 - F.lag(f"after_{start}", 1, start).over(rows)
        read = read.withColumn(f"begins_{start}", begins)
        read = read.withColumn(f"record_{start}", F.sum(f"begins_{start}").over(rows.rowsBetween(Window.unboundedPreceding, 0)))

    blocks = read.groupBy("file", "block").agg(
        F.max_by("after_0", "at").alias("from_0"), F.max_by("after_1", "at").alias("from_1"),
        F.max("record_0").alias("records_0"), F.max("record_1").alias("records_1"))
    in_file = Window.partitionBy("file").orderBy("block")
    blocks = _with_states(blocks, in_file)
    blocks = blocks.withColumn("start", F.lag("after_0", 1, 0).over(in_file))
    blocks = blocks.withColumn("records", F.when(F.col("start") == 0, F.col("records_0")).otherwise(F.col("records_1")))
    # The record that an earlier block left open, for lines before the first record of this one.
    left_open = F.last(F.when(F.col("records") > 0, F.struct("block", F.col("records").alias("record"))), ignorenulls=True)
    blocks = blocks.select("file", "block", "start", left_open.over(in_file.rowsBetween(Window.unboundedPreceding, -1)).alias("open"))

    record = F.when(F.col("start") == 0, F.col("record_0")).otherwise(F.col("record_1"))
    placed = read.join(blocks, ["file", "block"]).select(
        "file", F.when(record > 0, F.struct("block", record.alias("record"))).otherwise(F.col("open")).alias("of"),
        F.struct("block", "at", "value").alias("line"))
    texts = F.transform(F.sort_array(F.collect_list("line")), lambda line: line["value"])
    return placed.groupBy("file", "of").agg(F.array_join(texts, "\n").alias("text")).select("file", "of.*", "text")


def split_good_and_bad(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows (declared columns) and rejected raw lines.

    The parse is materialised first: Spark refuses queries that touch only the
    corrupt-record column of an unparsed CSV scan.
    """
    parsed = df.checkpoint(eager=True)
    good = parsed.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    bad = parsed.where(F.col("_corrupt_record").isNotNull()).select(F.col("_corrupt_record").alias("line"))
    return good, bad
