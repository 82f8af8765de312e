"""Delivered feed files, one row per received CSV line.

A line is judged on its own: the header (line 1) is skipped, a trailing carriage
return dropped, fields split at every comma (quotes are plain text), and the
line is rejected with a reason when it is blank, has the wrong field count, or
holds an unreadable integer or date. Accepted lines are typed by position into
the raw columns of their feed. ``judge_again`` gives rejected lines a second reading,
by CSV quoting and the width of their file's own header.

A file may be delivered more than once; each delivery is identified by the
arrival time of its header line, and every line belongs to the latest delivery
of its file that started at or before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import DATE_COLUMNS, FEED_FIELD_COUNTS, INTEGER_COLUMNS, RAW_SCHEMAS

REASONS = ("blank", "field_count", "bad_integer", "bad_date")
DELIVERY = "delivered_at"


def _field_count_expr() -> Column:
    expected = None
    for feed, n in FEED_FIELD_COUNTS.items():
        expected = (F.when(F.col("feed") == feed, n) if expected is None
                    else expected.when(F.col("feed") == feed, n))
    return expected


def split_line(line: Column) -> Column:
    """Fields of a line: trailing CR dropped, split at every comma, empty fields kept."""
    return F.split(F.regexp_replace(line, r"\r\z", ""), ",", -1)


#: One field after its comma: quoted text may hold commas and doubled quotes; without a closing quote it takes the rest.
_QUOTED_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*)?|[^,]*)'


def split_quoted_line(line: Column) -> Column:
    """Fields of a line by CSV quoting: quoted fields may hold commas, and lose their outer quotes."""
    def unquoted(field: Column) -> Column:
        inner = F.regexp_extract(field, r'^"([^"]*+(?:""[^"]*+)*+)', 1)
        # What follows the closing quote belongs to the field as it is.
        rest = F.substring(field, F.length(inner) + 3, F.length(field))
        return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)

    text = F.concat(F.lit(","), F.regexp_replace(line, r"\r\z", ""))
    return F.transform(F.regexp_extract_all(text, F.lit(_QUOTED_FIELD), 1), unquoted)


def last_field(line: Column) -> Column:
    """The last field of a line by CSV quoting, quotes included."""
    return F.element_at(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_QUOTED_FIELD), 1), -1)


def _integer_ok(text: Column, data_type: T.DataType) -> Column:
    trimmed = F.trim(text)
    fits = trimmed.try_cast(data_type).isNotNull() & trimmed.rlike(r"^-?[0-9]+\z")
    return (trimmed == "") | fits


def _date_ok(text: Column) -> Column:
    return (text == "") | (text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
                           & F.try_to_date(text, "yyyy-MM-dd").isNotNull())


def _feed_checks(feed: str, fields: Column) -> tuple[Column, Column]:
    """(integers readable, dates readable) for one feed's fields."""
    schema = RAW_SCHEMAS[feed]
    ints, dates = F.lit(True), F.lit(True)
    for i, field in enumerate(schema.fields):
        value = F.get(fields, i)
        if field.name in INTEGER_COLUMNS:
            ints = ints & _integer_ok(value, field.dataType)
        elif field.name in DATE_COLUMNS:
            dates = dates & _date_ok(value)
    return ints, dates


def judge_lines(lines: DataFrame) -> DataFrame:
    """Judge data lines (line_no above 1): adds ``fields``, ``accepted`` and ``reason``."""
    return with_judgement(lines.where(F.col("line_no") > 1))


def with_judgement(lines: DataFrame, fields: Column | None = None, expected: Column | None = None) -> DataFrame:
    """All lines with ``fields``, ``accepted`` and ``reason``; the last two mean nothing for header lines.

    By default lines are split at every comma and must have their feed's declared number of fields.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = split_line(F.col("line")) if fields is None else fields
    expected = _field_count_expr() if expected is None else expected
    bad_integer, bad_date = F.lit(False), F.lit(False)
    for feed in FEED_FIELD_COUNTS:
        ints, dates = _feed_checks(feed, fields)
        bad_integer = F.when(F.col("feed") == feed, ~ints).otherwise(bad_integer)
        bad_date = F.when(F.col("feed") == feed, ~dates).otherwise(bad_date)
    reason = (
        F.when(text == "", F.lit("blank"))
        .when(expected.isNull() | (F.size(fields) != expected), F.lit("field_count"))
        .when(bad_integer, F.lit("bad_integer"))
        .when(bad_date, F.lit("bad_date"))
    )
    return (
        lines.withColumn("fields", fields)
        .withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
    )


def header_widths(lines: DataFrame) -> DataFrame:
    """``file_name`` and ``header_fields``: the fields in each file's header, of its first delivery, by CSV quoting."""
    first = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(F.min_by("line", "received_at").alias("line"))
    return first.select("file_name", F.size(split_quoted_line(F.col("line"))).alias("header_fields"))


def judge_again(rejected: DataFrame, widths: DataFrame) -> DataFrame:
    """Judge rejected lines by CSV quoting and the width of their file's header (see ``header_widths``).

    A line of a file without header must have its feed's declared fields. Fields beyond the declared
    ones are left out when the line is typed, and integers may be written with commas.
    """
    integers = [f"{feed}:{i}" for feed, schema in RAW_SCHEMAS.items()
                for i, field in enumerate(schema.fields) if field.name in INTEGER_COLUMNS]

    def readable(value: Column, at: Column) -> Column:
        is_integer = F.concat_ws(":", F.col("feed"), at.cast("string")).isin(integers)
        return F.when(is_integer, F.replace(value, F.lit(","), F.lit(""))).otherwise(value)

    declared = _field_count_expr()
    split = rejected.join(widths, "file_name", "left").withColumn("_split", split_quoted_line(F.col("line")))
    judged = with_judgement(split, F.transform("_split", readable),
                            F.when(declared.isNotNull(), F.coalesce("header_fields", declared)))
    return judged.drop("_split", "header_fields")


def typed_rows(judged: DataFrame, feed: str, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Accepted lines of one feed typed by position into its raw columns; empty fields are NULL."""
    cols = []
    for i, field in enumerate(RAW_SCHEMAS[feed].fields):
        value = F.get(F.col("fields"), i)
        value = F.when(value != "", value)
        if field.name in INTEGER_COLUMNS:
            typed = F.trim(value).try_cast(field.dataType)
        elif field.name in DATE_COLUMNS:
            typed = F.try_to_date(value, "yyyy-MM-dd")
        else:
            typed = value
        cols.append(typed.alias(field.name))
    return judged.where((F.col("feed") == feed) & F.col("accepted")).select(*keep, *cols)


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery: feed, file_name and its header's arrival time."""
    return lines.where(F.col("line_no") == 1).select("feed", "file_name", F.col("received_at").alias(DELIVERY))


def assign_deliveries(lines: DataFrame, delivered: DataFrame | None = None) -> DataFrame:
    """Tag each line with ``delivered_at``: the latest delivery of its file starting at or before it.

    The deliveries of each file are gathered into one small sorted array per file,
    so that each line finds its delivery with one equi-join and an array lookup,
    without sorting a whole file in one task.
    """
    delivered = deliveries(lines) if delivered is None else delivered
    per_file = delivered.groupBy("file_name").agg(F.sort_array(F.collect_set(DELIVERY)).alias("_starts"))
    tagged = lines.join(per_file, "file_name", "left")
    start = F.array_max(F.filter(F.col("_starts"), lambda s: s <= F.col("received_at")))
    return tagged.withColumn(DELIVERY, start).drop("_starts")


def first_deliveries(delivered: DataFrame) -> DataFrame:
    """The earliest delivery of every file name; later deliveries of the same file are repeats."""
    return delivered.groupBy("file_name").agg(F.min(DELIVERY).alias(DELIVERY))


def of_first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines, headers included, that belong to the first delivery of their file."""
    delivered = deliveries(lines)
    return assign_deliveries(lines, delivered).join(first_deliveries(delivered), ["file_name", DELIVERY], "left_semi")


def newest_files(delivered: DataFrame) -> DataFrame:
    """Per feed, the file whose latest delivery is latest, with that delivery's time."""
    latest = delivered.groupBy("feed", "file_name").agg(F.max(DELIVERY).alias(DELIVERY))
    best = latest.groupBy("feed").agg(F.max(F.struct(DELIVERY, "file_name")).alias("_b"))
    return best.select("feed", F.col("_b.file_name").alias("file_name"), F.col(f"_b.{DELIVERY}").alias(DELIVERY))


def lines_of(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Lines belonging to the chosen deliveries (file_name, delivered_at)."""
    tagged = assign_deliveries(lines)
    return tagged.join(chosen.select("file_name", DELIVERY), ["file_name", DELIVERY], "left_semi")


def header_field_counts(lines: DataFrame) -> DataFrame:
    """Header lines with their field count; a byte-order mark or letter case changes no count."""
    return lines.where(F.col("line_no") == 1).withColumn("header_fields", F.size(split_line(F.col("line"))))
