"""Raw (bronze) tables read from a folder of Parquet files, one per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import RAW_SCHEMAS, type_family


def conform_to_schema(df: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns in declared order, converting each to its declared type, then those of ``keep``."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        col = F.col(source) if source is not None else F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)


def schema_mismatches(raw: dict[str, DataFrame]) -> list[str]:
    """Declared raw columns missing from a table or stored with another type family."""
    problems = []
    for name, df in raw.items():
        found = {f.name.lower(): f.dataType for f in df.schema.fields}
        for field in RAW_SCHEMAS[name].fields:
            declared = type_family(field.dataType)
            got = found.get(field.name.lower())
            if got is None or type_family(got) != declared:
                problems.append(f"{name}.{field.name}: declared {declared}, found "
                                f"{type_family(got) if got is not None else 'nothing'}")
    return problems


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` as stored."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table in its declared schema; a table with a missing or mistyped column is refused."""
    stored = read_table(spark, base_dir, name)
    if problems := schema_mismatches({name: stored}):
        raise ValueError("raw table does not match its declared schema: " + "; ".join(problems))
    return conform_to_schema(stored, RAW_SCHEMAS[name])


def read_raw_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All six raw tables, by name."""
    return {name: read_raw(spark, base_dir, name) for name in RAW_SCHEMAS}
