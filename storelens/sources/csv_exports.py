"""Reader for the shop's CSV exports.

Columns are matched by header name, never by position, because exports do not keep a fixed
column order. Every field is read as text first; the usual missing-value tokens become NULL;
then each declared column is cast to its type by name. Timestamps parse strictly: text that is
not a valid time fails the job instead of turning into NULL. Columns that are not declared are
kept as text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.tags import MISSING_TOKENS
from storelens.operators.cleaning import TIMESTAMP_FORMAT, parse_timestamps
from storelens.sources.schemas import SHOP_TABLES

# Quoted text may hold line breaks. So a file is read by one task, and large exports should be folders of several files.
CSV_OPTIONS: dict[str, str] = {"header": "true", "quote": '"', "escape": '"', "inferSchema": "false", "multiLine": "true"}


def null_tokens(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Every text column with the missing-value tokens replaced by NULL; 'none' stays text."""
    out = {
        f.name: F.when(F.col(f"`{f.name}`").isin(list(tokens)), F.lit(None).cast("string")).otherwise(
            F.col(f"`{f.name}`")
        )
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(out)


def apply_schema(df: DataFrame, schema: T.StructType, fmt: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Cast text columns to the declared schema by name; declared columns first, extras after."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the export: {missing}")
    ts_cols = [f.name for f in schema.fields if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))]
    typed = parse_timestamps(df, ts_cols, fmt) if ts_cols else df
    declared = [
        F.col(f.name) if f.name in ts_cols else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields
    ]
    extras = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return typed.select(*declared, *extras)


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    tokens: Sequence[str] = MISSING_TOKENS,
    options: Mapping[str, str] = CSV_OPTIONS,
) -> DataFrame:
    """One CSV export (file or folder with a header row) as a typed DataFrame."""
    raw = spark.read.options(**options).csv(path)
    return apply_schema(null_tokens(raw, tokens), schema)


def read_csv_tables(spark: SparkSession, folder: str, tokens: Sequence[str] = MISSING_TOKENS) -> dict[str, DataFrame]:
    """All six shop tables from `<folder>/<table>.csv` exports."""
    return {
        name: read_csv_table(spark, f"{folder.rstrip('/')}/{name}.csv", schema, tokens)
        for name, (schema, _) in SHOP_TABLES.items()
    }
