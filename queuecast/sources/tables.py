"""Readers that validate and cast input tables against their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

OFFSET_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXXXX"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise if ``df`` is missing any required column. Names are matched case-insensitively."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select exactly the columns in ``schema``, with their declared case, order and types.

    Timestamps declared as strings are formatted with their UTC offset, which a plain cast would drop.
    """
    require_columns(df, schema.names, table_name)
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}

    def build_cast_expr(field: StructField) -> str:
        target_type = field.dataType.simpleString()
        if (actual_types[field.name.lower()], target_type) == ("timestamp", "string"):
            return f'date_format(`{field.name}`, "{OFFSET_TIMESTAMP_FORMAT}")'
        return f"CAST(`{field.name}` AS {target_type})"

    return df.selectExpr(
        *(f"{build_cast_expr(field)} AS `{field.name}`" for field in schema)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory and cast it to ``schema``. Raises if the path or a column is missing.

    The file schema is validated first, because Spark would fill a missing column with nulls.
    """
    return conform_to_schema(spark.read.parquet(path), schema, path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a well-formed CSV file and cast it to ``schema``, matching columns by header name.

    Empty fields are read as null. If the file has no ``row_no`` column, a monotonically increasing one is generated.
    """
    df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    if "row_no" not in map(str.lower, df.columns):
        df = df.withColumn("row_no", F.monotonically_increasing_id())
    return conform_to_schema(df, schema, path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer can prune from query plans."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*columns).limit(0)
