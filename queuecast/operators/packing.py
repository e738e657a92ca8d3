"""Pack rows that differ in only a few columns into a single row with array columns.

For each varying column ``name``, a *packed row* has an array ``packed_<name>`` with one value per original row. The
column itself holds the first element, so packed rows can be partitioned and sorted like ordinary rows. A row whose
arrays are null is an ordinary row. Tables are never stored in this form: every write unpacks them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKED_PREFIX = "packed_"

_POSITION = "pack_position"
_ELEMENT = "pack_element"


def packed_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns that have a ``packed_<name>`` array; empty if ``df`` is not packed."""
    array_columns = {name for name, dtype in df.dtypes if dtype.startswith("array")}
    return [name for name in df.columns if PACKED_PREFIX + name in array_columns]


def pack(df: DataFrame, **arrays: Column) -> DataFrame:
    """Add ``arrays`` as packed columns. Within a row, the arrays must be non-empty and of equal length."""
    with_arrays = df.withColumns(
        {PACKED_PREFIX + name: array for name, array in arrays.items()}
    )
    return with_arrays.withColumns(
        {name: F.get(PACKED_PREFIX + name, 0) for name in arrays}
    )


def select_first_packed_rows(df: DataFrame) -> DataFrame:
    """Drop the packed arrays, leaving the first row of each pack in the unpacked schema."""
    return df.drop(*(PACKED_PREFIX + name for name in packed_columns(df)))


def unpack_where(df: DataFrame, condition: Column) -> DataFrame:
    """Explode the packed rows that match ``condition``, leaving other rows unchanged."""
    if not (names := packed_columns(df)):
        return df
    array_to_explode = F.when(condition, F.col(PACKED_PREFIX + names[0]))
    exploded = df.select(
        "*", F.posexplode_outer(array_to_explode).alias(_POSITION, _ELEMENT)
    )
    is_unchanged = F.isnull(_POSITION)
    values = {
        name: F.when(is_unchanged, F.col(name)).otherwise(
            F.get(PACKED_PREFIX + name, _POSITION)
        )
        for name in names
    }
    arrays = {
        PACKED_PREFIX + name: F.when(is_unchanged, F.col(PACKED_PREFIX + name))
        for name in names
    }
    return exploded.withColumns(values | arrays).select(df.columns)


def unpack(df: DataFrame) -> DataFrame:
    """Explode all packed rows and drop the packed arrays."""
    return select_first_packed_rows(unpack_where(df, F.lit(True)))
