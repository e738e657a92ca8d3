"""Column role helpers. Feature tables prefix each column with its role; reports use unprefixed names."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Role prefixes, in stored column order.
ROLES = ("id_", "meta_", "target", "pred_", "wgt_")


def get_predictor_columns(df: DataFrame) -> list[str]:
    """Return the names of the predictor columns used for training."""
    return [name for name in df.columns if name.startswith("pred_")]


def get_weight_column(df: DataFrame) -> Column:
    """Return the sample weight for training: the first weight column, or 1 if there is none."""
    return next(
        (F.col(name) for name in df.columns if name.startswith("wgt_")), F.lit(1.0)
    )


def order_columns_by_role(df: DataFrame) -> DataFrame:
    """Order columns as identifiers, metadata, target, predictors and weights, then the rest alphabetically."""
    role_columns = [
        name for role in ROLES for name in df.columns if name.startswith(role)
    ]
    return df.select(*role_columns, *sorted(set(df.columns) - set(role_columns)))


def strip_role_prefixes(df: DataFrame, target_name: str = "target") -> DataFrame:
    """Strip the ``id_``, ``meta_`` and ``pred_`` prefixes, and rename the target column to ``target_name``."""
    unprefixed_names = (re.sub("^(id|meta|pred)_", "", name) for name in df.columns)
    return df.toDF(
        *(target_name if name == "target" else name for name in unprefixed_names)
    )
