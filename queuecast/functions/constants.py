"""Small constant lookup tables for use in column expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_SQL_TYPES = {str: "string", int: "int", float: "double", list: "array<string>"}


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a non-empty mapping, returning null if it is missing.

    The mapping is passed as a single JSON literal, which the optimizer constant-folds into a map. Building
    it entry by entry would cost several JVM calls per entry.
    """
    value_type = _SQL_TYPES[type(next(iter(mapping.values())))]
    map_col = F.from_json(F.lit(json.dumps(mapping)), f"map<string, {value_type}>")
    return F.try_element_at(map_col, key.cast("string"))
