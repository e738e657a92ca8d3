"""Built-in default parks. A ``parks`` input table replaces this list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuecast.schemas import PARKS_SCHEMA

# (property code, time zone, park codes)
DEFAULT_PROPERTIES = [
    ("wdw", "America/New_York", ["AK", "MK", "HS", "EP", "BB", "TL"]),
    ("uor", "America/New_York", ["UF", "IA", "EU", "VB"]),
    ("dlr", "America/Los_Angeles", ["DL", "CA"]),
    ("ush", "America/Los_Angeles", ["UH"]),
    ("tdr", "Asia/Tokyo", ["TDL", "TDS"]),
]


def default_parks(spark: SparkSession) -> DataFrame:
    """Return the built-in parks in the schema of the ``parks`` table."""
    rows = [
        (park, property_code, time_zone)
        for property_code, time_zone, parks in DEFAULT_PROPERTIES
        for park in parks
    ]
    return spark.createDataFrame(rows, PARKS_SCHEMA)
