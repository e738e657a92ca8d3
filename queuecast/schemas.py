"""Input table schemas, and the column names and codes shared by all jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG = BooleanType()
_DATE = DateType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Wait types: the wait posted on the sign, the wait measured by a guest, and the minutes until a priority return time.
POSTED = "POSTED"
ACTUAL = "ACTUAL"
PRIORITY = "PRIORITY"
STANDBY_QUEUE = "standby"
PRIORITY_QUEUE = "priority"
DEFAULT_WAIT_TYPES = {STANDBY_QUEUE: (POSTED, ACTUAL), PRIORITY_QUEUE: (PRIORITY,)}

# Sentinel values for a priority queue with no return times left, and for an entity too new to have thresholds.
SOLD_OUT_CODE = 8888
NO_THRESHOLD_SENTINEL = 999.0

# A series is keyed by entity and wait type. Feature and forecast tables prefix column names by role.
SERIES_KEY = ["entity_code", "wait_time_type"]
MODEL_SERIES_KEY = ["id_entity_code", "meta_wait_time_type"]
MODEL_SLOT_KEY = [*MODEL_SERIES_KEY, "meta_observed_at"]
SERIES_DAY_KEY = [*MODEL_SERIES_KEY, "id_park_day_id"]
ENTITY_DAY_KEY = ["entity_code", "id_park_day_id"]
OBSERVED_DAY_KEY = [*SERIES_KEY, "park_date"]
PARK_DAY_KEY = ["park_code", "park_date"]

# In a changelog table, 1 marks an inserted row and -1 marks a retracted row.
SIGN_COLUMN = "sign"

MIDDAY_AVERAGE_COLUMN = "avg_posted_11am_to_5pm"
THRESHOLD_COLUMNS = [f"cl{level}_max" for level in range(1, 10)]
HOURS_TIME_COLUMNS = [
    "opening_time",
    "opening_time_with_emh",
    "closing_time",
    "closing_time_with_emh_or_party",
]
HOURS_FLAG_COLUMNS = ["emh_morning", "emh_evening"]

CATEGORICAL_PREDICTORS = ["pred_dategroupid", "pred_season", "pred_season_year"]
TIME_OF_DAY_PREDICTORS = ["pred_mins_since_6am", "pred_mins_since_park_open"]
HOURS_PREDICTORS = [
    "pred_park_open_hour",
    "pred_park_close_hour",
    "pred_park_hours_open",
    "pred_emh_morning",
    "pred_emh_evening",
]
PREDICTORS = [*CATEGORICAL_PREDICTORS, *TIME_OF_DAY_PREDICTORS, *HOURS_PREDICTORS]
DAY_PREDICTORS = [*CATEGORICAL_PREDICTORS, *HOURS_PREDICTORS]

WAIT_FACTS_SCHEMA = _build_schema(
    entity_code=_TEXT, observed_at=_TEXT, wait_time_minutes=_INT, wait_time_type=_TEXT
)
WAIT_ARRIVALS_SCHEMA = StructType(
    [*WAIT_FACTS_SCHEMA, *_build_schema(source_file=_TEXT, delivered_at=_INSTANT)]
)
FEED_FILES_SCHEMA = _build_schema(
    file_path=_TEXT, modified_at=_INSTANT, file_text=_TEXT
)
PARKS_SCHEMA = _build_schema(park_code=_TEXT, property_code=_TEXT, time_zone=_TEXT)
ENTITIES = _build_schema(
    row_no=_LONG,
    code=_TEXT,
    entity_name=_TEXT,
    land=_TEXT,
    fastpass_booth=_FLAG,
    crowd_calendar_group=_INT,
    extinct_on=_DATE,
    single_rider=_FLAG,
)
PARK_HOURS = _build_schema(
    row_no=_LONG,
    hours_date=_DATE,
    park=_TEXT,
    **dict.fromkeys(HOURS_TIME_COLUMNS, _TEXT),
    **dict.fromkeys(HOURS_FLAG_COLUMNS, _INT),
)
PARK_EVENTS_SCHEMA = _build_schema(
    row_no=_LONG,
    event_abbreviation=_TEXT,
    event_name=_TEXT,
    property_abbrev=_TEXT,
    event_hard_ticket=_INT,
)
EVENT_DAYS_SCHEMA = _build_schema(
    event_date=_TEXT,
    event_abbreviation=_TEXT,
    event_opening_time=_TEXT,
    event_closing_time=_TEXT,
)
_FORECAST_SLOT_FIELDS = {
    "id_entity_code": _TEXT,
    "id_park_day_id": _DATE,
    "meta_park_code": _TEXT,
    "meta_observed_at": _INSTANT,
    "meta_wait_time_type": _TEXT,
}
FORECAST_LOG_SCHEMA = _build_schema(
    **_FORECAST_SLOT_FIELDS,
    predicted_wait_time=_INT,
    model_name=_TEXT,
    model_run_date=_DATE,
)
MODEL_SCORES_SCHEMA = _build_schema(
    **_FORECAST_SLOT_FIELDS, predicted_wait_time=_DOUBLE, model_name=_TEXT
)
CROWD_CALENDAR_SCHEMA = _build_schema(
    entity_code=_TEXT,
    id_park_day_id=_DATE,
    avg_posted_11am_to_5pm=_DOUBLE,
    effective_date=_DATE,
    **dict.fromkeys(THRESHOLD_COLUMNS, _DOUBLE),
    crowd_level=_INT,
)

INPUT_SCHEMAS = {
    "wait_facts": WAIT_FACTS_SCHEMA,
    "wait_arrivals": WAIT_ARRIVALS_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    "parks": PARKS_SCHEMA,
    "entities": ENTITIES,
    "park_hours": PARK_HOURS,
    "park_events": PARK_EVENTS_SCHEMA,
    "event_days": EVENT_DAYS_SCHEMA,
    "stored_forecasts": FORECAST_LOG_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "stored_calendar": CROWD_CALENDAR_SCHEMA,
}
