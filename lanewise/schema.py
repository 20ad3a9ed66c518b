"""Column definitions and table schemas for road-sensor readings."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class Field(NamedTuple):
    """A field of a reading: its column name, its name in source files and messages, and its SQL type."""

    name: str
    source_name: str
    data_type: str


# Reading fields, in the column order of the sensor CSV export.
FIELDS = (
    Field("ts", "Timestamp", "timestamp"),
    Field("latitude", "Latitude", "double"),
    Field("longitude", "Longitude", "double"),
    Field("vehicle_count", "Vehicle_Count", "int"),
    Field("traffic_speed_kmh", "Traffic_Speed_kmh", "double"),
    Field("road_occupancy_percent", "Road_Occupancy_%", "double"),
    Field("traffic_light_state", "Traffic_Light_State", "string"),
    Field("weather_condition", "Weather_Condition", "string"),
    Field("accident_report", "Accident_Report", "int"),
    Field("sentiment_score", "Sentiment_Score", "double"),
    Field("ride_sharing_demand", "Ride_Sharing_Demand", "int"),
    Field("parking_availability", "Parking_Availability", "int"),
    Field("emission_levels_g_km", "Emission_Levels_g_km", "double"),
    Field("energy_consumption_l_h", "Energy_Consumption_L_h", "double"),
    Field("traffic_condition", "Traffic_Condition", "string"),
)
NUMERIC_FIELDS = tuple(
    field for field in FIELDS if field.data_type in ("int", "double")
)

READING_COLUMNS = tuple(field.name for field in FIELDS)
MEASURES = READING_COLUMNS[1:]
LOCATION_COLUMNS = ("latitude", "longitude")
DATE_PARTS = ("year", "month", "day")
TIME_FEATURES = ("hour", "is_weekend")
LABEL = "traffic_condition"
PREDICTED = "predicted_condition"
WEATHER = "weather_condition"

# Standard class labels, ordered by their prediction index in the serving table.
CONDITIONS = ("High", "Medium", "Low")
HEAVY_TRAFFIC = "High"

# Maximum lengths of the serving table's string columns, in code points.
TEXT_LIMITS = {"traffic_light_state": 10, WEATHER: 20, LABEL: 20}

_TYPES = {
    "bigint": LongType(),
    "binary": BinaryType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


def build_schema(*base_schemas: StructType, **columns: str) -> StructType:
    """Concatenate ``base_schemas`` and append nullable columns given as ``name="sql type"``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, _TYPES[sql_type]) for name, sql_type in columns.items()]
    )


READING_SCHEMA = build_schema(**{field.name: field.data_type for field in FIELDS})
DATE_PARTS_SCHEMA = build_schema(year="int", month="int", day="int")
OBSERVATION_SCHEMA = build_schema(build_schema(obs_id="bigint"), READING_SCHEMA)
MESSAGE_KEY_SCHEMA = build_schema(msg_partition="int", msg_offset="bigint")
MESSAGE_SCHEMA = build_schema(msg_offset="bigint", sent_at="timestamp", value="binary")
SERVING_SCHEMA = build_schema(
    READING_SCHEMA[1:],
    DATE_PARTS_SCHEMA,
    hour="int",
    is_weekend="int",
    prediction="double",
)
SERVING_COLUMNS = tuple(SERVING_SCHEMA.names)
