"""Column names, types and constants shared by every module."""

from pyspark.sql import types as T

# The 18 attributes the flight-tracking service reports for each flight, in
# alphabetical order (the order a dict-inferred schema would give them).
SERVICE_FIELDS = (
    "aircraft_code",
    "airline_iata",
    "airline_icao",
    "altitude",
    "callsign",
    "destination_airport_iata",
    "ground_speed",
    "heading",
    "icao_24bit",
    "id",
    "latitude",
    "longitude",
    "number",
    "on_ground",
    "origin_airport_iata",
    "registration",
    "time",
    "vertical_speed",
)

STRING_FIELDS = (
    "aircraft_code",
    "airline_iata",
    "airline_icao",
    "callsign",
    "destination_airport_iata",
    "icao_24bit",
    "id",
    "number",
    "origin_airport_iata",
    "registration",
)
DOUBLE_FIELDS = ("latitude", "longitude")
LONG_FIELDS = tuple(f for f in SERVICE_FIELDS if f not in STRING_FIELDS and f not in DOUBLE_FIELDS)


def _field_type(name: str) -> T.DataType:
    if name in STRING_FIELDS:
        return T.StringType()
    if name in DOUBLE_FIELDS:
        return T.DoubleType()
    return T.LongType()


FLIGHT_SCHEMA = T.StructType([T.StructField(f, _field_type(f), True) for f in SERVICE_FIELDS])

# Values the service uses for "missing" in string fields: whole value, case-sensitive.
SENTINELS = ("N/A", "NaN", "")

# Partition columns of every written dataset, outermost first.
PARTITION_COLUMNS = ("tech_year", "tech_month", "tech_day", "run")
PARTITION_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in PARTITION_COLUMNS])

# Rows of one snapshot carry its id in front of the service fields.
SNAPSHOT_FLIGHT_SCHEMA = T.StructType([T.StructField("snapshot_id", T.LongType(), True)] + FLIGHT_SCHEMA.fields)

ZONE_BOX_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.IntegerType(), True),
        T.StructField("zone", T.StringType(), True),
        T.StructField("tl_x", T.DoubleType(), True),
        T.StructField("tl_y", T.DoubleType(), True),
        T.StructField("br_x", T.DoubleType(), True),
        T.StructField("br_y", T.DoubleType(), True),
    ]
)

# Label of rows that fall in no zone box.
OTHER_ZONE = "other"

EARTH_RADIUS_KM = 6371.0
KM_PER_NAUTICAL_MILE = 1.852
