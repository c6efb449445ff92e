"""Flight record layout and the column groups the jobs use.

The airline on-time files carry 29 columns in a fixed standard order.  The
groups below name the columns that cleaning, profiling and the models work
on, so every job refers to the same lists.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of a yearly flight file, in standard header order, with
# their types: "int" for whole numbers, "string" for codes and text.
FLIGHT_COLUMNS: list[tuple[str, str]] = [
    ("Year", "int"),
    ("Month", "int"),
    ("DayofMonth", "int"),
    ("DayOfWeek", "int"),
    ("DepTime", "int"),
    ("CRSDepTime", "int"),
    ("ArrTime", "int"),
    ("CRSArrTime", "int"),
    ("UniqueCarrier", "string"),
    ("FlightNum", "int"),
    ("TailNum", "string"),
    ("ActualElapsedTime", "int"),
    ("CRSElapsedTime", "int"),
    ("AirTime", "int"),
    ("ArrDelay", "int"),
    ("DepDelay", "int"),
    ("Origin", "string"),
    ("Dest", "string"),
    ("Distance", "int"),
    ("TaxiIn", "int"),
    ("TaxiOut", "int"),
    ("Cancelled", "int"),
    ("CancellationCode", "string"),
    ("Diverted", "int"),
    ("CarrierDelay", "int"),
    ("WeatherDelay", "int"),
    ("NASDelay", "int"),
    ("SecurityDelay", "int"),
    ("LateAircraftDelay", "int"),
]

FLIGHT_NAMES: list[str] = [name for name, _ in FLIGHT_COLUMNS]
INT_COLUMNS: list[str] = [name for name, kind in FLIGHT_COLUMNS if kind == "int"]
STRING_COLUMNS: list[str] = [name for name, kind in FLIGHT_COLUMNS if kind == "string"]

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if kind == "int" else T.StringType(), True)
        for name, kind in FLIGHT_COLUMNS
    ]
)

# Actual clock times that cleaning bounds above by 2400 (hhmm).
CLOCK_TIMES = ["DepTime", "ArrTime"]
# All four hhmm columns, actual and scheduled.
HHMM_COLUMNS = ["DepTime", "CRSDepTime", "ArrTime", "CRSArrTime"]
# Durations that must be positive for a flight to be usable.
DURATIONS = ["ActualElapsedTime", "CRSElapsedTime", "AirTime"]
# Measures that must be present for a flight to be usable.
REQUIRED_MEASURES = ["ActualElapsedTime", "ArrDelay", "Distance", "AirTime"]
# Columns removed by cleaning because they are mostly empty.
SPARSE_COLUMNS = ["TailNum", "CancellationCode"]
# Measures cleaning stores as 32-bit floats.
FLOAT_MEASURES = ["Distance", "TaxiIn", "TaxiOut", "AirTime", "ActualElapsedTime", "CRSElapsedTime"]

# Code columns that the models index and one-hot encode.
CODES = ["UniqueCarrier", "Origin", "Dest"]
# Arrival-delay minutes split by cause.
CAUSES = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]
# Measures of the delay models.
MEASURES = ["Distance", "TaxiIn", "TaxiOut", "AirTime", "ActualElapsedTime", "CRSElapsedTime"]
# Calendar parts of the delay models.
CALENDAR = ["Year", "Month", "DayofMonth", "DayOfWeek"]
# Numeric inputs of the duration model, after its three code blocks.
DURATION_NUMERIC = ["AirTime", "ArrDelay", "TaxiIn", "TaxiOut"] + CAUSES
# The thirteen delay-model inputs.
DELAY_INPUTS = CODES + MEASURES + CALENDAR
# The eighteen numeric columns of the correlation chart, in chart order.
CORRELATION_COLUMNS = [
    "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime", "FlightNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Distance", "TaxiIn", "TaxiOut",
] + CAUSES

CLEAN_NAMES: list[str] = [n for n in FLIGHT_NAMES if n not in SPARSE_COLUMNS] + ["Delayed"]


def cleaned_schema() -> T.StructType:
    """Schema of cleaned flights: floats for the measures and the label."""
    fields = []
    for name, kind in FLIGHT_COLUMNS:
        if name in SPARSE_COLUMNS:
            continue
        if name in FLOAT_MEASURES:
            dtype: T.DataType = T.FloatType()
        elif kind == "int":
            dtype = T.IntegerType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype, True))
    fields.append(T.StructField("Delayed", T.FloatType(), True))
    return T.StructType(fields)
