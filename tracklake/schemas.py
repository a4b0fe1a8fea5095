"""Source table schemas and the feature column groups used by the jobs.

All timestamps are timezone-naive UTC, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The 13 audio features of a track, in column order.
FEATURE_TYPES: dict[str, DataType] = {
    "danceability": DOUBLE,
    "energy": DOUBLE,
    "key": INT,
    "loudness": DOUBLE,
    "mode": INT,
    "speechiness": DOUBLE,
    "acousticness": DOUBLE,
    "instrumentalness": DOUBLE,
    "liveness": DOUBLE,
    "valence": DOUBLE,
    "tempo": DOUBLE,
    "duration_ms": LONG,
    "time_signature": INT,
}
FEATURES = tuple(FEATURE_TYPES)

# Features expected to be in the range [0, 1].
UNIT_FEATURES = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
)

# Features that can be averaged; key, mode and time signature are categorical.
NUMERIC_FEATURES = (*UNIT_FEATURES, "loudness", "tempo", "duration_ms")

TOP_TRACKS = build_schema(
    track_name=STRING,
    track_id=STRING,
    artists_name=STRING,
    popularity=LONG,
    loaded_at=TIME,
    listener_id=LONG,
    list_rank=INT,
)

# Partition column of the tracks and list responses tables: the row's snapshot date.
DAY_COLUMN = "load_date"

AUDIO_FEATURES = build_schema(track_id=STRING, **FEATURE_TYPES, loaded_at=TIME)

LIST_REQUESTS = build_schema(
    request_id=LONG,
    listener_id=LONG,
    time_range=STRING,
    list_limit=INT,
    run_at=TIME,
    sent_at=TIME,
)

# Columns describing a single API response.
RESPONSE_TYPES: dict[str, DataType] = {
    "fetched_at": TIME,
    "status": INT,
    "body": STRING,
    "error": STRING,
}

LIST_RESPONSES = build_schema(
    request_id=LONG, listener_id=LONG, time_range=STRING, run_at=TIME, **RESPONSE_TYPES
)

FEATURE_RESPONSES = build_schema(response_id=LONG, track_id=STRING, **RESPONSE_TYPES)

FEATURE_CSV_LINES = build_schema(file_name=STRING, line_no=LONG, line=STRING)

# Landing file schema. The snapshot timestamp is encoded only in the file path.
LANDING_FILE = build_schema(
    artists_name=STRING,
    track_name=STRING,
    track_id=STRING,
    popularity=LONG,
    listener_id=LONG,
    list_rank=INT,
)

STAGED_ROWS = build_schema(
    file_path=STRING,
    landed_at=TIME,
    artists_name=STRING,
    track_name=STRING,
    track_id=STRING,
    popularity=DOUBLE,
    listener_id=LONG,
    list_rank=INT,
)

LOAD_HISTORY = build_schema(
    file_path=STRING, attempted_at=TIME, status=STRING, error=STRING
)
LOADED, FAILED = "loaded", "failed"

SOURCE_SCHEMAS: dict[str, StructType] = {
    "top_tracks": TOP_TRACKS,
    "audio_features": AUDIO_FEATURES,
    "list_requests": LIST_REQUESTS,
    "list_responses": LIST_RESPONSES,
    "feature_responses": FEATURE_RESPONSES,
    "feature_csv_lines": FEATURE_CSV_LINES,
    "staged_rows": STAGED_ROWS,
    "load_history": LOAD_HISTORY,
}


def get_source_schema(name: str) -> StructType:
    """Return the declared schema of a source table."""
    if name not in SOURCE_SCHEMAS:
        raise ValueError(
            f"Unknown source {name!r}; the sources are {', '.join(SOURCE_SCHEMAS)}."
        )
    return SOURCE_SCHEMAS[name]
