"""Helpers for matching recordings by title and artists when the track id is not sufficient."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.text import normalise
from tracklake.sources.scratch import materialize

NAME = ("track_name", "artists_name")


def distinct_track_names(tracks: DataFrame) -> DataFrame:
    """Return the distinct title and artist combinations per track id, materialized for cheap reuse."""
    return materialize(
        tracks.dropna(subset="track_id").select("track_id", *NAME).distinct()
    )


def normalise_names(df: DataFrame) -> DataFrame:
    """Normalise track and artist names, dropping rows where either is null or blank."""
    non_blank = df.filter((F.trim("track_name") != "") & (F.trim("artists_name") != ""))
    return non_blank.withColumns({column: normalise(F.col(column)) for column in NAME})
