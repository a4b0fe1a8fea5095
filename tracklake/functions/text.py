"""Join and split artist credits, and normalise titles and names for comparison."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklake.schemas import STRING

# Delimiter between names in ``artists_name``.
ARTIST_SEPARATOR = ", "


def join_artists(names: Column) -> Column:
    """Join artist names into one credit, preserving order and duplicates. An empty array gives an empty string."""
    return F.array_join(names, ARTIST_SEPARATOR)


def split_artists(credit: Column) -> Column:
    """Split a credit into distinct, non-empty artist names. Names that contain the separator are also split."""
    return F.array_distinct(F.array_remove(F.split(credit, ARTIST_SEPARATOR), ""))


@F.pandas_udf(STRING)
def _normalise_nfc_lower(texts: pd.Series) -> pd.Series:
    return texts.astype("string[python]").str.normalize("NFC").str.lower()


def normalise(text: Column) -> Column:
    """Normalise text to lowercase Unicode NFC, trim it and collapse repeated spaces.

    Spark has no built-in NFC function, so this uses a pandas UDF. Deduplicate the input first to limit the overhead.
    """
    return F.trim(F.regexp_replace(_normalise_nfc_lower(text), " {2,}", " "))
