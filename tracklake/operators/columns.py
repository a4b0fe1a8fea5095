"""Add expensive columns without repeated evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression only once per row.

    Spark inlines a column's expression into every downstream filter on it, which would parse a JSON body or a
    CSV line several times. Generators such as ``explode`` are not inlined.
    """
    return df.withColumn(name, F.explode(F.array(expression)))
