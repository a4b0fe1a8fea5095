"""Reader for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.sources import files
from tracklake.sources.catalog import source_path


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``, inferring the schema from the Parquet files."""
    return spark.read.parquet(files.literal(source_path(sf_dir, table_name)))
