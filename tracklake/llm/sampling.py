"""Training data sampling and fold assignment for classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_CLASSES = 10_000

# Minimum size counted per row, so that the character budget also limits the row count.
MIN_CHARACTERS = 100
_LEVELS_PER_HALVING = 32


def in_fold(doc_id: Column | str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids match no fold."""
    id_string = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return (F.crc32(id_string.cast("binary")) % num_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, max_characters: int) -> DataFrame:
    """Return a deterministic stratified sample of rows with ``label``, ``characters`` and a random 64-bit ``draw``.

    The ``max_characters`` budget is split equally across classes. A class within its budget is kept in full; a
    larger one is downsampled to the rows with the smallest draws. Every class keeps at least one row, so a class
    exceeds its budget only if its lowest bucket of draws alone does. Rows with a null label are dropped.
    """
    uniform = (F.shiftrightunsigned("draw", 11) + 1) / float(2**53)
    level = F.floor(F.log2(uniform) * _LEVELS_PER_HALVING)
    labelled_df = df.filter(F.col("label").isNotNull())
    level_sizes_df = labelled_df.groupBy("label", level.alias("level")).agg(
        F.sum(F.greatest("characters", F.lit(MIN_CHARACTERS))).alias("characters")
    )
    running_total = F.sum("characters").over(
        Window.partitionBy("label").orderBy("level")
    )
    cumulative_sizes = (
        level_sizes_df.select(
            "label", F.struct("level", running_total.alias("characters")).alias("step")
        )
        .groupBy("label")
        .agg(F.sort_array(F.collect_list("step")))
        .take(MAX_CLASSES + 1)
    )
    if len(cumulative_sizes) > MAX_CLASSES:
        raise ValueError(f"A classifier can learn at most {MAX_CLASSES} classes.")
    if not cumulative_sizes:
        return labelled_df
    class_budget = max_characters / len(cumulative_sizes)
    max_level_by_label = {
        label: max(
            (bucket.level for bucket in buckets if bucket.characters <= class_budget),
            default=buckets[0].level,
        )
        for label, buckets in cumulative_sizes
    }
    max_level_map = F.create_map(
        *(F.lit(item) for entry in max_level_by_label.items() for item in entry)
    )
    return labelled_df.filter(level <= max_level_map[F.col("label")])
