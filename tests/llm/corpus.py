"""Builders for small test corpora. All texts, addresses, numbers and credentials in these tests are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bands block chunk code copies copy count draw fingerprint first group high label language length node offset "
    "payload place rank response row rows salt score sequence_id shard size spans start target task term text_key "
    "toxicity unit weight word words"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, lang, source)`` tuples. The last two fields are optional."""
    padded = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(
        [(*row, None if row[1] is None else len(row[1])) for row in padded],
        DOCUMENTS_SCHEMA,
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal column names, plus one whose name requires quoting."""
    return rows.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "odd.name"], F.lit("extra"))
    )


def words(rng: Random, count: int, alphabet: str = "abcdefghij") -> list[str]:
    """Generate random words from the given alphabet."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(count)]


def replace_random_words(rng: Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy with ``num_edits`` randomly chosen words replaced."""
    replacements = dict(
        zip(
            rng.sample(range(len(original)), num_edits), words(rng, num_edits, "uvwxyz")
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(original)]
