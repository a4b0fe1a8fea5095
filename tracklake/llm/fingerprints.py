"""I-Match fingerprints with lexicon randomisation (Chowdhury et al., TOIS 2002; Kolcz et al., KDD 2004).

A text is reduced to its sorted distinct terms with mid-range inverse document frequency (IDF). The fingerprint has
one digest of all these terms, plus one for each of several random subsets of the lexicon. An edit changes only the
digests of the subsets containing the edited terms. Subset sizes range from a ninth of the lexicon to a few terms in
ten thousand, so some digests are unaffected by an edit regardless of text length.

The lexicon represents a text poorly if it covers under half of its terms, for example when a large group of
near-duplicates makes all their words common. Such a text also gets digests from a secondary band, which assigns all
out-of-lexicon terms to separate subsets. It therefore still shares its lexicon subset digests with a near-duplicate
that does not need the secondary band.

Everything here is built from SQL functions and runs in the JVM.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.texts import sanitize_text
from tracklake.operators.columns import with_column_once
from tracklake.operators.joins import SkewedJoinSide, lookup_join
from tracklake.sources.scratch import materialize

# The IDF band keeps terms that occur in at most 1 in 7 and at least 1 in 8,100 documents.
MIN_IDF = 2.0
MAX_IDF = 9.0
MAX_BROADCAST_TERMS = 2_000_000
# Texts with lexicon coverage below this threshold are also fingerprinted from the secondary band.
MIN_LEXICON_SHARE = 0.5

SUBSETS = 63
SUBSETS_PER_HALVING = 6
# A term's code packs its subset id above this many low bits of its hash. Secondary subset ids are negative.
_HASH_BITS = 25
# Composite key of two hashes that identifies a text.
_KEY = ("high", "low")


def _explode_terms(text: Column | str) -> Column:
    """Explode a text into one row per distinct lowercase word."""
    return F.explode_outer(
        F.array_distinct(
            F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        )
    )


def _encode_term(term: str, seed: int = 0, secondary: bool = False) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), term), 11) + 1) / float(
        2**53
    )
    subset = F.least(
        F.floor(-F.log2(uniform) * SUBSETS_PER_HALVING) + 1, F.lit(SUBSETS)
    )
    return (
        F.shiftleft(-subset if secondary else subset, _HASH_BITS)
        + F.pmod(term, F.lit(2**_HASH_BITS))
    ).cast("int")


def _add_text_hash_keys(documents: DataFrame, *keep_cols: str) -> DataFrame:
    text = sanitize_text("text")
    return documents.select(
        *keep_cols, text, F.xxhash64(text), F.xxhash64(F.lit(1), text)
    ).toDF(*keep_cols, "text", *_KEY)


def _deduplicate_texts(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. If few keys are duplicated, only the duplicate texts are shuffled."""
    keyed = _add_text_hash_keys(documents)
    key_counts = materialize(keyed.groupBy(*_KEY).count())
    duplicate_keys = materialize(key_counts.filter("count > 1").select(*_KEY))
    join_side = SkewedJoinSide(keyed, _KEY)
    unique, duplicates = (
        join_side.join(duplicate_keys, how).select("text")
        for how in ("left_anti", "left_semi")
    )
    return unique.union(duplicates.distinct()), key_counts.count()


def build_lexicon(
    documents: DataFrame,
    min_idf: float = MIN_IDF,
    max_idf: float = MAX_IDF,
    seed: int = 0,
) -> DataFrame:
    """Return the hashed ``term`` and ``code`` of each term whose IDF, ``ln(texts / texts with the term)``, is in range.

    Texts are deduplicated first so that duplicates do not push their terms below ``min_idf``. Each retained term
    occurs in at least a fixed share of the texts, so the lexicon size is at most ``exp(max_idf)`` times the average
    number of terms per text, regardless of corpus size.
    """
    texts, num_texts = _deduplicate_texts(documents)
    frequencies = texts.select(_explode_terms("text").alias("word")).dropna()
    frequencies = frequencies.groupBy(F.xxhash64("word").alias("term")).count()
    in_band = F.col("count").between(
        num_texts * math.exp(-max_idf), num_texts * math.exp(-min_idf)
    )
    return materialize(
        frequencies.filter(in_band).select(
            "term", _encode_term("term", seed).alias("code")
        )
    )


def _format_entry(subset: Column, digest: Column, digits: int) -> Column:
    padded_id = F.lpad(F.abs(subset).cast("string"), 2, "0")
    return F.concat(
        F.when(subset < 0, "-").otherwise(""),
        padded_id,
        F.lit(":"),
        F.right(F.hex(digest), F.lit(digits)),
    )


def _build_fingerprint(codes: Column, starts: Column, text_hash: Column) -> Column:
    """Build a fingerprint from a text's sorted codes and the 1-based start index of each subset's contiguous run."""

    def digest_run(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(starts, index + 1), F.size(codes) + 1)
        return _format_entry(
            F.shiftright(codes[start - 1], _HASH_BITS),
            F.xxhash64(F.slice(codes, start, end - start)),
            8,
        )

    full_digest = F.when(F.size(codes) > 0, F.xxhash64(codes)).otherwise(text_hash)
    return F.concat_ws(
        " ", _format_entry(F.lit(0), full_digest, 16), F.transform(starts, digest_run)
    )


def fingerprint_texts(
    texts: DataFrame, keys: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Return one ``fingerprint`` per distinct combination of ``keys``, which must uniquely determine ``text``.

    A text with no terms, such as a null or empty one, falls back to a digest of the text itself so that it does not
    match different texts. Only the four-byte term codes are shuffled, and that shuffle is avoided if the input is
    already partitioned by a subset of the keys.
    """
    aliases = {f"key_{index}": name for index, name in enumerate(keys)}
    df = (
        texts.select(*keys, sanitize_text("text"))
        .toDF(*aliases, "text")
        .withColumn("text_hash", F.xxhash64("text"))
    )
    words = df.select(*aliases, "text_hash", _explode_terms("text").alias("word"))
    terms = words.withColumn(
        "term", F.when(F.isnotnull("word"), F.xxhash64("word"))
    ).drop("word")
    if lexicon.count() <= MAX_BROADCAST_TERMS:
        encoded = terms.join(F.broadcast(lexicon), "term", "left")
    else:
        encoded = lookup_join(terms, lexicon, "term", "left")

    def mark_run_start(code: Column, index: Column) -> Column:
        same_subset = F.shiftright(code, _HASH_BITS).eqNullSafe(
            F.shiftright(F.get("codes", index - 1), _HASH_BITS)
        )
        return F.when(~same_subset, index + 1)

    lexicon_codes = F.filter("codes", lambda code: code > 0)
    has_coverage = F.size(lexicon_codes) >= MIN_LEXICON_SHARE * F.size("codes")
    codes = F.sort_array(
        F.collect_set(F.coalesce("code", _encode_term("term", secondary=True)))
    )
    grouped = encoded.groupBy(*aliases, "text_hash").agg(codes.alias("codes"))
    return (
        with_column_once(
            grouped,
            "codes",
            F.when(has_coverage, lexicon_codes).otherwise(F.col("codes")),
        )
        .withColumn("starts", F.array_compact(F.transform("codes", mark_run_start)))
        .select(
            *aliases,
            _build_fingerprint(F.col("codes"), F.col("starts"), F.col("text_hash")),
        )
        .toDF(*keys, "fingerprint")
    )


def fingerprint_documents(
    documents: DataFrame, lexicon: DataFrame | None = None
) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for each row's full text, building the lexicon from ``documents`` by default.

    Identical texts have identical fingerprints, and null text is treated as empty. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    keyed = _add_text_hash_keys(documents, "doc_id")
    fingerprints = fingerprint_texts(
        keyed, _KEY, build_lexicon(documents) if lexicon is None else lexicon
    )
    return lookup_join(materialize(keyed.drop("text")), fingerprints, _KEY).select(
        "doc_id", "fingerprint"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching digests across the subsets present in either fingerprint."""
    entries = F.split(left, " "), F.split(right, " ")
    subsets = F.array_distinct(
        F.transform(F.concat(*entries), lambda entry: F.substring_index(entry, ":", 1))
    )
    return F.size(F.array_intersect(*entries)) / F.size(subsets)
