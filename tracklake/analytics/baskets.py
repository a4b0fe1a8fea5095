"""Market basket analysis of tracks. A listener's basket is the set of all tracks they have ever listed."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.joins import (
    HOT_KEY_ROWS,
    TILE_ROWS,
    explode_tiles,
    lookup_join,
    assign_tile,
    repartition_by_keys,
)
from tracklake.operators.lists import listener_tracks
from tracklake.operators.ranking import add_row_index, top_k
from tracklake.sources.catalog import read_source
from tracklake.sources.scratch import materialize

WORD_BITS = 64


def _compute_basket_sizes(items: DataFrame) -> DataFrame:
    return items.groupBy("listener_id").agg(F.count("*").alias("basket"))


def _build_bitmasks(wide_items: DataFrame, num_wide_baskets: int) -> DataFrame:
    """Build each track's ``mask``, an array of 64-bit words with a bit set for each wide basket containing it."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("bit") % WORD_BITS).cast("int")
    )
    words = wide_items.groupBy(
        "track", F.floor(F.col("bit") / WORD_BITS).alias("word")
    ).agg(F.bit_or(bit).alias("bits"))
    word_maps = words.groupBy("track").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")
    )
    word_indices = F.sequence(
        F.lit(0).cast("long"), F.lit((num_wide_baskets - 1) // WORD_BITS)
    )
    mask = F.transform(word_indices, lambda i: F.coalesce(F.col("words")[i], F.lit(0)))
    return materialize(word_maps.select("track", mask.alias("mask")))


def _count_shared_bits(left_col: str, right_col: str) -> Column:
    counts = F.zip_with(left_col, right_col, lambda a, b: F.bit_count(a.bitwiseAND(b)))
    return F.aggregate(counts, F.lit(0), lambda acc, x: acc + x)


def _join_basket_partners(
    members: DataFrame, partners: DataFrame, tile_rows: int
) -> DataFrame:
    """Join each member to arrays of its listener's ``partners``, tiling large baskets to spread them across tasks."""
    large_baskets = materialize(
        _compute_basket_sizes(partners).filter(F.col("basket") > tile_rows)
    )
    size = F.coalesce("basket", F.lit(1))
    tiles = (
        lookup_join(partners, large_baskets, "listener_id", "left")
        .groupBy(
            "listener_id", assign_tile(F.col("track"), size, tile_rows).alias("tile")
        )
        .agg(F.collect_list("track").alias("partners"))
    )
    replicated = lookup_join(members, large_baskets, "listener_id", "left").withColumn(
        "tile", explode_tiles(size, tile_rows)
    )
    return replicated.join(tiles, ["listener_id", "tile"])


def _count_cooccurrences(baskets: DataFrame, hit_audience: int) -> DataFrame:
    """Count the narrow baskets that contain each (``track``, ``other``) pair.

    Baskets are repartitioned by track before exploding, so pairs are counted without being shuffled. Hot tracks
    (more than ``hit_audience`` listeners) would skew those partitions, so their pairs are partially aggregated
    in their existing partitions and the partial counts are then summed.
    """

    def count_pairs(df: DataFrame) -> DataFrame:
        pairs = df.select(
            "track", "wide_baskets", "narrow", F.explode("partners").alias("other")
        )
        return pairs.groupBy("track", "wide_baskets", "other").agg(
            F.count_if("narrow").alias("shared_listeners")
        )

    is_hot = F.col("audience") > hit_audience
    return count_pairs(
        repartition_by_keys(baskets.filter(~is_hot), ["track"])
    ).unionByName(count_pairs(baskets.filter(is_hot)))


def find_cooccurring_tracks(
    tracks: DataFrame,
    k: int = 10,
    min_shared: int = 3,
    wide_basket: int = TILE_ROWS,
    hit_audience: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return the ``k`` tracks that share the most listeners with each track. The result is exact.

    ``lift`` is the ratio of observed shared listeners to the number expected by chance.

    Pair generation is quadratic in basket size, so wide baskets (more than ``wide_basket`` tracks) are not fully
    expanded. Instead, each track gets a bitmask of the wide baskets containing it, and the popcount of two masks'
    bitwise AND gives the number they share. Tracks with identical masks tie on wide baskets, so only the first
    ``k + 1`` per mask can reach another track's top ``k`` through wide baskets alone.
    """
    items = materialize(listener_tracks(tracks))
    sizes = _compute_basket_sizes(items)
    is_wide = F.col("basket") > wide_basket
    num_listeners, num_wide_baskets = sizes.select(
        F.count("*"), F.count_if(is_wide)
    ).first()
    if num_wide_baskets:
        bit_indices = add_row_index(
            sizes.filter(is_wide).drop("basket"), ["listener_id"], "bit"
        )
        items = materialize(lookup_join(items, bit_indices, "listener_id", "left"))
    else:
        items = items.withColumn("bit", F.lit(None).cast("long"))
    track_stats = items.groupBy("track_id").agg(
        F.count("*").alias("audience"), F.count("bit").alias("wide_baskets")
    )
    # Index tracks in tie-break order.
    catalog = add_row_index(
        track_stats.filter(F.col("audience") >= min_shared),
        ["audience", "track_id"],
        "track",
    )

    shared_count = F.col("shared_listeners")
    has_enough_wide_baskets = F.col("wide_baskets") >= min_shared
    entries = materialize(lookup_join(items, catalog, "track_id").drop("track_id"))
    entries = entries.withColumn("narrow", F.isnull("bit"))
    members = entries.filter(F.col("narrow") | has_enough_wide_baskets)
    partners = entries.filter("narrow")
    if num_wide_baskets:
        masks = _build_bitmasks(entries.filter("NOT narrow"), num_wide_baskets)
        top_per_mask = top_k(masks, ["mask"], ["track"], k + 1)
        partners = partners.unionByName(
            members.filter("NOT narrow").join(top_per_mask, "track", "left_semi")
        )

    pairs = _count_cooccurrences(
        _join_basket_partners(members, partners, wide_basket), hit_audience
    )
    pairs = pairs.filter(
        (F.col("track") != F.col("other"))
        & (shared_count + F.col("wide_baskets") >= min_shared)
    )
    if num_wide_baskets:
        pairs_with_masks = pairs.join(masks, "track", "left").join(
            masks.toDF("other", "other_mask"), "other", "left"
        )
        total_shared = shared_count + F.coalesce(
            _count_shared_bits("mask", "other_mask"), F.lit(0)
        )
        pairs = pairs_with_masks.withColumn("shared_listeners", total_shared).filter(
            shared_count >= min_shared
        )

    other_tracks = catalog.select("track", "track_id", "audience").toDF(
        "other", "other_track_id", "reach"
    )
    top_pairs = (
        top_k(pairs, ["track"], [shared_count.desc(), "other"], k)
        .join(catalog, "track")
        .join(other_tracks, "other")
    )
    lift = (
        shared_count
        * float(num_listeners)
        / (F.col("audience").cast("double") * F.col("reach"))
    )
    return top_pairs.select(
        "track_id", "position", "other_track_id", shared_count, lift.alias("lift")
    )


def find_frequent_itemsets(
    tracks: DataFrame,
    min_listeners: int = 5,
    min_support: Fraction = Fraction(2, 100),
    max_size: int = 4,
) -> DataFrame:
    """Return the itemsets of two to ``max_size`` tracks that meet both ``min_listeners`` and ``min_support``.

    Baskets are pruned to individually frequent tracks, whose number is bounded by the mean basket size
    divided by ``min_support``. PrefixSpan then mines each basket as a single-itemset sequence. Unlike
    FP-growth it stops at ``max_size``, avoiding a combinatorial explosion when listeners share a long list.
    """
    items = materialize(listener_tracks(tracks))
    num_listeners = _compute_basket_sizes(items).count()
    min_count = max(min_listeners, math.ceil(num_listeners * min_support))
    frequent_tracks = materialize(
        items.groupBy("track_id").count().filter(F.col("count") >= min_count)
    )
    pruned = lookup_join(items, frequent_tracks, "track_id", "left_semi")
    baskets = materialize(
        pruned.groupBy("listener_id").agg(
            F.array(F.collect_set("track_id")).alias("sequence")
        )
    )
    # PrefixSpan multiplies minSupport by its input row count and rounds up, so subtract 0.5 to get exactly min_count.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / max(baskets.count(), min_count),
        maxPatternLength=max_size,
    )
    track_ids = F.array_sort(F.col("sequence")[0])
    return (
        prefix_span.findFrequentSequentialPatterns(
            repartition_by_keys(baskets, ["listener_id"])
        )
        .select(
            track_ids.alias("track_ids"),
            F.array_size(track_ids).alias("set_size"),
            F.col("freq").alias("listeners"),
            (F.col("freq") / max(num_listeners, 1)).alias("support"),
        )
        .filter(F.col("set_size") >= 2)
    )


def tracks_listed_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 co-occurring tracks for each track."""
    return find_cooccurring_tracks(read_source(spark, sf_dir, "top_tracks"))


def frequent_track_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four tracks, for seeding shared playlists."""
    return find_frequent_itemsets(read_source(spark, sf_dir, "top_tracks"))
