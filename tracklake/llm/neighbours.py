"""Maximum inner product search with multi-probe p-stable LSH (Datar et al., SoCG 2004; Lv et al., VLDB 2007).

Rows are hash-partitioned by id into shards of bounded size, so a skewed bucket cannot overload a task. Each task
indexes one shard in several hash tables and searches it for one block of queries. A query probes its own and
neighbouring buckets, most likely first, until a row as close as its k-th result would have been found with the
target probability.
"""

import math
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import find_sorted, concat_ranges, find_run_starts
from tracklake.operators.joins import repartition_by_keys
from tracklake.operators.ranking import top_k

SHARD_ROWS = 65_536
# A shard's slot width is estimated from this many sampled rows, as a multiple of their k-th neighbour distance.
WIDTH_SAMPLE = 32
WIDTH_FACTOR = 2.5

_NORMAL_GRID = np.linspace(-8, 8, 2049)
_NORMAL_CDF = np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in _NORMAL_GRID])
_MIN_DISTANCE = 1e-3
_SEARCH_RESULT_SCHEMA = (
    "query_id long, vec_ids array<long>, scores array<double>, compared long"
)


class LshConfig(NamedTuple):
    """LSH settings for ``tables`` hash tables with ``projections`` projections each.

    A probe perturbs up to ``steps`` projections, moving each to its nearest adjacent slot.
    """

    tables: int = 24
    projections: int = 12
    steps: int = 2
    success: float = 0.96
    seed: int = 0


def _normal_cdf(values: np.ndarray) -> np.ndarray:
    return np.interp(values, _NORMAL_GRID, _NORMAL_CDF)


class ShardIndex:
    """An LSH index over one shard, whose rows are sorted by id.

    An extra coordinate gives all vectors the same norm (Neyshabur and Srebro, ICML 2015). A larger inner product
    then means a smaller Euclidean distance, which is what Gaussian projections preserve.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, config: LshConfig):
        self.ids = ids
        self.vectors = vectors
        self.k = k
        self.hashing = config
        vectors = vectors.astype(np.float64)
        norms = np.linalg.norm(vectors, axis=1)
        self.scale = norms.max()
        augmented = np.column_stack(
            [vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2)]
        )
        sample = vectors[:: math.ceil(len(vectors) / WIDTH_SAMPLE)]
        kth = min(k + 1, len(vectors))
        distances = [
            self._distance(row, np.partition(vectors @ row, -kth)[-kth])
            for row in sample
        ]
        self.usual_distance = np.quantile(distances, 0.75)

        rng = np.random.default_rng(config.seed)
        shape = (config.tables, config.projections)
        self.directions = rng.standard_normal((*shape, augmented.shape[1])) / (
            WIDTH_FACTOR * self.usual_distance
        )
        self.shifts = rng.random(shape)
        self.multipliers = rng.integers(1, 2**62, shape)
        self.table_keys = rng.integers(1, 2**62, config.tables)
        tables = zip(self.directions, self.shifts, self.multipliers, self.table_keys)
        keys = np.concatenate(
            [
                np.floor(augmented @ d.T + s).astype(np.int64) @ m + key
                for d, s, m, key in tables
            ]
        )
        order = np.argsort(keys)
        starts = find_run_starts(keys[order])
        self.members = (order % len(vectors)).astype(np.int32)
        self.buckets = keys[order[starts]]
        self.offsets = np.append(starts, [len(keys), len(keys)])
        projection_ids = range(config.projections)
        subsets = [
            subset
            for size in range(config.steps + 1)
            for subset in combinations(projection_ids, size)
        ]
        self.perturbations = np.array(
            [[i in subset for subset in subsets] for i in projection_ids], np.int64
        )

    def _distance(self, query: np.ndarray, score: float) -> float:
        """Convert a row's inner product with the query to their Euclidean distance after scaling."""
        return math.sqrt(
            max(2 - 2 * score / (self.scale * np.linalg.norm(query)), _MIN_DISTANCE**2)
        )

    def _chances(self, margins: np.ndarray, distance: float) -> np.ndarray:
        """Return the collision probability of a row at this distance, for each table and perturbation."""
        std_in_slots = distance / (WIDTH_FACTOR * self.usual_distance)
        cdf_far, cdf_near, cdf_adjacent = _normal_cdf(
            np.add.outer([-1, 0, 1], margins) / std_in_slots
        )
        log_p_same = np.log(cdf_near - cdf_far)
        log_p_adjacent = np.log(np.maximum(cdf_adjacent - cdf_near, 1e-30))
        return np.exp(
            log_p_same.sum(axis=1, keepdims=True)
            + (log_p_adjacent - log_p_same) @ self.perturbations
        )

    def _probes(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket keys to probe in each table, and the query's distances to the nearest slot boundaries."""
        slots, fractions = np.divmod(
            self.directions[..., :-1] @ (query / np.linalg.norm(query)) + self.shifts, 1
        )
        base_keys = (slots.astype(np.int64) * self.multipliers).sum(
            axis=1
        ) + self.table_keys
        key_deltas = np.where(fractions < 0.5, -self.multipliers, self.multipliers)
        return base_keys[:, None] + key_deltas @ self.perturbations, np.minimum(
            fractions, 1 - fractions
        )

    def _unseen_members(self, keys: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in the given buckets, across tables, excluding rows already seen."""
        buckets = find_sorted(self.buckets, np.sort(keys))
        hits = np.zeros(len(seen), bool)
        hits[
            self.members[
                concat_ranges(
                    self.offsets[buckets],
                    self.offsets[buckets + 1] - self.offsets[buckets],
                )
            ]
        ] = True
        return np.flatnonzero(hits > seen)

    def _best(
        self, candidates: np.ndarray, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` candidates and their exact scores, highest score first."""
        scores = np.einsum("ij,j->i", self.vectors.take(candidates, axis=0), query)
        if len(candidates) > self.k:
            top_mask = scores >= np.partition(scores, -self.k)[-self.k]
            candidates = candidates[top_mask]
            scores = scores[top_mask]
        order = np.lexsort((candidates, -scores))[: self.k]
        return candidates[order], scores[order]

    def search(self, query_id: int, query: np.ndarray) -> dict:
        """Return the top ``k`` rows found, excluding the query's own id, and the number of rows compared."""
        query = query.astype(np.float64)
        keys, margins = self._probes(query)
        probe_order = np.argsort(
            -self._chances(margins, self.usual_distance), axis=None
        )
        seen = self.ids == query_id
        probed = np.zeros(keys.shape, bool)
        top_rows = np.zeros(0, np.int64)
        num_probed = 0
        num_compared = 0
        success_prob = 0.0
        while success_prob < self.hashing.success:
            probes = probe_order[
                num_probed : max(self.hashing.tables, num_probed * 3 // 2)
            ]
            probed.flat[probes], num_probed = True, num_probed + len(probes)
            candidates = (
                self._unseen_members(keys.flat[probes], seen)
                if len(probes)
                else np.flatnonzero(~seen)
            )
            seen[candidates], num_compared = True, num_compared + len(candidates)
            top_rows, scores = self._best(np.concatenate([top_rows, candidates]), query)
            if not len(probes):
                break
            if len(top_rows) == self.k:
                table_hit_probs = (
                    self._chances(margins, self._distance(query, scores[-1])) * probed
                ).sum(axis=1)
                success_prob = 1 - np.prod(1 - table_hit_probs)
        return {
            "query_id": query_id,
            "vec_ids": self.ids[top_rows],
            "scores": scores,
            "compared": num_compared,
        }


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def _clean_embeddings(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid = (
        df.select(F.col("vec_id").cast("long"), "embedding")
        .dropna()
        .filter(is_finite & is_nonzero)
    )
    return valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    config: LshConfig = LshConfig(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k`` rows by inner product, as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact, in double
    precision, and ties go to the smaller id. A query never matches its own id or a vector of another dimension.
    Null ids are dropped, as are vectors that are null, empty or zero or have a null or non-finite component.
    Duplicate ids keep only their lexicographically greatest vector. Empty input returns no rows.

    Bucket sizes are not capped. A query that runs out of probes before reaching the target success probability
    falls back to a full scan of the shard.
    """
    spark = corpus.sparkSession
    shards = max(math.ceil(corpus.count() / shard_rows), 1)
    blocks = max(
        math.ceil(queries.count() / shard_rows),
        math.ceil(spark.sparkContext.defaultParallelism / shards),
    )
    keys = ["dimensions", "shard", "block"]

    def partition_vectors(
        vectors: DataFrame, shard: Column, block: Column
    ) -> DataFrame:
        assigned = (
            _clean_embeddings(vectors)
            .withColumn("shard", shard)
            .withColumn("block", block)
        )
        return repartition_by_keys(
            assigned.withColumn("dimensions", F.size("embedding")), keys
        )

    def search(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(corpus_table):
            return pa.table({})
        index = ShardIndex(*_extract_ids_and_vectors(corpus_table), k, config)
        return pa.Table.from_pylist(
            [
                index.search(*query)
                for query in zip(*_extract_ids_and_vectors(query_table))
            ]
        )

    query_df = partition_vectors(
        queries, _explode_partition_ids(shards), _hash_partition_id(blocks)
    )
    corpus_df = partition_vectors(
        corpus, _hash_partition_id(shards), _explode_partition_ids(blocks)
    )
    results = (
        query_df.groupBy(*keys)
        .cogroup(corpus_df.groupBy(*keys))
        .applyInArrow(search, _SEARCH_RESULT_SCHEMA)
    )
    pairs = results.select(
        "query_id", F.inline(F.arrays_zip("vec_ids", "scores")).alias("vec_id", "score")
    )
    ranked = top_k(pairs, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("position").alias("rank"), "vec_id", "score")
