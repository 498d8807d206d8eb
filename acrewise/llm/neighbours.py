"""Approximate nearest neighbour search by inner product, probing an index with a dimension scan.

Each query first scans its primary shard, the one holding its nearest inverted list. The k-th best
score from that scan seeds the pruning threshold for the other probed lists, so their candidates can
be pruned immediately. Each task processes one shard and one tile of its queries, so neither side
is broadcast or collected.

The number of lists to probe depends on how clustered the vectors are, so it is tuned on the exact
neighbours of a bounded query sample. Recall is measured on a second, held-out sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acrewise.llm.arrays import (
    to_list_array,
    mix,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
)
from acrewise.llm.dimension_scan import TopKCandidates, Vectors, scan_candidates
from acrewise.llm.tables import store
from acrewise.llm.vector_index import (
    ShardLayout,
    VectorIndex,
    as_matrix,
    sample_vectors,
    unpack_segments,
    select_valid_vectors,
)
from acrewise.reporting import log

_ROUTED_QUERY_SCHEMA = "shard long, tile long, vec_id long, vector array<double>, floor double, lists array<long>"
_RESULT_SCHEMA = "vec_id long, ids array<long>, scores array<double>"
_QUERY_BATCH_SIZE = 256
_NO_PRUNING_EPSILON = 1e6


@dataclass(frozen=True)
class SearchSettings:
    """Settings that control the trade-off between recall and search cost.

    Attributes:
        coverage: Target fraction of the true neighbours contained in the probed lists.
        min_recall: If measured recall is lower, the search is rerun on all lists without pruning.
        epsilon: Safety margin for pruning in the dimension scan; larger values prune less.
        n_audited: Maximum number of queries answered by brute force, half to tune the probe count
            and half to measure recall.
        tile_queries: Approximate number of queries per task.
    """

    coverage: float = 0.96
    min_recall: float = 0.9
    epsilon: float = 2.1
    n_audited: int = 256
    tile_queries: int = 2048


@dataclass(frozen=True)
class Neighbours:
    """Result `rows` (`query_id`, `rank`, `vec_id`, `score`) with probe count and measured recall."""

    rows: DataFrame
    n_probes: int
    recall: float


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> Neighbours:
    """Find the approximate top `k` indexed vectors by inner product for each query.

    Scores are exact, computed in double precision on the original vectors, and ties are broken by
    ascending id. A vector with the same id as the query is excluded. If there are at most `k`
    candidates, all are returned. Queries (`vec_id`, `embedding`) that `build_index` would filter
    out produce no rows.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    dimension = len(index.rotation)
    n_lists = len(index.layout.centres)
    valid_queries = store(
        select_valid_vectors(queries).filter(F.size("vector") == dimension)
    )
    n_queries = valid_queries.count()
    sample_ids, sample = as_matrix(
        sample_vectors(valid_queries, n_queries, settings.n_audited), dimension
    )
    ground_truth = _brute_force(index, sample_ids, sample, k)

    ranked_lists = index.layout.lists_by_nearness(sample)
    query_idx = np.asarray(ground_truth["place"])
    list_ids = np.asarray(ground_truth["list"])
    probes_needed = np.argsort(ranked_lists, axis=1)[query_idx, list_ids] + 1
    is_tuning = query_idx % 2 == 0
    n_probes = _min_probes_for_coverage(
        probes_needed[is_tuning], query_idx[is_tuning], settings.coverage, n_lists
    )
    expected = ground_truth.filter(~is_tuning)

    for n_probes, epsilon in [
        (n_probes, settings.epsilon),
        (n_lists, _NO_PRUNING_EPSILON),
    ]:
        search = _Search(index, k, n_probes, epsilon)
        results = store(
            search.run(
                valid_queries, sample_ids, sample, n_queries / settings.tile_queries
            )
        )
        recall = _recall(results, expected)
        log.info(
            "Probing %d of %d lists gives a recall of %.3f.", n_probes, n_lists, recall
        )
        if recall >= settings.min_recall:
            break
    return Neighbours(results, n_probes, recall)


def _min_probes_for_coverage(
    probes_needed: np.ndarray, query_idx: np.ndarray, coverage: float, n_lists: int
) -> int:
    """Return the minimum probe count that reaches `coverage`, with a margin for small samples."""
    if not len(probes_needed):
        return n_lists
    adjusted_coverage = coverage + (1 - coverage) * min(
        1.0, 2 / np.sqrt(len(np.unique(query_idx)))
    )
    return int(np.quantile(probes_needed, adjusted_coverage, method="higher"))


def _recall(results: DataFrame, expected: pa.Table) -> float:
    expected_pairs = set(
        zip(expected["query_id"].to_pylist(), expected["vec_id"].to_pylist())
    )
    sample_results = results.filter(
        F.col("query_id").isin(sorted({query_id for query_id, _ in expected_pairs}))
    )
    hits = expected_pairs.intersection(
        map(tuple, sample_results.select("query_id", "vec_id").collect())
    )
    return len(hits) / len(expected_pairs) if expected_pairs else 1.0


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _brute_force(
    index: VectorIndex, query_ids: np.ndarray, query_vectors: np.ndarray, k: int
) -> pa.Table:
    """Compute the exact neighbours of a small set of queries.

    Each row includes the query's position (`place`) and the neighbour's inverted list (`list`).
    """
    centroids = index.layout.centres
    rotation = index.rotation

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(query_ids) else ():
            sorted_by_id = as_matrix(batch.sort_by("vec_id"), len(rotation))
            candidates = Vectors.rotate(*sorted_by_id, rotation)
            top_k = TopKCandidates(
                Vectors.rotate(query_ids, query_vectors, rotation), k
            )
            scores = query_vectors @ candidates.originals.T
            threshold = np.sort(scores, axis=1)[:, [-min(k + 1, len(batch))]]
            rows, columns = np.nonzero(
                scores >= threshold - 1e-9 * np.abs(scores).max()
            )
            top_k.offer(rows, candidates, columns)
            query_idx, rank = np.nonzero(top_k.scores > -np.inf)
            neighbour_vectors = candidates.originals[
                np.searchsorted(candidates.ids, top_k.ids[query_idx, rank])
            ]
            yield pa.record_batch(
                {
                    "place": query_idx,
                    "query_id": query_ids[query_idx],
                    "vec_id": top_k.ids[query_idx, rank],
                    "score": top_k.scores[query_idx, rank],
                    "list": (neighbour_vectors @ centroids.T).argmax(axis=1),
                }
            )

    schema = "place long, query_id long, vec_id long, score double, list long"
    return _select_top_k(
        index.vectors.mapInArrow(find_partition_top_k, schema), k
    ).toArrow()


@dataclass(frozen=True)
class _Search:
    index: VectorIndex
    k: int
    n_probes: int
    epsilon: float

    def run(
        self,
        queries: DataFrame,
        sample_ids: np.ndarray,
        sample: np.ndarray,
        n_tiles: float,
    ) -> DataFrame:
        """Search for `queries` (`n_tiles` tiles' worth), estimating shard load from the sample."""
        layout, k = self.index.layout, self.k
        n_cores = queries.sparkSession.sparkContext.defaultParallelism

        def search_shards(query_df: DataFrame, is_primary: bool) -> DataFrame:
            probes = _ProbeSelector(layout, self.n_probes, k, is_primary)
            _, shards, _ = probes.of(sample_ids, sample)
            queries_per_shard = np.bincount(
                shards, minlength=layout.segment_shards[-1] + 1
            )
            # Split small searches into more tiles to use all cores. Tiling does not affect results.
            tiles_per_query = max(
                n_tiles / max(1, len(sample)), n_cores / max(1, queries_per_shard.sum())
            )
            tiles = (
                np.ceil(tiles_per_query * queries_per_shard)
                .clip(min=1)
                .astype(np.int64)
            )
            return self._scan(
                query_df.mapInArrow(
                    partial(_route_queries, probes, tiles), _ROUTED_QUERY_SCHEMA
                ),
                tiles,
            )

        primary_results = store(
            search_shards(queries.withColumn("floor", F.lit(-np.inf)), is_primary=True)
        )
        threshold = F.coalesce(F.get("scores", k - 1), F.lit(-np.inf)).alias("floor")
        secondary_results = search_shards(
            queries.join(primary_results.select("vec_id", threshold), "vec_id"),
            is_primary=False,
        )
        scored = primary_results.union(secondary_results).select(
            "vec_id", F.inline(F.arrays_zip("ids", "scores"))
        )
        top_k = _select_top_k(scored.toDF("query_id", "vec_id", "score"), k)
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _scan(self, routed_queries: DataFrame, tiles: np.ndarray) -> DataFrame:
        rotation = self.index.rotation
        k = self.k
        epsilon = self.epsilon

        @F.arrow_udf("long")
        def get_tile_counts(shards: pa.Array) -> pa.Array:
            return pa.array(tiles[shards.to_numpy()])

        tile_id = F.explode(F.sequence(F.lit(0), get_tile_counts("shard") - 1))
        segments = self.index.segments.withColumn("tile", tile_id)
        cogrouped = routed_queries.groupBy("shard", "tile").cogroup(
            segments.groupBy("shard", "tile")
        )
        return cogrouped.applyInArrow(
            lambda queries, shard: _scan_tile(queries, shard, rotation, k, epsilon),
            _RESULT_SCHEMA,
        )


@dataclass(frozen=True)
class _ProbeSelector:
    """Selects the lists a query probes in its primary shard (if `at_home`) or its other shards."""

    layout: ShardLayout
    n_probes: int
    k: int
    at_home: bool

    def of(
        self, query_ids: np.ndarray, query_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the query position, shard and lists to probe for each (query, shard) pair."""
        layout = self.layout
        ranked_lists = layout.lists_by_nearness(query_vectors)
        # Probe additional lists until they contain at least k vectors besides the query itself.
        n_insufficient = (np.cumsum(layout.sizes[ranked_lists], axis=1) <= self.k).sum(
            axis=1
        )
        n_probes = np.maximum(self.n_probes, n_insufficient + 1)
        query_idx, rank = np.nonzero(
            np.arange(ranked_lists.shape[1]) < n_probes[:, None]
        )
        list_ids = ranked_lists[query_idx, rank]
        n_segments = layout.n_segments[ranked_lists[query_idx, rank]]
        shards = layout.segment_shards[
            concat_ranges(layout.first_segments[list_ids], n_segments)
        ]
        query_idx = np.repeat(query_idx, n_segments)
        list_ids = np.repeat(list_ids, n_segments)

        primary_shards = layout.segment_shards[
            layout.segment_of(query_ids, ranked_lists[:, 0])
        ]
        selected = np.flatnonzero((shards == primary_shards[query_idx]) == self.at_home)
        selected = selected[np.lexsort((shards[selected], query_idx[selected]))]
        starts, lengths = find_runs(query_idx[selected] << 32 | shards[selected])
        first_idx = selected[starts]
        return (
            query_idx[first_idx],
            shards[first_idx],
            to_list_array(list_ids[selected], lengths_to_offsets(lengths)),
        )


def _route_queries(
    probes: _ProbeSelector, tiles: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            queries = batch.slice(start, _QUERY_BATCH_SIZE)
            query_ids, query_vectors = as_matrix(
                queries, probes.layout.centres.shape[1]
            )
            query_idx, shards, list_ids = probes.of(query_ids, query_vectors)
            tile_ids = (mix(~query_ids[query_idx].view(np.uint64)) >> 1).view(
                np.int64
            ) % tiles[shards]
            query_columns = {
                name: queries[name].take(query_idx)
                for name in ("vec_id", "vector", "floor")
            }
            yield pa.record_batch(
                {"shard": shards, "tile": tile_ids, **query_columns, "lists": list_ids}
            )


def _scan_tile(
    queries: pa.Table, segments: pa.Table, rotation: np.ndarray, k: int, epsilon: float
) -> pa.Table:
    query_vectors = Vectors.rotate(*as_matrix(queries, len(rotation)), rotation)
    top_k = TopKCandidates(query_vectors, k, np.asarray(queries["floor"]))
    list_ids = np.asarray(pc.list_flatten(queries["lists"]))
    query_idx = lengths_to_row_indices(
        np.asarray(pc.list_value_length(queries["lists"]))
    )
    for list_id, candidates in unpack_segments(segments.sort_by("list")):
        scan_candidates(
            top_k, np.unique(query_idx[list_ids == list_id]), candidates, epsilon
        )
    is_filled = top_k.scores > -np.inf
    offsets = lengths_to_offsets(is_filled.sum(axis=1))
    ids = to_list_array(top_k.ids[is_filled], offsets)
    scores = to_list_array(top_k.scores[is_filled], offsets)
    return pa.table({"vec_id": query_vectors.ids, "ids": ids, "scores": scores})
