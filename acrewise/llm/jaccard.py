"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical sets are deduplicated, the rest are joined on their prefix signatures, and candidate
pairs are verified against the sets. A large cluster of near-duplicates is never expanded into all
its pairs: every set is first verified against one pivot per signature. That connects most of a
cluster, so only the pairs still in different components need checking, in tiles of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewise.llm.arrays import batch_chunks, unpack
from acrewise.llm.components import connected_components, with_component
from acrewise.llm.shingles import shingle_profiles
from acrewise.llm.signatures import prefix_signatures
from acrewise.llm.tables import build_lookup_table, store, text_or_empty, row_struct
from acrewise.operators.lookup import LookupTable

TILE_POSTINGS = 1024

_TOKENS_PER_BATCH = 2**18


@dataclass(frozen=True)
class JaccardJoin:
    """An index of a corpus's shingle sets for near-duplicate detection.

    ASCII letters are lowercased and text is split on ASCII whitespace. A document's set contains
    the distinct `n_words`-word shingles of its full text; a shorter text is a single shingle. Null
    or blank text gives the empty set and never matches, nor does a row with a null id. Rows that
    share an id are treated as one document with the matches of all their texts. The threshold is
    inclusive. Empty input gives empty results.
    """

    threshold: Fraction
    sizes: DataFrame
    members: DataFrame
    sets: LookupTable
    postings: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, n_words: int = 5, threshold: float = 0.8) -> Self:
        """Build the index from a DataFrame with `doc_id` and `text` columns."""
        if n_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]."
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        profiles = store(shingle_profiles(docs, n_words, exact_threshold))
        valid_profiles = profiles.dropna(subset=["doc_id", "digest"])
        canonical_ids = valid_profiles.groupBy("digest").agg(
            F.min("doc_id").alias("representative")
        )
        joined = build_lookup_table(canonical_ids, ["digest"]).attach(
            valid_profiles, "inner"
        )
        is_canonical = F.col("doc_id") == F.col("representative")
        distinct_sets = (
            joined.filter(is_canonical)
            .select("doc_id", "size", "shingles", "levels")
            .distinct()
        )
        sets = build_lookup_table(distinct_sets, ["doc_id"])
        members = joined.filter(~is_canonical).select("doc_id", "representative")
        return cls(
            exact_threshold,
            profiles.select("doc_id", "size"),
            members,
            sets,
            _build_postings(sets.rows, exact_threshold),
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the smallest connected id) per row."""
        assigned = with_component(self.sizes, self._components(), "doc_id")
        return assigned.toDF("doc_id", "n_shingles", "component_id")

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets: `left_id` < `right_id`, and `similarity`.

        Each set is identified by its smallest document id; `members` lists the other ids. Unlike
        `components`, the output is quadratic in the size of a near-duplicate cluster.
        """
        singletons = self.postings.withColumn("component", F.col("doc_id"))
        return self._verify(self._pairs_across(singletons))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the rows of `docs` with the smallest id in each component, preserving all columns.

        If several rows have that id and the same text, only one is kept.
        """
        text_key = F.xxhash64(text_or_empty()).alias("text_key")
        rows = docs.select(row_struct(), F.col("doc_id").cast("long"), text_key)
        assigned = with_component(rows, self._components(), "doc_id")
        canonical = assigned.filter(F.col("component").eqNullSafe(F.col("doc_id")))
        counts = self.sizes.groupBy("doc_id").count().filter(F.col("count") > 1)
        duplicate_ids = build_lookup_table(counts, ["doc_id"])
        if not duplicate_ids.n_bytes:
            return canonical.select("row.*")
        canonical = duplicate_ids.attach(canonical)
        deduplicated = canonical.filter(F.col("count") > 1).dropDuplicates(
            ["doc_id", "text_key"]
        )
        return (
            canonical.filter(F.col("count").isNull())
            .union(deduplicated)
            .select("row.*")
        )

    def _components(self) -> LookupTable:
        pivot_pairs = self.postings.filter(F.col("pivot").isNotNull()).select(
            "doc_id", "pivot"
        )
        pivot_components = connected_components(
            store(self._verify(pivot_pairs).drop("similarity"))
        )
        assigned = store(with_component(self.postings, pivot_components, "doc_id"))
        cross_edges = store(
            self._verify(self._pairs_across(assigned)).drop("similarity")
        )
        # Replace each endpoint with its known component, which saves most further iterations.
        edges = cross_edges.union(self.members)
        for id_col in edges.columns:
            edges = (
                with_component(edges, pivot_components, id_col)
                .drop(id_col)
                .withColumnRenamed("component", id_col)
            )
        return connected_components(store(pivot_components.rows.union(edges)))

    def _pairs_across(self, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs that share a signature but belong to different components.

        At least one side of each pair is outside the signature's largest component.
        """
        component_counts = postings.groupBy("signature", "component").count()
        tile_grids = component_counts.groupBy("signature").agg(
            F.max_by("component", "count").alias("largest"),
            F.ceil(F.sum("count") / TILE_POSTINGS).alias("n_rows"),
            F.ceil((F.sum("count") - F.max("count")) / TILE_POSTINGS).alias(
                "n_columns"
            ),
        )
        postings = build_lookup_table(
            tile_grids.filter("n_columns > 0"), ["signature"]
        ).attach(postings, "inner")

        def assign_tiles(
            df: DataFrame, alias: str, hash_axis: str, explode_axis: str
        ) -> DataFrame:
            return df.select(
                "signature",
                F.pmod(F.xxhash64("doc_id"), F.col(f"n_{hash_axis}s")).alias(hash_axis),
                F.explode(F.sequence(F.lit(0), F.col(f"n_{explode_axis}s") - 1)).alias(
                    explode_axis
                ),
                F.struct("doc_id", "size", "reach", "component", "largest").alias(
                    alias
                ),
            )

        outside_largest = postings.filter(F.col("component") != F.col("largest"))
        pairs = assign_tiles(postings, "a", "row", "column").join(
            assign_tiles(outside_largest, "b", "column", "row"),
            ["signature", "row", "column"],
        )
        a, b = F.col("a"), F.col("b")
        is_canonical_pair = (a.component == a.largest) | (a.component < b.component)
        may_match = _meets_threshold(
            F.least(a.reach, b.reach), a["size"], b["size"], self.threshold
        )
        ids = a.doc_id, b.doc_id
        return pairs.filter(is_canonical_pair & may_match).select(
            F.least(*ids), F.greatest(*ids)
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        # Materialize the pairs: a join too large to broadcast rescans its input to find hot keys.
        pairs = store(candidates.toDF("left_id", "right_id").distinct())
        # Shingle sets are as large as their texts, so only join those used by a candidate pair.
        doc_ids = (
            pairs.select("left_id")
            .union(pairs.select("right_id"))
            .toDF("doc_id")
            .distinct()
        )
        sets = build_lookup_table(
            build_lookup_table(doc_ids, ["doc_id"]).attach(self.sets.rows, "inner"),
            ["doc_id"],
        )
        for side in ("left", "right"):
            prefixed_cols = (
                F.col(name).alias(f"{side}_{name}") for name in ("size", "shingles")
            )
            keyed = pairs.withColumn("doc_id", F.col(f"{side}_id"))
            pairs = sets.select(*prefixed_cols).attach(keyed, "inner")
        overlap = F.size(F.array_intersect("left_shingles", "right_shingles")).cast(
            "long"
        )
        left_size = F.col("left_size")
        right_size = F.col("right_size")
        return pairs.filter(
            _meets_threshold(overlap, left_size, right_size, self.threshold)
        ).select(
            "left_id",
            "right_id",
            (overlap / (left_size + right_size - overlap)).alias("similarity"),
        )


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    union_size = size + other_size - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the inverted index, keeping postings that may match another with the same signature.

    A signature's pivot is the set with the fewest tokens preceding the signature, and so the one
    closest to what the sets with that signature have in common. The `pivot` column is set only for
    other postings that may match the pivot.
    """
    schema = "signature long, doc_id long, size long, reach long"
    postings = store(sets.mapInArrow(partial(_generate_signatures, threshold), schema))
    size, max_overlap = F.col("size"), F.col("reach")
    pivot_rank = F.shiftleft(size - max_overlap, 32) + F.hash("doc_id")
    # The smaller set of a matching pair must also pass the overlap bound for a set of its own size.
    signature_stats = postings.groupBy("signature").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        F.min(F.when(_meets_threshold(max_overlap, size, size, threshold), size)).alias(
            "least_size"
        ),
        F.min_by("doc_id", pivot_rank).alias("pivot"),
        F.min_by(size, pivot_rank).alias("pivot_size"),
        F.min_by(max_overlap, pivot_rank).alias("pivot_reach"),
    )
    shared_signatures = signature_stats.filter(
        "is_shared AND least_size IS NOT NULL"
    ).drop("is_shared")
    may_match = _meets_threshold(
        F.least(max_overlap, "pivot_reach"), size, F.col("pivot_size"), threshold
    )
    pivot = F.when(may_match & (F.col("pivot") != F.col("doc_id")), F.col("pivot"))
    return store(
        build_lookup_table(shared_signatures, ["signature"])
        .attach(postings, "inner")
        .filter(_meets_threshold(max_overlap, size, F.col("least_size"), threshold))
        .select(*postings.columns, pivot.alias("pivot"))
    )


def _generate_signatures(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in batch_chunks(batches, "levels", _TOKENS_PER_BATCH):
        levels, offsets = unpack(chunk["levels"], np.uint8)
        tokens = chunk["shingles"].flatten().to_numpy()
        sizes = chunk["size"].to_numpy()
        signatures, row_indices, max_overlaps = prefix_signatures(
            tokens, levels, np.diff(offsets), sizes, threshold
        )
        yield pa.record_batch(
            {
                "signature": signatures,
                "doc_id": chunk["doc_id"].take(row_indices),
                "size": sizes[row_indices],
                "reach": max_overlaps,
            }
        )
