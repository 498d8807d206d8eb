"""Mixing sources to target weights by thresholds on a hash of each document.

A source's target is some whole passes over it and a part of one more. That part is the documents
whose hash lies below a threshold. Histograms of words by source and hash bucket locate it, each
refining only the bucket in which the one before crossed the budget. No document is sorted or
shuffled, and all of it is built-in expressions.

All budgets cut the same hash, so their mixes nest: a larger budget takes everything that a
smaller one takes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acrewise.llm.tables import build_lookup_table, store, text_or_empty, row_struct
from acrewise.operators.lookup import LookupTable
from acrewise.operators.ordering import number_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_BITS = 60
_BUCKET_BITS = 12
_QUOTA_COLUMNS = ("source", "budget", "source_size", "target", "passes")


@dataclass(frozen=True)
class MixPlan:
    """The sizes and hashes of a corpus, and each source's threshold under each budget."""

    measured: DataFrame
    thresholds: LookupTable
    budgets: tuple[float, ...]
    seed: int

    def ledger(self, budget: float) -> DataFrame:
        """Per row of the corpus: its size, its source's size and target, and what is taken."""
        taken = (F.col("copies") * F.col("size")).alias("taken")
        return self._with_copies(self.measured, budget).select(
            "doc_id", "size", "source_size", "target", taken, "source", "copies"
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """The mixed corpus: every row of `docs`, with all its columns, as often as it is taken."""
        rows = docs.select(
            row_struct(), F.col("source").cast("string"), _sampling_hash(self.seed)
        )
        copy = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        return self._with_copies(rows, budget).select("row", copy).select("row.*")

    def _with_copies(self, rows: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets}, not {budget}."
            )
        chosen = self.thresholds.rows.filter(F.col("budget") == budget)
        rows = replace(self.thresholds, rows=chosen).attach(
            rows, "inner", match_nulls=True
        )
        in_last_pass = F.col("draw") < F.col("threshold")
        return rows.withColumn("copies", F.col("passes") + in_last_pass.cast("long"))


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budgets: Sequence[float] = (1.0,),
    max_passes: float = 2.0,
    seed: int = 0,
) -> MixPlan:
    """Find the thresholds that give every source its share of each budget.

    Sizes are counted in words. Whole documents are taken, so a source misses its target by at
    most half of the document on the threshold. Rows with the same `doc_id` and `text` have one
    hash and are taken or left together. A null source is a source like any other, a null id is
    allowed, and a null or empty text has size 0. A source without words, or of weight 0, has
    target 0 and none of it is taken. An empty table gives an empty mix.

    Args:
        docs: Rows with `doc_id`, `text` and `source`.
        weights: A weight per source (0 for those not named), or weights that are dealt out in
            turn to the sources in code point order, null last.
        budgets: Sizes of the mixes, as multiples of the size of `docs`.
        max_passes: No target exceeds this multiple of its source's size. The excess is shared
            among the other sources by weight.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not budgets or min(*values, *budgets, max_passes) < 0:
        raise ValueError(
            "Give at least one weight and one budget, and nothing negative."
        )
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    measured = store(
        docs.select(
            "doc_id", F.col("source").cast("string"), size, _sampling_hash(seed)
        )
    )
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = store(_assign_weights(sizes, weights))
    quotas = reduce(
        DataFrame.union, (_compute_quotas(sources, b, max_passes) for b in set(budgets))
    )
    return MixPlan(
        measured,
        build_lookup_table(_find_thresholds(measured, quotas), ["source"]),
        tuple(budgets),
        seed,
    )


def _sampling_hash(seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), text_or_empty())
    return F.shiftrightunsigned(hashed, 64 - _HASH_BITS).alias("draw")


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named = (
            F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*named, F.lit(0.0)))
    ranked = number_rows(sources, [F.col("source").asc_nulls_last()], "rank", start=0)
    turn = (F.col("rank") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[turn]
    )


def _compute_quotas(sources: DataFrame, budget: float, max_passes: float) -> DataFrame:
    """Each source's target, as whole `passes` and the words that it will `need` from one more."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_passes)
    words_per_weight, n_capped = 0.0, None
    while True:
        capped = cap <= weight * words_per_weight
        now_capped, words_left, weight_left = sources.agg(
            F.count_if(capped),
            F.sum(size) * float(budget)
            - F.sum(F.when(capped, size).otherwise(0)) * max_passes,
            F.sum(F.when(~capped, weight)),
        ).first()
        if now_capped == n_capped or not weight_left:
            break
        words_per_weight = max(words_per_weight, words_left / weight_left)
        n_capped = now_capped
    target = F.least(cap, weight * words_per_weight)
    passes = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    columns = {"budget": F.lit(float(budget)), "target": target, "passes": passes}
    return sources.withColumns(columns).select(
        *_QUOTA_COLUMNS, (target - passes * size).alias("need")
    )


def _find_thresholds(measured: DataFrame, quotas: DataFrame) -> DataFrame:
    """Narrow each quota's boundary bucket, a `prefix` of the hash, until it holds one hash."""
    need = F.col("need")
    words = F.col("words")
    draw = F.col("draw")
    settled = [
        quotas.filter(need <= 0).select(
            *_QUOTA_COLUMNS, F.lit(0).cast("long").alias("threshold")
        )
    ]
    searched = build_lookup_table(
        quotas.filter(need > 0).withColumn("prefix", F.lit(0)), ["source"]
    )
    before = (
        F.sum(words).over(Window.partitionBy("source", "budget").orderBy("prefix"))
        - words
    )
    is_single = F.col("first") == F.col("last")
    nearest = F.col("first") + (2 * need >= words).cast("long")

    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram = (
            searched.attach(measured, "inner", match_nulls=True)
            .filter(F.shiftright(draw, shift + _BUCKET_BITS) == F.col("prefix"))
            .groupBy(*_QUOTA_COLUMNS, need, F.shiftright(draw, shift).alias("prefix"))
            .agg(
                F.sum("size").alias("words"),
                F.min(draw).alias("first"),
                F.max(draw).alias("last"),
            )
        )
        crossing = histogram.withColumn("need", need - before).filter(
            (need > 0) & (need <= words)
        )
        found = build_lookup_table(crossing, ["source"])
        settled.append(found.rows.filter(is_single).select(*_QUOTA_COLUMNS, nearest))
        searched = replace(found, rows=found.rows.filter(~is_single))
        if searched.rows.isEmpty():
            break
    return reduce(DataFrame.union, settled)
