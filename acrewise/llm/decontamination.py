"""Finding benchmark passages in training documents by winnowing.

Of every w consecutive k-gram hashes of a text, winnowing keeps the smallest. Two texts that share
w + k - 1 words therefore keep the same k-gram at the same place in that span (Schleimer, Wilkerson
and Aiken, 2003). The kept fingerprints of documents and benchmark items are joined, and each hit
is extended over the words themselves. So no shared window is missed, and no hash collision is
reported. All of it is built-in expressions.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewise.llm.tables import build_lookup_table, text_or_empty, row_struct
from acrewise.operators.lookup import LookupTable

# A word is ASCII letters and digits, and anything beyond ASCII. The separators are listed one by
# one: Java looks those up in a table, but tries ranges in turn, which is ten times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

_POSITION_BITS = 31
_BLOOM_FILTER_MAX_LONGS = 2**20
_SPANS_TYPE = "array<struct<start:int,stop:int>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Tell for every row of `docs` which of its words also stand in a benchmark item.

    A to Z are folded to lower case, and ASCII punctuation and white space separate words. A
    window is `window` consecutive words of an item, or the whole of a shorter item. A document's
    word is hit if it lies in an occurrence of any window.

    Null and empty texts have no words and hit nothing, on either side. Repeated documents each
    get their row, null ids included. An item id counts once however often it is listed; items
    with a null id hit words but are not listed. An empty benchmark hits nothing.

    Args:
        docs: Rows with `doc_id` and `text`.
        benchmark: Rows with `item_id` and `text`.

    Returns:
        `doc_id`, `n_words`, `n_hit`, `spans` (the longest runs of hit words, from `start` to before
        `stop`, counted from 0) and the sorted `item_ids` of the windows that occur.
    """
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    counted = docs.select("doc_id", _text_hash(), n_words.alias("n_words"))
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    n_hit = F.aggregate(
        spans, F.lit(0).cast("long"), lambda n, span: n + span.stop - span.start
    )
    return (
        _find_matches(docs, benchmark, window)
        .attach(counted, match_nulls=True)
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            spans.alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """The rows of `docs`, with all their columns, in which `find_contamination` finds nothing."""
    hits = _find_matches(docs, benchmark, window).select(F.lit(True).alias("is_hit"))
    marked = hits.attach(
        docs.select(row_struct(), "doc_id", _text_hash()), match_nulls=True
    )
    return marked.filter(F.col("is_hit").isNull()).select("row.*")


def _text_hash() -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def _tokenize_text() -> Column:
    folded = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(folded, F.lit(WORD_PATTERN), 0).alias("words")


def _find_matches(docs: DataFrame, benchmark: DataFrame, window: int) -> LookupTable:
    """The `spans` and `item_ids` of the contaminated documents."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    index, guarantees = _index_items(benchmark, window)
    prints = _winnow_fingerprints(
        docs.select("doc_id", _text_hash(), _tokenize_text()), guarantees
    )
    suspects = _apply_bloom_filter(prints, index.rows).select(
        "doc_id", "text_key", "fingerprint", "place", *_context_words("doc", window)
    )
    start = F.col("place") - _common_prefix_length("doc_before", "item_before")
    stop = F.col("place") + _common_prefix_length("doc_onward", "item_onward")
    shared = (
        index.attach(suspects, "inner")
        .withColumns({"start": start, "stop": stop})
        .filter(F.col("stop") - F.col("start") >= F.col("window"))
    )
    per_document = shared.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return build_lookup_table(_merge_spans(per_document), ["doc_id", "text_key"])


def _index_items(benchmark: DataFrame, window: int) -> tuple[LookupTable, list[int]]:
    """The items' fingerprints, and the span lengths that winnowing has to guarantee for them.

    An item shorter than a window needs a shorter guarantee, and each guarantee costs a pass over
    the documents' words. They are therefore lowered to powers of two, of which few are in use.
    """
    items = benchmark.select("item_id", _tokenize_text()).filter(F.size("words") > 0)
    items = items.withColumn("window", F.least(F.size("words"), F.lit(window)))
    lengths = [row.window for row in items.select("window").distinct().collect()]
    by_guarantee: dict[int, list[int]] = {}
    for length in sorted(lengths) or [window]:
        guarantee = length if length == window else 1 << length.bit_length() - 1
        by_guarantee.setdefault(guarantee, []).append(length)

    prints = None
    for guarantee, served in by_guarantee.items():
        part = _winnow_fingerprints(
            items.filter(F.col("window").isin(served)), [guarantee]
        )
        prints = part if prints is None else prints.union(part)
    entries = prints.select(
        "fingerprint", "item_id", "window", *_context_words("item", window)
    )
    return build_lookup_table(entries.distinct(), ["fingerprint"]), list(by_guarantee)


def _winnow_fingerprints(texts: DataFrame, guarantees: Sequence[int]) -> DataFrame:
    """Repeat each row with the `fingerprint` and `place` of every k-gram that winnowing keeps."""
    grams, minima = {}, []
    for guarantee in guarantees:
        k = min(guarantee, max(3, guarantee // 2))
        grams[f"grams{k}"] = _positional_hashes(F.col("words"), k)
        minima.append(_window_minima(F.col(f"grams{k}"), guarantee - k + 1))
    # A plain explode would get a filter on the array's size, which would hash every text twice.
    kept = texts.withColumns(grams).select(
        *texts.columns, F.array_distinct(F.concat(*minima)).alias("kept")
    )
    picks = kept.select(*texts.columns, F.explode_outer("kept").alias("pick"))
    return picks.select(
        *texts.columns,
        F.shiftrightunsigned("pick", _POSITION_BITS).alias("fingerprint"),
        F.col("pick").bitwiseAND(2**_POSITION_BITS - 1).cast("int").alias("place"),
    )


def _positional_hashes(words: Column, k: int) -> Column:
    """Each k-gram's hash with its place in the low bits, so that a minimum knows where it is."""

    def placed(_: Column, place: Column) -> Column:
        hashed = F.xxhash64(*(F.get(words, place + lag) for lag in range(k)))
        return hashed.bitwiseAND(-(2**_POSITION_BITS)).bitwiseOR(place.cast("long"))

    return F.transform(_drop_last(words, k - 1), placed)


def _window_minima(hashes: Column, width: int) -> Column:
    if width == 1:
        return hashes
    return F.transform(
        _drop_last(hashes, width - 1),
        lambda first, at: F.least(
            first, *(F.get(hashes, at + lag) for lag in range(1, width))
        ),
    )


def _drop_last(values: Column, n: int) -> Column:
    return F.slice(values, 1, F.greatest(F.size(values) - n, F.lit(0)))


def _apply_bloom_filter(prints: DataFrame, index: DataFrame) -> DataFrame:
    """Drop nearly all fingerprints that no item has, by a Bloom filter of at most 2**20 longs.

    Even a benchmark too large to broadcast then costs no shuffle of the corpus.
    """
    cell = (F.shiftright("fingerprint", 12) % _BLOOM_FILTER_MAX_LONGS).alias("cell")
    bits = F.expr(
        "(1L << int(fingerprint & 63)) | (1L << int((fingerprint >> 6) & 63))"
    )
    sieve = index.groupBy(cell).agg(F.bit_or(bits).alias("set_bits"))
    probed = prints.select("*", cell).join(F.broadcast(sieve), "cell")
    return probed.filter(F.col("set_bits").bitwiseAND(bits) == bits)


def _context_words(side: str, window: int) -> list[Column]:
    """The words that a window through `place` can reach, outward from it; null beyond the text."""
    before = (F.get("words", F.col("place") - lag) for lag in range(1, window + 1))
    onward = (F.get("words", F.col("place") + lag) for lag in range(window))
    return [
        F.array(*before).alias(f"{side}_before"),
        F.array(*onward).alias(f"{side}_onward"),
    ]


def _common_prefix_length(left: str, right: str) -> Column:
    agree = F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return (F.array_position(F.array_append(agree, False), False) - 1).cast("int")


def _merge_spans(hits: DataFrame) -> DataFrame:
    """Replace each row's overlapping `spans` with the longest runs that they cover."""
    covered = F.flatten(
        F.transform("spans", lambda span: F.sequence(span.start, span.stop - 1))
    )
    places = F.col("places")
    nexts = F.transform("places", lambda place: place + 1)
    borders = F.arrays_zip(F.array_except(places, nexts), F.array_except(nexts, places))
    return (
        hits.withColumn("places", F.sort_array(F.array_distinct(covered)))
        .withColumn("spans", borders.cast(_SPANS_TYPE))
        .drop("places")
    )
