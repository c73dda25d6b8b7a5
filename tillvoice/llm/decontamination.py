"""Detect benchmark contamination in documents, using only Spark expressions.

Items are bucketed into size classes, and every document is split into sliding windows of each class's size. A window
is a candidate if its SimHash is within a Hamming radius of an item window's, and an index of fingerprint blocks finds
every such pair. The item-sized passage around each candidate is then compared with the item exactly.

Each item is indexed at every offset and is long enough to contain a full window wherever it starts, so an exact copy
always aligns with a document window and is found. An edit can push all of a copy's windows outside the radius, so each
item is also indexed by anchors: enough of its rarest shingles that no passage can reach the similarity threshold
without one. Anchors are matched exactly at every word position, so they also cover items that fit no size class. The
corpus is only scanned; only candidate passages are shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.llm import simhash
from tillvoice.llm.corpus import filter_by_keys, index_range, text_or_empty
from tillvoice.operators.skew import lookup_join, salted_lookup_join
from tillvoice.sources.scratch import materialize

# Kana and Han characters. These scripts do not separate words with spaces, so each character counts as a word.
UNSPACED_SCRIPT_CHARS = r"぀-ヿ㐀-鿿豈-﫿ｦ-ﾟ\x{20000}-\x{3FFFF}"
WORD_PATTERN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPT_CHARS}]]]+|[\p{{L}}\p{{M}}\p{{N}}]"
# Words of up to this many bytes, such as "the", are so common that they would make all window fingerprints similar.
# They are hashed as a bigram with the next word instead.
SHORT_WORD_BYTES = 3
# Size classes, mapping window width to stride. Longer items have more windows.
STRIDE_BY_WIDTH = {3: 3, 6: 3, 9: 3, 12: 3, 15: 6, 24: 6, 33: 9, 48: 12}
MAX_INDEX_ROWS = 4_000_000
WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class OverlapConfig:
    """Settings that determine when a passage matches a benchmark item.

    Similarity is the weighted fraction of the item's shingles found in the passage. Shingles are weighted by inverse
    item frequency, so boilerplate shared across a benchmark does not cause false positives.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 7


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id, row_key, item_id, similarity`` and the passage's ``first_word`` for each document-item match.

    Words are lowercased runs of letters and digits, or single Chinese and Japanese characters, so matching ignores
    case, punctuation and layout. Ties between passages go to the narrowest, then the earliest. An item shorter than a
    shingle must appear in full. Texts without words never match. Null ids are reported as null, duplicate rows are
    reported once, and other columns are ignored.
    """
    items = materialize(_prepare_items(benchmark, config))
    shingles = materialize(_weighted_shingles(items, config))
    simhash_passages = find_candidate_passages(
        documents, materialize(fingerprint_item_windows(items)), config.radius
    )
    passages = simhash_passages.union(
        find_anchored_passages(
            documents, materialize(_select_anchors(shingles, config))
        )
    )
    passage_counts = passages.groupBy("item").agg(F.count("*").alias("copies"))
    scored = salted_lookup_join(
        passages, _group_by_weight(shingles), ["item"], passage_counts
    ).select(
        "doc_id",
        "row_key",
        "item_id",
        "margin",
        "first_word",
        _similarity(
            _hash_shingles(F.col("passage"), F.col("width")), F.col("weights")
        ).alias("similarity"),
    )
    best_passage = F.min(
        F.struct(
            (-F.col("similarity")).alias("rank"), "margin", "first_word", "similarity"
        )
    ).alias("best")
    matches = scored.groupBy("doc_id", "row_key", "item_id").agg(best_passage)
    matches = matches.select(
        "doc_id", "row_key", "item_id", "best.similarity", "best.first_word"
    )
    return matches.filter(F.col("similarity") >= config.min_similarity)


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, number of matched items and maximum ``similarity``.

    Rows with the same ``doc_id`` get the same result.
    """
    matches = find_contamination(documents, benchmark, config)
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return lookup_join(documents.select("doc_id"), match_stats, ["doc_id"]).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns. Each row is evaluated on its own text."""
    contaminated_keys = materialize(
        find_contamination(documents, benchmark, config).select("row_key")
    )
    return filter_by_keys(documents, _row_key(), contaminated_keys, keep=False)


def fingerprint_item_windows(items: DataFrame) -> DataFrame:
    """Compute ``item_fingerprint`` at every ``offset`` of each ``item`` from its ``words``, ``voters`` and ``size``."""
    shifted = items.withColumn("shift", F.explode(index_range(F.col("size.stride"))))
    shifted_features = F.slice("voters", F.col("shift") + 1, F.size("voters"))
    windows = simhash.window_fingerprints(
        shifted.withColumn("rest", shifted_features), "rest", F.array("size")
    )
    return windows.select(
        "item",
        "width",
        F.size("words").alias("item_words"),
        (F.col("shift") + F.col("start")).alias("offset"),
        F.col("fingerprint").alias("item_fingerprint"),
    )


def join_within_hamming_radius(
    doc_windows: DataFrame, item_windows: DataFrame, radius: int
) -> DataFrame:
    """Join document windows to all same-width item windows within ``radius`` bits, with one row per matching block."""
    blocks = item_windows.withColumn(
        "key", F.explode(simhash.block_keys(F.col("item_fingerprint"), F.col("width")))
    )
    with_flip_masks = blocks.withColumn(
        "flip", F.explode(F.lit(simhash.block_flip_masks(radius)))
    )
    index = with_flip_masks.withColumn(
        "key", F.col("key").bitwiseXOR(F.col("flip"))
    ).drop("flip", "width")
    probes = doc_windows.withColumn(
        "key", F.explode(simhash.block_keys(F.col("fingerprint"), F.col("width")))
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    return probes.join(F.broadcast(index), "key").filter(distance <= radius)


def find_candidate_passages(
    documents: DataFrame, item_windows: DataFrame, radius: int
) -> DataFrame:
    """Return each distinct document ``passage`` with a SimHash match to an ``item`` window, and its ``first_word``.

    The index is broadcast. If it would exceed ``MAX_INDEX_ROWS``, it is chunked and the corpus is scanned per chunk.
    """
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    index_rows = (
        sum(counts_by_width.values())
        * simhash.BLOCKS
        * len(simhash.block_flip_masks(radius))
    )
    num_chunks = max(1, math.ceil(index_rows / MAX_INDEX_ROWS))

    size_classes = F.array(*map(_size_class, sorted(counts_by_width))).cast(
        "array<struct<width:int,stride:int>>"
    )
    doc_windows = simhash.window_fingerprints(
        _tokenize_documents(documents).withColumn("voters", _simhash_features()),
        "voters",
        size_classes,
    )

    def search_chunk(chunk_id: int) -> DataFrame:
        return _extract_passages(
            join_within_hamming_radius(
                doc_windows,
                _select_index_chunk(item_windows, chunk_id, num_chunks),
                radius,
            ),
            _passage_margin(),
        )

    return reduce(lambda acc, df: acc.union(df), map(search_chunk, range(num_chunks)))


def find_anchored_passages(documents: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return each distinct document ``passage`` around an anchor of an ``item``, and its ``first_word``.

    An anchor does not show where a copy was edited, so its passage spans every item-sized passage that contains it.
    Anchors are broadcast in chunks of about ``MAX_INDEX_ROWS`` rows, and the corpus is scanned once per chunk.
    """
    counts_by_width = dict(anchors.groupBy("width").count().collect())
    num_chunks = max(1, math.ceil(sum(counts_by_width.values()) / MAX_INDEX_ROWS))

    with_widths = _tokenize_documents(documents).withColumn(
        "width", F.explode(F.lit(sorted(counts_by_width)).cast("array<int>"))
    )
    doc_windows = with_widths.withColumn(
        "start", F.explode(index_range(F.size("words") - F.col("width") + 1))
    )
    probes = doc_windows.withColumn(
        "shingle", _hash_shingle(F.col("words"), F.col("start"), F.col("width"))
    ).drop("width")

    def search_chunk(chunk_id: int) -> DataFrame:
        matches = probes.join(
            F.broadcast(_select_index_chunk(anchors, chunk_id, num_chunks)), "shingle"
        )
        return _extract_passages(matches, F.col("item_words") + 2 * _passage_margin())

    return reduce(lambda acc, df: acc.union(df), map(search_chunk, range(num_chunks)))


def _tokenize_documents(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id", _row_key().alias("row_key"), _tokenize().alias("words")
    )


def _select_index_chunk(index: DataFrame, chunk_id: int, num_chunks: int) -> DataFrame:
    return index.filter(
        F.pmod(F.xxhash64("item", "offset"), F.lit(num_chunks)) == chunk_id
    )


def _passage_margin() -> Column:
    """Return the padding on each side of an item-sized passage, which allows for words inserted into a copy."""
    return F.ceil(F.col("item_words") / 10).cast("int")


def _extract_passages(matches: DataFrame, margin: Column) -> DataFrame:
    """Align each item's ``offset`` with the document's ``start`` and materialize the passage, padded by ``margin``."""
    aligned_start = F.col("start") - F.col("offset")
    passage = F.slice(
        "words",
        F.greatest(aligned_start - margin, F.lit(0)) + 1,
        F.col("item_words") + 2 * margin,
    )
    by_passage = matches.groupBy(
        "doc_id", "row_key", "item", margin.alias("margin"), passage.alias("passage")
    )
    return materialize(
        by_passage.agg(F.min(F.greatest(aligned_start, F.lit(0))).alias("first_word"))
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


def _is_short(word: Column) -> Column:
    return F.octet_length(word) <= SHORT_WORD_BYTES


def _simhash_features() -> Column:
    """Return the SimHash feature hash for each element of ``words``."""
    return F.transform(
        "words",
        lambda word, index: F.xxhash64(
            word, F.when(_is_short(word), F.get("words", index + 1))
        ),
    )


def _size_class(width: int) -> Column:
    return F.struct(
        F.lit(width).alias("width"), F.lit(STRIDE_BY_WIDTH[width]).alias("stride")
    )


def _prepare_items(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Deduplicate items and assign each the largest ``size`` class in which any copy covers a full window, or null."""
    items = benchmark.select("item_id", _tokenize().alias("words")).distinct()
    # Exclude a short last word: in a document it would be hashed with whichever word follows the copy.
    length = F.size("words") - F.when(
        _is_short(F.try_element_at("words", F.lit(-1))), 1
    ).otherwise(0)
    eligible_classes = (
        F.when(length >= width + stride - 1, _size_class(width))
        for width, stride in STRIDE_BY_WIDTH.items()
    )
    with_size_class = items.withColumns(
        {
            "item": F.xxhash64("item_id", "words"),
            "voters": F.slice(_simhash_features(), 1, length),
            "size": F.greatest(*eligible_classes),
        }
    )
    return with_size_class.filter(F.size("words") > 0)


def _hash_shingle(words: Column, start: Column, width: Column) -> Column:
    return F.xxhash64(F.slice(words, start + 1, width))


def _hash_shingles(words: Column, width: Column) -> Column:
    return F.transform(
        index_range(F.size(words) - width + 1),
        lambda start: _hash_shingle(words, start, width),
    )


def _weighted_shingles(items: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each item's distinct shingles with their ``width`` and first ``offset``. A short item is one shingle.

    ``weight`` is the inverse item frequency, scaled to an integer so that sums are exact.
    """
    width = F.least(F.size("words"), F.lit(config.shingle_words))
    with_widths = items.withColumns({"item_words": F.size("words"), "width": width})
    keys = ["item", "item_id", "item_words", "width"]
    exploded = with_widths.select(
        *keys,
        F.posexplode(_hash_shingles(F.col("words"), F.col("width"))).alias(
            "offset", "shingle"
        ),
    )
    shingles = exploded.groupBy(*keys, "shingle").agg(F.min("offset").alias("offset"))
    weight = F.ceil(WEIGHT_SCALE * F.log1p(items.count() / F.count("*")))
    return lookup_join(
        shingles, shingles.groupBy("shingle").agg(weight.alias("weight")), ["shingle"]
    )


def _select_anchors(shingles: DataFrame, config: OverlapConfig) -> DataFrame:
    """Select each item's shingles except the lowest-weight ones, whose combined share is below ``min_similarity``."""
    by_item = Window.partitionBy("item")
    cumulative_share = F.sum("weight").over(
        by_item.orderBy("weight", "shingle")
    ) / F.sum("weight").over(by_item)
    anchors = shingles.withColumn("share", cumulative_share).filter(
        F.col("share") >= config.min_similarity
    )
    return anchors.select("item", "item_words", "width", "offset", "shingle")


def _group_by_weight(shingles: DataFrame) -> DataFrame:
    keys = ["item", "item_id", "width"]
    by_weight = shingles.groupBy(*keys, "weight").agg(
        F.collect_list("shingle").alias("shingles")
    )
    return by_weight.groupBy(*keys).agg(
        F.collect_list(F.struct("weight", "shingles")).alias("weights")
    )


def _similarity(shingles: Column, weights: Column) -> Column:
    def sum_weights(count_fn: Callable[[Column], Column]) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(
            weights,
            zero,
            lambda acc, entry: acc + entry.weight * count_fn(entry.shingles),
        )

    def sum_matched_weights(passage_shingles: Column) -> Column:
        return sum_weights(
            lambda item_shingles: F.size(
                F.array_intersect(passage_shingles, item_shingles)
            )
        )

    # Bind the shingles to a lambda variable so they are evaluated once rather than once per weight.
    return F.transform(F.array(shingles), sum_matched_weights)[0] / sum_weights(F.size)
