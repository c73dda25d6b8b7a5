"""Seeded global shuffle of a corpus into equal-sized shards, using only native Spark expressions.

The first pass assigns documents by seeded hash to buckets that fit in task memory. The second applies a Fisher-Yates
shuffle to each bucket and writes it. Concatenating the buckets gives a random permutation of the corpus, which is split
into shards whose document counts differ by at most one. Document text crosses the network once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.llm.corpus import index_range, text_or_empty
from tillvoice.operators.skew import running_total
from tillvoice.sources.scratch import materialize

ID_BYTES = 8
MIN_BUCKETS = 256
ROWS_PER_BUCKET = 50_000
# In a bucket of n rows, a row is swapped up to about ln(n) times. The probability of reaching this limit is below
# 1e-16 for any bucket.
MAX_MOVES = 64


def record_size() -> Column:
    """Return the size in bytes of a document's UTF-8 text plus its id."""
    return F.octet_length(text_or_empty()).cast("long") + ID_BYTES


def shuffle_into_shards(
    documents: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot`` within that shard, both zero-based and contiguous.

    The order depends on the data, ``seed`` and ``bucket_bytes``, not on partitioning or task retries. Every row is
    assigned a position, including duplicates and rows with a null id or text. With fewer rows than shards, some shards
    are empty. Existing ``shard`` and ``slot`` columns are replaced; all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_rows, total_bytes = documents.agg(
        F.count("*"), F.zeroifnull(F.sum(record_size()))
    ).first()
    num_buckets = max(
        MIN_BUCKETS,
        math.ceil(total_bytes / bucket_bytes),
        math.ceil(num_rows / ROWS_PER_BUCKET),
    )
    records_df = documents.drop("shard", "slot").select(F.struct("*").alias("record"))

    bucketed_df, sizes_df = _assign_buckets(
        records_df.withColumn("identity", F.col("record.doc_id")), num_buckets, seed
    )
    if not sizes_df.filter(F.col("count") > 2 * num_rows / num_buckets + 100).isEmpty():
        bucketed_df, sizes_df = _assign_buckets(
            _disambiguate_duplicate_ids(records_df), num_buckets, seed
        )
    permutations_df = fisher_yates(
        running_total(sizes_df, [], "bucket", "count"), seed
    ).select(
        "bucket",
        "places",
        (F.col("running_total") - F.col("count")).alias("rows_before"),
    )

    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy("bucket").orderBy("draw", _content_hash())
        )
        - 1
    )
    joined_df = bucketed_df.withColumn("arrival", index_in_bucket).join(
        permutations_df.hint("merge"), "bucket"
    )
    positioned_df = joined_df.select(
        "record", (F.col("rows_before") + F.get("places", "arrival")).alias("position")
    )
    shard = _integer_divide(F.col("position") * num_shards, max(num_rows, 1))
    slot = F.col("position") - _integer_divide(
        shard * num_rows + num_shards - 1, num_shards
    )
    return positioned_df.select(
        "record.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(
    documents: DataFrame, path: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Shuffle the documents, write them to a new path as Parquet partitioned by ``shard``, and read them back."""
    shuffled_df = shuffle_into_shards(documents, num_shards, seed)
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path, compression="zstd")
    return documents.sparkSession.read.schema(shuffled_df.schema).parquet(path)


def swap_index(seed: int, bucket: Column, step: Column) -> Column:
    """Return the index in ``[0, step]`` to swap with index ``step`` when shuffling a bucket."""
    return F.pmod(F.xxhash64(F.lit(seed), bucket, step), step + 1).cast("int")


def fisher_yates(buckets_df: DataFrame, seed: int) -> DataFrame:
    """For each ``bucket`` of ``count`` rows, add ``places``: each row's final index after a Fisher-Yates shuffle.

    Step i swaps index i with a random index in [0, i]. Spark arrays are immutable, so applying the swaps sequentially
    would copy the array at every step. Instead, sorting the swaps by affected index gives the step at which each index
    is next overwritten, and each row is traced through its few moves. This yields the same permutation in O(n log n).
    """

    def build_swap_events(step: Column) -> Column:
        endpoints = ((swap_index(seed, F.col("bucket"), step), True), (step, False))
        return F.array(
            *(
                F.struct(
                    index.alias("place"), step.alias("step"), F.lit(is_new).alias("new")
                )
                for index, is_new in endpoints
            )
        )

    def build_interval(event: Column, index: Column) -> Column:
        next_event = F.get("touches", index + 1)
        end_step = F.when(next_event.place == event.place, next_event.step)
        return F.struct(
            *(event[name].alias(name) for name in ("new", "step", "place")),
            end_step.alias("until"),
        )

    def resolve_final_index(first_interval: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(MAX_MOVES)),
            first_interval,
            lambda acc, _: F.coalesce(F.get("stays", acc.until), acc),
            lambda acc: F.when(acc.until.isNull(), acc.place).otherwise(
                F.raise_error("shuffle with another seed")
            ),
        )

    count = F.col("count").cast("int")
    events_df = buckets_df.withColumn(
        "touches",
        F.sort_array(F.flatten(F.transform(index_range(count), build_swap_events))),
    )
    # An interval is the range of steps a row spends at one index. Entry i is the interval of the row displaced by
    # step i, and entry count + i is the first interval of row i.
    intervals_df = events_df.withColumn(
        "stays", F.sort_array(F.transform("touches", build_interval))
    )
    return intervals_df.select(
        *buckets_df.columns,
        F.transform(F.slice("stays", count + 1, count), resolve_final_index).alias(
            "places"
        ),
    )


def _assign_buckets(
    records_df: DataFrame, num_buckets: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Bucket records by a seeded hash (``draw``) of ``identity``. Return the records and per-bucket row counts."""
    seeded_hash = F.xxhash64(F.lit(seed), "identity")
    bucketed_df = records_df.select(
        "record",
        seeded_hash.alias("draw"),
        F.pmod(seeded_hash, F.lit(num_buckets)).alias("bucket"),
    )
    return bucketed_df, materialize(bucketed_df.groupBy("bucket").count())


def _disambiguate_duplicate_ids(records_df: DataFrame) -> DataFrame:
    """Derive ``identity`` from the content hash salted with a copy number, so duplicate ids do not skew a bucket."""
    counts_df = records_df.groupBy("record").count()
    chunk_start = F.explode(
        F.sequence(F.lit(1), F.col("count"), F.lit(ROWS_PER_BUCKET))
    )
    chunks_df = counts_df.withColumn("first", chunk_start).repartition(
        _content_hash(), "first"
    )
    copy_number = F.explode(
        F.sequence(
            "first", F.least(F.col("first") + ROWS_PER_BUCKET - 1, F.col("count"))
        )
    )
    numbered_df = chunks_df.select("record", copy_number.alias("copy"))
    return materialize(
        numbered_df.select(
            "record", F.xxhash64(_content_hash(), "copy").alias("identity")
        )
    )


def _content_hash() -> Column:
    """Hash the whole record, serializing columns other than ``text`` to JSON to support any data type."""
    return F.xxhash64(
        "record.text",
        F.to_json(F.col("record").withField("text", F.isnull("record.text"))),
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
