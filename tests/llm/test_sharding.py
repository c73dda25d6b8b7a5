from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents,
    stored,
    table,
    with_conflicting_columns,
)
from tillvoice.llm import queries
from tillvoice.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    swap_index,
    write_shards,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_fisher_yates_matches_sequential_swaps(spark):
    buckets = table(
        spark, list(enumerate([1, 2, 3, 10, 5000])), "bucket long, count long"
    )
    steps = F.sequence(F.lit(0), F.col("count").cast("int") - 1)
    swap_indices = F.transform(steps, lambda step: swap_index(7, F.col("bucket"), step))
    for row in fisher_yates(buckets, 7).withColumn("partners", swap_indices).collect():
        permutation = list(range(row["count"]))
        for i, j in enumerate(row.partners):
            permutation[i], permutation[j] = permutation[j], permutation[i]
        assert [permutation[position] for position in row.places] == list(
            range(row["count"])
        )


def test_bucket_permutations_are_uniformly_distributed(spark):
    buckets = spark.range(6000).selectExpr("id AS bucket", "4L AS count")
    permutation_counts = Counter(
        tuple(row.places) for row in fisher_yates(buckets, 0).collect()
    )
    assert (
        len(permutation_counts) == 24
        and sum((count - 250) ** 2 / 250 for count in permutation_counts.values()) < 50
    )


def test_sample_documents_are_written_once_to_balanced_shards(spark, sample_folder):
    rows = queries.shard_assignments(spark, sample_folder).collect()
    assert_balanced_and_contiguous(rows, 24)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in stored(sample_folder, "documents")
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (i, len(text) + 8, crc32(text)) for i, text in texts.items()
    )
    shuffled_ids = [
        row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert abs(np.corrcoef(shuffled_ids, range(len(shuffled_ids)))[0, 1]) < 0.1


def test_shuffle_order_depends_on_seed_not_partitioning(spark, like_a_cluster):
    corpus = make_documents(
        spark, [f"text {i}" for i in range(2000)], [i // 2 for i in range(2000)]
    )
    baseline, repartitioned, reseeded = (
        sorted(shuffle_into_shards(df, 7, seed).collect())
        for df, seed in ((corpus, 1), (corpus.repartition(5), 1), (corpus, 2))
    )
    assert baseline == repartitioned != reseeded


def test_sharding_preserves_heavily_duplicated_and_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillvoice.llm.sharding.ROWS_PER_BUCKET", 100)
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 200_000,
        *["same"] * 450,
        *map(str, range(300)),
    ]
    corpus = with_conflicting_columns(make_documents(spark, texts, [None] * len(texts)))
    corpus = corpus.selectExpr("*", "map(1, 2) AS tags", "'old' AS shard")
    rows = write_shards(corpus, str(tmp_path / "out"), 5).collect()
    assert_balanced_and_contiguous(rows, 5)
    assert Counter((row.text, row.bucket) for row in rows) == Counter(
        (text, "extra") for text in texts
    )


def test_small_or_empty_input_leaves_shards_empty(spark, tmp_path):
    assert_balanced_and_contiguous(
        shuffle_into_shards(make_documents(spark, ["a", None, "a"]), 24).collect(), 24
    )
    assert (
        write_shards(make_documents(spark, []), str(tmp_path / "out"), 24).collect()
        == []
    )
