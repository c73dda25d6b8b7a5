"""Near-duplicate document detection using b-bit MinHash.

1. Sketch each text once, and collapse documents with identical shingle sets into one *node*.
2. Assign nodes with a matching MinHash band to the same LSH *bucket*.
3. Compare each node with one *hub*, the node with the highest centrality across its buckets. This resolves most of a
   duplicate cluster of any size with one comparison per node.
4. Split buckets whose nodes did not all match the same hub into *blocks*, and pair the blocks into *tiles* covering
   every pair not yet known to be connected. Large buckets are never truncated or collected into a single task.
5. Compute connected components over the verified edges.

Each comparison first estimates similarity from the packed signatures. Texts are shuffled to a tile only for pairs that
pass, and edges are verified by exact Jaccard similarity. Tasks emit only edges that connect separate components.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from tillvoice.llm.corpus import filter_by_keys, index_range, text_or_empty
from tillvoice.llm.minhash import MinHash
from tillvoice.llm.workers import rows_to_batches, prepare_workers, batches_to_rows
from tillvoice.operators.components import connected_components
from tillvoice.operators.skew import lookup_join, salted_lookup_join, top_n_per_group
from tillvoice.sources.scratch import materialize

# A block holds about BLOCK_LOAD load units. Each node costs one unit per SHINGLES_PER_LOAD_UNIT shingles, rounded up.
BLOCK_LOAD = 1024
SHINGLES_PER_LOAD_UNIT = 4096
TILE_KEYS = ["bucket", "left_block", "right_block"]

BYTES = pa.binary()
LONG = pa.int64()
LONGS = pa.list_(pa.int64())
SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": LONG,
        "n_shingles": LONG,
        "digest": BYTES,
        "signature": BYTES,
        "keys": LONGS,
    }
)
CANDIDATE_SCHEMA = pa.schema(
    {**dict.fromkeys([*TILE_KEYS, "node", "label"], LONG), "partners": LONGS}
)
EDGE_SCHEMA = pa.schema({"node": LONG, "neighbour": LONG})


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its group's minimum ID) and ``kept`` flag.

    Texts are tokenized on ASCII whitespace, and only A-Z is lowercased. Null or blank texts have no shingles and match
    nothing. Rows with a null ID also match nothing and are kept with a null component. Rows sharing an ID are treated
    as one document with the union of their edges, but each produces an output row. Other columns are ignored.
    """
    prepare_workers(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long").alias("node"),
        text_or_empty().cast("binary").alias("text"),
    )
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, minhash), from_arrow_schema(SKETCH_SCHEMA)
        )
    )
    by_shingle_set = sketches.where(F.col("digest").isNotNull()).groupBy(
        "digest", "n_shingles", "signature", "keys"
    )
    nodes = materialize(
        by_shingle_set.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )

    members = materialize(_find_shared_buckets(nodes))
    centralities = materialize(
        members.groupBy("node").agg(F.sum("bucket_load").alias("centrality"))
    )
    member_texts = materialize(
        filter_by_keys(texts, F.col("node"), centralities.select("node"), keep=True)
    )

    def find_edges(tiles: DataFrame, once_per_pair: bool) -> DataFrame:
        with_signatures = tiles.join(nodes, "node").select(
            *TILE_KEYS, "node", "label", "block", "signature", "keys"
        )
        candidates = _map_tiles(
            with_signatures,
            partial(_find_candidate_pairs, minhash, once_per_pair),
            CANDIDATE_SCHEMA,
        )
        with_texts = candidates.join(member_texts, "node").select(
            *CANDIDATE_SCHEMA.names, "text"
        )
        return materialize(
            _map_tiles(
                with_texts, partial(_verify_candidate_pairs, minhash), EDGE_SCHEMA
            )
        )

    hub_edges = find_edges(_build_hub_tiles(members, centralities), once_per_pair=False)
    remaining_edges = find_edges(
        _build_unresolved_tiles(members, hub_edges), once_per_pair=True
    )
    components = connected_components(hub_edges.union(remaining_edges))

    duplicate_nodes = nodes.join(components, "node", "left").where(
        (F.col("copies") > 1) | F.col("component").isNotNull()
    )
    component_lookup = duplicate_nodes.select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    doc_digests = sketches.select("doc_id", "n_shingles", "digest")
    with_components = salted_lookup_join(
        doc_digests.where(F.col("digest").isNotNull()),
        component_lookup,
        ["digest"],
        nodes,
    )
    component = F.coalesce("component", "doc_id")
    return with_components.unionByName(
        doc_digests.where(F.col("digest").isNull()), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the first document of each near-duplicate group, ordered by ID and then text, preserving all columns."""
    groups = find_near_duplicate_groups(documents, minhash).where(
        F.col("doc_id").isNotNull()
    )
    duplicate_ids = materialize(
        groups.groupBy("doc_id", "kept")
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
    )
    unique_docs = filter_by_keys(
        documents, F.col("doc_id"), duplicate_ids.select("doc_id"), keep=False
    )
    repeated_ids = duplicate_ids.where("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = filter_by_keys(documents, F.col("doc_id"), repeated_ids, keep=True)
    deduplicated = top_n_per_group(
        repeated_docs.select("doc_id", F.struct("*").alias("row")),
        ["doc_id"],
        ["row.text"],
        1,
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``load``, ``bucket`` and ``bucket_load`` for each member of a bucket with multiple nodes."""
    load = F.ceil(F.col("n_shingles") / SHINGLES_PER_LOAD_UNIT).alias("load")
    members = nodes.select("node", load, F.explode("keys").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.sum("load").alias("bucket_load"), F.count("*").alias("nodes")
    )
    return lookup_join(
        members, buckets.where(F.col("nodes") > 1).drop("nodes"), ["bucket"], "inner"
    )


def _block_count(load: Column | str) -> Column:
    return F.ceil(F.try_divide(load, F.lit(BLOCK_LOAD)))


def _build_hub_tiles(members: DataFrame, centralities: DataFrame) -> DataFrame:
    """Build tiles that each pair a hub (block -1) with one block of the nodes assigned to it."""
    hub_candidate = F.struct(
        "centrality", F.col("node").alias("hub"), "bucket_load", "bucket"
    )
    hubs = (
        members.join(centralities, "node")
        .groupBy("bucket")
        .agg(F.max(hub_candidate).alias("offer"))
    )
    hub_candidates = lookup_join(members.select("node", "bucket"), hubs, ["bucket"])
    best_hubs = hub_candidates.groupBy("node").agg(F.max("offer").alias("best"))
    hub_assignments = best_hubs.select("node", "best.*").where(
        F.col("node") != F.col("hub")
    )

    left = F.lit(-1).cast("long")
    right = F.pmod(F.xxhash64("node"), _block_count("bucket_load"))
    endpoints = (
        F.struct(F.col(name).alias("node"), block.alias("block"))
        for name, block in (("hub", left), ("node", right))
    )
    pairs = hub_assignments.withColumns(
        {"left_block": left, "right_block": right, "ends": F.array(*endpoints)}
    )
    return (
        pairs.select(*TILE_KEYS, F.inline("ends"))
        .distinct()
        .withColumn("label", F.col("node"))
    )


def _build_unresolved_tiles(members: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except those within its largest group sharing a hub ``label``."""
    with_hubs = members.join(hub_edges, "node", "left")
    labelled = with_hubs.select(
        "bucket", "node", "load", F.coalesce("neighbour", "node").alias("label")
    )
    label_loads = labelled.groupBy("bucket", "label").agg(F.sum("load").alias("load"))
    main_group = F.max(F.struct("load", "label")).alias("main")
    bucket_totals = label_loads.groupBy("bucket").agg(
        main_group, F.sum("load").alias("all")
    )
    unresolved = bucket_totals.where(F.col("all") > F.col("main.load")).select(
        "bucket",
        F.col("main.label").alias("main_label"),
        _block_count("main.load").alias("main_blocks"),
        _block_count(F.col("all") - F.col("main.load")).alias("stray_blocks"),
    )

    # Residual blocks (outside the main group) are numbered first and pair with all blocks; main blocks pair only with them.
    is_main = F.col("label") == F.col("main_label")
    n_residual = F.col("stray_blocks")
    n_main = F.col("main_blocks")
    block = F.when(is_main, n_residual + F.pmod(F.xxhash64("node"), n_main)).otherwise(
        F.pmod(F.xxhash64("node"), n_residual)
    )
    other_block = F.explode(
        index_range(F.when(is_main, n_residual).otherwise(n_residual + n_main))
    )
    pairs = (
        lookup_join(labelled, unresolved, ["bucket"], "inner")
        .withColumn("block", block)
        .withColumn("other", other_block)
    )
    return pairs.withColumns(
        {
            "left_block": F.least("block", "other"),
            "right_block": F.greatest("block", "other"),
        }
    )


def _map_tiles(
    rows: DataFrame,
    func: Callable[[tuple, Iterable], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each tile's key and rows. Most tiles are small, so each Arrow batch streams many of them."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = groupby(batches_to_rows(batches), key=lambda row: row[: len(TILE_KEYS)])
        results = (
            result
            for tile, group in tiles
            for result in func(tile, (row[len(TILE_KEYS) :] for row in group))
        )
        return rows_to_batches(results, schema)

    return (
        rows.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "node")
        .mapInArrow(process_partition, from_arrow_schema(schema))
    )


def _compute_sketches(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def sketch_document(doc_id: int | None, text: bytes) -> tuple:
        shingles = minhash.shingles(text)
        if doc_id is None or not len(shingles):
            return doc_id, len(shingles), None, None, None
        min_hashes = minhash.minima(shingles)
        return (
            doc_id,
            len(shingles),
            xxh3_128_digest(shingles),
            minhash.signature(min_hashes),
            minhash.band_keys(min_hashes),
        )

    rows = (
        sketch_document(doc_id.as_py(), text.as_py())
        for batch in batches
        for doc_id, text in zip(*batch.columns)
    )
    return rows_to_batches(rows, SKETCH_SCHEMA)


def _find_candidate_pairs(
    minhash: MinHash, once_per_pair: bool, tile: tuple, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield each node of a tile that is in a candidate pair. A pair's left node lists the right node in ``partners``.

    With ``once_per_pair``, a pair that shares several buckets is emitted only for the first matching band.
    """
    bucket, left_block, right_block = tile
    nodes, labels, blocks, signatures, keys = zip(*rows)
    if len(set(labels)) == 1:
        return
    nodes, labels, blocks, keys = map(np.array, (nodes, labels, blocks, keys))
    signatures = minhash.unpack(signatures)
    right_indices = np.flatnonzero(blocks == right_block)
    partners = {}
    is_candidate = np.zeros(len(nodes), bool)
    for i in np.flatnonzero(blocks == left_block):
        candidates = (
            right_indices[i + 1 :] if left_block == right_block else right_indices
        )
        passes_prefilter = (
            minhash.estimate(signatures[i], signatures[candidates])
            >= minhash.least_estimate
        )
        candidates = candidates[passes_prefilter & (labels[candidates] != labels[i])]
        if once_per_pair and len(candidates):
            candidates = candidates[
                keys[i, (keys[candidates] == keys[i]).argmax(axis=1)] == bucket
            ]
        if len(candidates):
            partners[i] = nodes[candidates]
            is_candidate[i] = is_candidate[candidates] = True
    for i in np.flatnonzero(is_candidate):
        yield *tile, nodes[i], labels[i], partners.get(i, nodes[:0])


def _verify_candidate_pairs(
    minhash: MinHash, _tile: tuple, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Verify a tile's candidate pairs by exact similarity and yield a spanning forest as ``(partner, node)`` edges."""
    labels = {}
    shingle_sets = defaultdict(dict)
    partner_lists = {}
    parents = {}
    for node, label, partners, text in rows:
        labels[node] = label
        shingle_sets[node][xxh3_128_digest(text)] = minhash.shingles(text)
        partner_lists[node, xxh3_128_digest(partners)] = partners

    def find_root(label: int) -> int:
        while label in parents:
            parents[label] = label = parents.get(parents[label], parents[label])
        return label

    for (node, _), partners in partner_lists.items():
        for partner in partners.tolist():
            node_root = find_root(labels[node])
            partner_root = find_root(labels[partner])
            pairs = product(shingle_sets[node].values(), shingle_sets[partner].values())
            if node_root != partner_root and any(
                minhash.are_linked(*pair) for pair in pairs
            ):
                parents[partner_root] = node_root
                yield partner, node
