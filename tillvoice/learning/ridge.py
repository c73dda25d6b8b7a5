"""Distributed ridge regression on sparse binary features keyed by name, such as the words of a comment."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.skew import lookup_join
from tillvoice.sources.scratch import cached, materialize

MAX_ITERATIONS = 1000
# Flush a block once it holds this many feature occurrences, including repeats across examples.
MENTIONS_PER_BLOCK = 1_000_000


def fit_ridge(
    examples: DataFrame, vocabulary: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Fit a ridge regression and return a ``weight`` for each distinct ``feature`` in ``vocabulary``.

    Each example has an array of distinct ``features``, a ``target`` and a sample weight (``copies``). Its prediction
    is the sum of the weights of its in-vocabulary features. The loss is the squared error plus ``penalty`` times the
    sum of squared weights; the solver stops when the relative improvement per iteration falls below ``tolerance``.

    The solver uses conjugate gradients with a diagonal preconditioner. Every vector is a column keyed by feature, so
    weights are never collected to the driver. ``examples`` is scanned three times and should be materialized. Each
    iteration runs on cached blocks of it, shuffling one value per block and distinct feature in each direction.
    """
    vocabulary = vocabulary.select("feature")
    blocks = materialize(_pack_blocks(examples))
    block_features = blocks.select(
        "block", F.posexplode("features").alias("slot", "feature")
    )
    feature_slots = materialize(
        lookup_join(block_features, vocabulary, ["feature"], "inner")
    )
    # Spark does not treat a single partition as partitioned by block, and would shuffle it on every iteration.
    num_partitions = max(
        2, math.ceil(_collect_sums(blocks, F.size("slots"))[0] / MENTIONS_PER_BLOCK)
    )
    with cached(
        blocks.drop("features").repartition(num_partitions, "block")
    ) as cached_blocks:
        return _solve_conjugate_gradient(
            examples,
            vocabulary,
            partial(_normal_product, cached_blocks, feature_slots, num_partitions),
            penalty,
            tolerance,
        )


def _solve_conjugate_gradient(
    examples: DataFrame,
    vocabulary: DataFrame,
    matvec: Callable,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Solve the normal equations, using ``matvec`` to compute ``_normal_product`` for the current solver state."""
    entries = examples.select(
        "target", "copies", F.explode("features").alias("feature")
    )
    feature_sums = entries.groupBy("feature").agg(
        F.sum("copies").alias("diagonal"),
        F.sum(F.col("copies") * F.col("target")).alias("residual"),
    )
    weight, residual, direction, curvature = map(
        F.col, ("weight", "residual", "direction", "curvature")
    )
    scaled_residual = residual / (F.col("diagonal") + penalty)
    state = materialize(
        vocabulary.join(feature_sums, "feature", "left")
        .fillna(0)
        .withColumns({"weight": F.lit(0.0), "direction": scaled_residual})
    )
    (loss,) = _collect_sums(examples, F.col("copies") * F.col("target") ** 2)
    (sq_norm,) = _collect_sums(state, residual * scaled_residual)

    for _ in range(MAX_ITERATIONS):
        if sq_norm <= tolerance * loss:
            return state.select("feature", "weight")
        state = materialize(_with_curvature(state, matvec(state), penalty))
        # One scan yields both the step size and, by expanding the square, the next squared residual norm.
        scaled_curvature = curvature / (F.col("diagonal") + penalty)
        products = (
            residual * scaled_residual,
            curvature * scaled_residual,
            curvature * scaled_curvature,
        )
        prev_sq_norm, cross_term, quadratic_term, directional_curvature = _collect_sums(
            state, *products, direction * curvature
        )
        step = prev_sq_norm / directional_curvature
        loss = loss - step * prev_sq_norm
        sq_norm = prev_sq_norm - 2 * step * cross_term + step**2 * quadratic_term
        state = state.withColumns(
            {
                "weight": weight + step * direction,
                "residual": residual - step * curvature,
            }
        )
        state = state.withColumn(
            "direction", scaled_residual + sq_norm / prev_sq_norm * direction
        )
    raise RuntimeError(f"the regression did not settle in {MAX_ITERATIONS} passes")


def _pack_blocks(examples: DataFrame) -> DataFrame:
    """Pack examples into one dictionary-encoded row per ``block``, without a shuffle.

    ``features`` lists the block's distinct features, ``slots`` concatenates each example's indices into that list,
    and ``sizes`` holds each example's feature count. The UDFs are nested so that executors do not need this package.
    """

    def encode_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        features, sizes, copies = (
            column.combine_chunks() for column in pa.Table.from_batches(batches).columns
        )
        encoded = features.flatten().dictionary_encode(null_encoding="encode")
        arrays = {
            "features": encoded.dictionary,
            "slots": encoded.indices,
            "sizes": sizes,
            "copies": copies,
        }
        return pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in arrays.items()
            }
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_entries = [], 0
        for batch in batches:
            buffer.append(batch)
            num_entries += batch["size"].sum(min_count=0).as_py()
            if num_entries >= MENTIONS_PER_BLOCK:
                yield encode_block(buffer)
                buffer, num_entries = [], 0
        if num_entries:
            yield encode_block(buffer)

    sized_df = examples.select(
        "features",
        F.size("features").alias("size"),
        F.zeroifnull("copies").cast("double"),
    )
    schema = "features array<string>, slots array<int>, sizes array<int>, copies array<double>"
    return (
        sized_df.filter(F.col("size") > 0)
        .mapInArrow(pack_partition, schema)
        .withColumn("block", F.monotonically_increasing_id())
    )


def _normal_product(
    blocks: DataFrame, places: DataFrame, tasks: int, state: DataFrame
) -> DataFrame:
    """Compute ``X^T W X @ direction`` as ``returned`` per ``feature``, for design matrix X and sample weights W.

    ``places`` maps each feature to its slot in each block, and ``tasks`` is the number of partitions of ``blocks``.
    """

    def multiply_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for direction_entries, *arrays in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            slots, sizes, copies = (array.values.to_numpy() for array in arrays)
            features, vocab_slots, directions = direction_entries.values.flatten()
            weights = np.zeros(slots.max() + 1)
            weights[vocab_slots.to_numpy()] = directions.to_numpy()
            weighted_predictions = copies * np.add.reduceat(
                weights[slots], np.cumsum(sizes) - sizes
            )
            feature_sums = np.bincount(slots, np.repeat(weighted_predictions, sizes))
            yield pa.record_batch(
                {"feature": features, "returned": feature_sums[vocab_slots.to_numpy()]}
            )

    slot_directions = lookup_join(
        places, state.select("feature", "direction"), ["feature"], "inner"
    )
    direction_list = F.collect_list(F.struct("feature", "slot", "direction")).alias(
        "sent"
    )
    # Co-partition both sides so the join does not shuffle the cached blocks.
    block_directions = (
        slot_directions.repartition(tasks, "block").groupBy("block").agg(direction_list)
    )
    joined_df = blocks.join(block_directions.hint("shuffle_hash"), "block").select(
        "sent", "slots", "sizes", "copies"
    )
    partial_sums = joined_df.mapInArrow(
        multiply_blocks, "feature string, returned double"
    )
    return partial_sums.groupBy("feature").agg(F.sum("returned").alias("returned"))


def _with_curvature(
    state: DataFrame, normal_product: DataFrame, penalty: float
) -> DataFrame:
    """Add ``curvature``: the regularized normal matrix times ``direction``, computed without forming the matrix."""
    curvature = F.zeroifnull("returned") + penalty * F.col("direction")
    return (
        state.join(normal_product, "feature", "left")
        .withColumn("curvature", curvature)
        .drop("returned")
    )


def _collect_sums(df: DataFrame, *exprs: Column) -> list[float]:
    return [total or 0.0 for total in df.agg(*map(F.sum, exprs)).first()]
