"""Parquet storage for token id arrays, laid out for predicate pushdown and column pruning.

``tokens`` holds one row per document, sorted by ascending ``doc_id`` across files. Token ids are dictionary encoded and
the other columns are delta encoded. With bounded row group and page sizes and a page index, filters on document id or
token offset can skip entire files, row groups and pages. ``parts`` is written last and records each file's starting
offset in the global token stream.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.llm.corpus import broadcast_if_small, text_or_empty
from tillvoice.llm.tokenizing import (
    ID_TYPE,
    LibraryEncoder,
    unpack_ids,
    read_tokenizer_json,
)
from tillvoice.llm.workers import prepare_workers, slice_text_batches
from tillvoice.operators.skew import lookup_join, running_total

DOCUMENT_SCHEMA = "doc_id long, start_in_part long, n_tokens long, token_ids array<int>"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet row group and page sizes, which set the granularity of data skipping."""

    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return Parquet writer options. The v2 writer delta encodes integers that are not dictionary encoded."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": True,
            "parquet.dictionary.page.size": 2 << 20,
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored at a location accessible to all executors."""

    spark: SparkSession
    location: str

    def write(
        self,
        documents: DataFrame,
        eos_id: int,
        tokenizer_file: str | None = None,
        layout: StorageLayout = StorageLayout(),
    ):
        """Tokenize each document in full with the ``tokenizers`` library, append ``eos_id``, and write a new store.

        Null or empty text is stored as just the EOS token. Null document ids sort first, rows sharing an id are ordered
        by text, and duplicate rows are preserved. Other columns are ignored.
        """
        prepare_workers(self.spark)
        encoder_bc = self.spark.sparkContext.broadcast(
            LibraryEncoder(read_tokenizer_json(tokenizer_file))
        )
        eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in slice_text_batches(batches):
                ids = unpack_ids(
                    [
                        packed + eos_bytes
                        for packed in encoder_bc.value.encode(batch["text"].to_pylist())
                    ]
                )
                offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
                tokens_written = offsets[-1]
                span_columns = {
                    "start_in_part": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **span_columns, "token_ids": ids}
                )

        texts_df = documents.select(
            F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
        )
        # A short text prefix lets rows with the same id span partitions while keeping the sampled range bounds small.
        sorted_df = texts_df.repartitionByRange(
            "doc_id", F.substring("text", 1, 16)
        ).sortWithinPartitions("doc_id", "text")
        encoded_df = sorted_df.mapInArrow(encode, DOCUMENT_SCHEMA).withColumn(
            "part", F.spark_partition_id()
        )
        encoded_df.write.options(**layout.writer_options()).parquet(
            f"{self.location}/tokens"
        )

        sizes_df = (
            self._tokens().groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
        )
        part_start = (F.col("running_total") - F.col("part_tokens")).alias("part_start")
        parts_df = running_total(sizes_df, [], "part", "part_tokens").select(
            "part", part_start, "part_tokens"
        )
        parts_df.hint("rebalance").write.parquet(f"{self.location}/parts")

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` are pushed down to the page index. Tokens are only read if ``token_ids`` is selected.
        """
        return self._placed(self._tokens())

    def read_span(self, start: int, end: int) -> DataFrame:
        """Return the rows of ``read`` clipped to the token range ``[start, end)``, such as one training batch."""
        part_start = F.col("part_start")
        part_end = F.col("part_start") + F.col("part_tokens")
        overlapping_parts_df = self._parts().filter(
            (part_start < end) & (part_end > start)
        )
        bounds_df = overlapping_parts_df.agg(
            F.min("part"), F.max("part"), F.min(part_start), F.max(part_start)
        )
        first_part, last_part, first_part_start, last_part_start = bounds_df.first()
        if first_part is None or end <= start:
            return self.read().limit(0)

        # The first document may start before the span. Locating it reads only offsets, not token ids.
        preceding_df = self._tokens().filter(
            (F.col("part") == first_part)
            & (F.col("start_in_part") <= start - first_part_start)
        )
        first_doc_offset = preceding_df.agg(
            F.zeroifnull(F.max("start_in_part"))
        ).first()[0]
        start_filter = (F.col("part") > first_part) | (
            F.col("start_in_part") >= first_doc_offset
        )
        end_filter = (F.col("part") < last_part) | (
            F.col("start_in_part") < end - last_part_start
        )
        span_df = self._placed(
            self._tokens().filter(
                F.col("part").between(first_part, last_part) & start_filter & end_filter
            )
        )

        clipped_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - clipped_start
        ids = F.slice(
            "token_ids",
            (clipped_start - F.col("start") + 1).cast("int"),
            length.cast("int"),
        )
        return span_df.select(
            "doc_id",
            clipped_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("token_ids"),
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(f"{DOCUMENT_SCHEMA}, part int").parquet(
            f"{self.location}/tokens"
        )

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(
            "part int, part_start long, part_tokens long"
        ).parquet(f"{self.location}/parts")

    def _placed(self, tokens_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(tokens_df, broadcast_if_small(self._parts()), ["part"])
        start = (F.col("part_start") + F.col("start_in_part")).alias("start")
        return joined_df.select("doc_id", start, "n_tokens", "token_ids")


def ids_crc32(token_ids: Column) -> Column:
    """Return the CRC-32 of a token id array serialized as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists], pa.int64()
        )

    return compute_checksums(token_ids)
