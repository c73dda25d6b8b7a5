"""Shared utilities for operators that run in Python workers."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

import tillvoice
from tillvoice.sources.files import Folder
from tillvoice.sources.scratch import new_scratch_location

ARCHIVE = "tillvoice-tasks.zip"
SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the size of the Arrow batches sent to Python.

    Several copies of each batch are held outside the JVM heap. A batch size already set on the session is preserved.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if any(name.endswith(ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(tillvoice.__file__).parent
    if not package_dir.is_dir():
        return  # The package was submitted as an archive, so executors already receive it.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    target = Folder(spark, new_scratch_location(spark, "code")) / ARCHIVE
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.location)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``SLICE_BYTES`` of ``text``, which must not be null."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, with list values as NumPy arrays. The batches must not contain nulls."""
    for batch in batches:
        yield from zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Group tuples into record batches of at most ``batch_size`` rows."""
    rows = iter(rows)
    while batch := list(islice(rows, batch_size)):
        yield pa.record_batch(
            [pa.array(col, dtype) for col, dtype in zip(zip(*batch), schema.types)],
            schema=schema,
        )


def hash_words(text: bytes) -> np.ndarray:
    """Split on ASCII whitespace and return a 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each window of ``ngram_size`` consecutive hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += hashes[offset : offset + num_ngrams]
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes ^= ngram_hashes >> np.uint64(29)
    return ngram_hashes
