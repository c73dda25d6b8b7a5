"""Deduplicate texts so that each is processed only once.

Text analysis is far more expensive than a join, and feedback has many duplicates; in the worst case, one pasted text
makes up a large share of all rows. Expensive steps therefore run on the distinct texts, which partition evenly, and
the results are joined back.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.text import clean_text
from tillvoice.operators.skew import salted_lookup_join

TEXT_ID = "text_id"


def text_id(text: Column | str) -> Column:
    """Return the first 128 bits of a text's SHA-256 digest, a key compact enough to attach to each of its tokens."""
    # A non-nullable key stops the optimizer from inferring null filters that would recompute the hash.
    return F.coalesce(F.unhex(F.substring(F.sha2(text, 256), 1, 32)), F.lit(b""))


def distinct_texts(df: DataFrame, column: str = "comment") -> DataFrame:
    """Return a column's distinct stripped values as ``source_text``, with ``TEXT_ID`` and a row count in ``copies``."""
    stripped = df.select(clean_text(column).alias("source_text"))
    by_id = stripped.withColumn(TEXT_ID, text_id("source_text")).groupBy(TEXT_ID)
    texts = by_id.agg(
        F.min("source_text").alias("source_text"), F.count("*").alias("copies")
    )
    # This filter is always true. It stops either column from being pruned, so all consumers reuse one scan and shuffle.
    return texts.filter(F.col("source_text").isNotNull() & (F.col("copies") > 0))


def apply_per_distinct_text(
    df: DataFrame, analyse: Callable[[DataFrame], DataFrame], column: str = "comment"
) -> DataFrame:
    """Apply ``analyse`` to the output of ``distinct_texts`` and join the added columns back to ``df``.

    ``df`` is read twice, so cache or materialize it first if it is expensive to compute.
    """
    texts = distinct_texts(df, column)
    return join_text_results(df, texts, analyse(texts), column)


def join_text_results(
    df: DataFrame, texts: DataFrame, results: DataFrame, column: str = "comment"
) -> DataFrame:
    """Join the columns added in ``results`` back to ``df``. ``texts`` is the ``distinct_texts`` output for ``df``."""
    keyed = df.withColumn(TEXT_ID, text_id(clean_text(column)))
    return salted_lookup_join(
        keyed, results.drop("source_text", "copies"), [TEXT_ID], texts
    ).drop(TEXT_ID)
