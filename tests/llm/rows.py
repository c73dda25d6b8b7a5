"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tillvoice.sources.scratch import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Émile ΟΔΟΣ İstanbul K é ß 😀 no break\x1c 中文，测试。 it's 12,345.6",
    "nul\x00inside <|endoftext|>and<|startoftext|>. <|ENDOFTEXT|> a.b,c...d'S </w>",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key words bucket node label score count record row document path findings salt stride item turns".split()


def table(spark, rows, schema):
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def make_documents(spark, texts, ids=None):
    id_text_pairs = zip(ids or range(len(texts)), texts)
    return table(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in id_text_pairs],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def generate_words(seed: int, length: int) -> list[str]:
    rng = random.Random(seed)
    syllables = "ba co di fe ga hi jo ka lu me no pa qui ro su ta ve wo".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(length)]


def replace_random_words(
    words: list[str], num_replacements: int, seed: int
) -> list[str]:
    positions = set(random.Random(seed).sample(range(len(words)), num_replacements))
    return [
        f"edit{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
