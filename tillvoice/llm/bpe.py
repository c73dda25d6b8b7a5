"""Byte-pair encoding and decoding of documents, matching the ``tokenizers`` library for byte-level models.

Each task inserts the words missing from its worker's cache into a trie and encodes them in one traversal
(``merge_trie``). The library is only used to normalize and split chunks that are not plain words, because its Unicode
tables define the word boundaries. No shuffle is required.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillvoice.llm.corpus import text_or_empty
from tillvoice.llm.merge_trie import MergeTable
from tillvoice.llm.tokenizing import (
    ID_TYPE,
    BYTE_TO_SYMBOL,
    ChunkEncoder,
    unpack_ids,
    pack_ids,
    read_tokenizer_json,
    get_stage_steps,
)
from tillvoice.llm.workers import prepare_workers, slice_text_batches

BYTE_OF_SYMBOL = {symbol: byte for byte, symbol in BYTE_TO_SYMBOL.items()}


def encode(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode each document as a ``doc_id, token_ids`` row, without adding special tokens, truncating or padding.

    Null text is treated as empty and yields no tokens. Special token strings in the text are encoded as those tokens.
    Null ids and duplicate rows pass through, and other columns are ignored.
    """

    def encode_batches(
        codec: TrieCodec, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[list[pa.Array]]:
        for batch in slice_text_batches(batches):
            yield [batch["doc_id"], unpack_ids(codec.encode(batch["text"].to_pylist()))]

    return _map_with_codec(
        _select_binary_text(documents),
        tokenizer_file,
        encode_batches,
        token_ids="array<int>",
    )


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode each ``doc_id, token_ids`` row into a ``doc_id, decoded`` row.

    Special tokens are included. Null and unknown token ids are skipped, and a null array decodes to an empty string.
    """

    def decode_batches(
        codec: TrieCodec, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[list[pa.Array]]:
        for batch in batches:
            texts = [
                codec.decode(ids.values.drop_null().to_numpy())
                for ids in batch["token_ids"]
            ]
            yield [batch["doc_id"], pa.array(texts, pa.string())]

    ids = (
        F.coalesce(F.col("token_ids"), F.array()).cast("array<int>").alias("token_ids")
    )
    return _map_with_codec(
        encoded.select(F.col("doc_id").cast("long"), ids),
        tokenizer_file,
        decode_batches,
        decoded="string",
    )


def round_trip(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode in one pass. ``packed_ids`` holds the token ids as little-endian 32-bit integers."""

    def round_trip_batches(
        codec: TrieCodec, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[list[pa.Array]]:
        for batch in slice_text_batches(batches):
            packed = codec.encode(batch["text"].to_pylist())
            texts = [codec.decode(np.frombuffer(ids, ID_TYPE)) for ids in packed]
            yield [
                batch["doc_id"],
                unpack_ids(packed),
                pa.array(packed, pa.binary()),
                pa.array(texts, pa.string()),
            ]

    column_types = {
        "token_ids": "array<int>",
        "packed_ids": "binary",
        "decoded": "string",
    }
    return _map_with_codec(
        _select_binary_text(documents),
        tokenizer_file,
        round_trip_batches,
        **column_types,
    )


class TrieCodec(ChunkEncoder):
    """Encodes and decodes inside a task. It refuses tokenizers that are not plain byte-level BPE."""

    def __init__(self, definition: str, cache_bytes: int = 40 << 20):
        super().__init__(definition, cache_bytes)
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config.get("added_tokens", [])
        self._decoder = (config.get("decoder") or {}).get("type")
        if (
            model.get("type") != "BPE"
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or not any(
                step["type"] == "ByteLevel"
                for step in get_stage_steps(config, "pre_tokenizer")
            )
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
            or (
                config.get("normalizer")
                and any(token["normalized"] for token in added_tokens)
            )
            or self._decoder not in (None, "ByteLevel")
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({longest_first or '(?!)'})")

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        chunk_parts = [self._split(chunk) for chunk in chunks]
        ids_by_part = self._merges.encode_words(
            {part for parts in chunk_parts for part in parts if isinstance(part, str)}
        )
        ids_by_part |= {token_id: [token_id] for token_id in self._special.values()}
        packed = {part: pack_ids(ids) for part, ids in ids_by_part.items()}
        return [b"".join(map(packed.__getitem__, parts)) for parts in chunk_parts]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. If the tokenizer has no decoder, tokens are joined with spaces."""
        pieces = self._pieces[ids[(ids >= 0) & (ids < len(self._pieces))]].tolist()
        return (
            (b"" if self._decoder else b" ")
            .join(filter(None, pieces))
            .decode(errors="replace")
        )

    def _split(self, chunk: str) -> list[str | int]:
        """Split a chunk into words in the byte-level alphabet, interleaved with special token ids."""
        if word := self.plain_word(chunk):
            return [word]
        normalize, pre_tokenize = self._preparation
        parts = []
        for segment in self._special_pattern.split(chunk):
            if segment in self._special:
                parts.append(self._special[segment])
            else:
                parts += [word for word, _ in pre_tokenize(normalize(segment)) if word]
        return parts

    @cached_property
    def _preparation(self) -> tuple[Callable, Callable]:
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(
            json.dumps(json.loads(self.definition) | empty_model_config)
        )
        normalize = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        return normalize, tokenizer.pre_tokenizer.pre_tokenize_str

    @cached_property
    def _merges(self) -> MergeTable:
        return MergeTable(json.loads(self.definition)["model"], BYTE_OF_SYMBOL)

    @cached_property
    def _pieces(self) -> np.ndarray:
        """Lookup table from token id to decoded bytes."""
        vocabulary = json.loads(self.definition)["model"]["vocab"] | self._special
        pieces = np.full(max(vocabulary.values()) + 1, None, object)
        for token, token_id in vocabulary.items():
            is_byte_level = self._decoder and all(
                symbol in BYTE_OF_SYMBOL for symbol in token
            )
            pieces[token_id] = (
                bytes(map(BYTE_OF_SYMBOL.get, token))
                if is_byte_level
                else token.encode()
            )
        return pieces


def _select_binary_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def _map_with_codec(
    df: DataFrame,
    tokenizer_file: str | None,
    map_batches: Callable,
    **column_types: str,
) -> DataFrame:
    """Apply ``map_batches(codec, batches)`` to produce ``doc_id`` and the columns in ``column_types``."""
    prepare_workers(df.sparkSession)
    codec = df.sparkSession.sparkContext.broadcast(
        TrieCodec(read_tokenizer_json(tokenizer_file))
    )
    column_types = {"doc_id": "long", **column_types}
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(arrays, list(column_types))
            for arrays in map_batches(codec.value, batches)
        ),
        schema,
    )
