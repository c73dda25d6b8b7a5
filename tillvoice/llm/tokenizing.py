"""Text encoding with a per-worker cache, so that each distinct chunk of text is tokenized only once."""

import json
import os
import string
import struct
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<i4")
ENTRY_BYTES = 130
# Reset the cache after inserting this many times its capacity, in case the language of the corpus has changed.
TURNOVERS = 16
CHUNKS_PER_CALL = 512

# Tokenizer configurations that are known to split text on whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
BYTES_ONLY = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
LOCAL_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}, WHITESPACE_NORMALIZER]

# Byte-level alphabet: printable bytes map to themselves, and the rest map to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_SYMBOL = {byte: chr(byte) for byte in PRINTABLE_BYTES} | {
    byte: chr(256 + index)
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}


def read_tokenizer_json(tokenizer_file: str | None) -> str:
    """Read a tokenizer JSON file, defaulting to the word-level tokenizer in ``TOKENIZER_DIR``.

    Only the driver reads the file, so executors do not need it.
    """
    return Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")


def get_stage_steps(config: dict, stage: str) -> list[dict]:
    """Return the steps of a tokenizer's ``normalizer`` or ``pre_tokenizer``."""
    step = config.get(stage)
    return (
        step.get("normalizers") or step.get("pretokenizers") or [step] if step else []
    )


def pack_ids(ids: list[int]) -> bytes:
    """Pack token IDs as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}i", *ids)


def unpack_ids(packed: list[bytes]) -> pa.ListArray:
    """Unpack token IDs into an Arrow array of integer lists."""
    offsets = np.cumsum([0, *map(len, packed)]) // ID_TYPE.itemsize
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.frombuffer(b"".join(packed), ID_TYPE)
    )


class ChunkEncoder(ABC):
    """Splits texts into chunks at safe token boundaries and caches their token IDs, up to ``cache_bytes``.

    Broadcast an instance so that each worker reuses its lookup tables and cache across tasks.
    """

    def __init__(self, definition: str, cache_bytes: int = 96 << 20):
        self.definition = definition
        self._cache_bytes = cache_bytes
        config = json.loads(definition)
        self._cuts = _build_boundary_table(config)
        self._has_bare_words = _detect_split_mode(config) == "words"
        self._lowers = {"type": "Lowercase"} in get_stage_steps(config, "normalizer")
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = self._learned_bytes = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as packed little-endian 32-bit token IDs. Invalid bytes are treated as U+FFFD."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()
        ids = pa.array(
            self._recall(chunks.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            chunk_offsets.searchsorted(text_offsets), ids.take(chunks.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    @abstractmethod
    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Return the packed token IDs for each of the given distinct chunks."""

    def plain_word(self, chunk: str) -> str | None:
        """Map a single word of Latin-1 letters to the byte-level alphabet, skipping the normalizer; otherwise None."""
        word = chunk.lstrip(" \n")
        if not (
            self._has_bare_words
            and word.isalpha()
            and (word.isascii() or max(word) <= "\xff")
        ):
            return None
        word = word.lower() if self._lowers else word
        return (
            word
            if word.isascii()
            else word.encode().decode("latin-1").translate(BYTE_TO_SYMBOL)
        )

    def _recall(self, chunks: list[bytes]) -> list[bytes]:
        if self._learned_bytes > TURNOVERS * self._cache_bytes:
            self._known, self._known_bytes, self._learned_bytes = {}, 0, 0
        # Frequent chunks tend to appear early, so evict the newest entries first (LIFO).
        while self._known_bytes > self._cache_bytes:
            self._known_bytes -= ENTRY_BYTES + sum(map(len, self._known.popitem()))
        cache_misses = [chunk for chunk in chunks if chunk not in self._known]
        encoded = self.encode_chunks(
            [chunk.decode(errors="replace") for chunk in cache_misses]
        )
        self._known.update(zip(cache_misses, encoded, strict=True))
        added_bytes = (
            ENTRY_BYTES * len(cache_misses)
            + sum(map(len, cache_misses))
            + sum(map(len, encoded))
        )
        self._known_bytes, self._learned_bytes = (
            self._known_bytes + added_bytes,
            self._learned_bytes + added_bytes,
        )
        return list(map(self._known.__getitem__, chunks))


class LibraryEncoder(ChunkEncoder):
    """Encodes with the ``tokenizers`` library, adding no special tokens."""

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        words = list(map(self.plain_word, chunks))
        tokenize = self.tokenizer.model.tokenize
        fallback_ids = iter(
            self._encode_in_full(
                [chunk for chunk, word in zip(chunks, words) if not word]
            )
        )
        return [
            (
                pack_ids([token.id for token in tokenize(word)])
                if word
                else next(fallback_ids)
            )
            for word in words
        ]

    def _encode_in_full(self, chunks: list[str]) -> list[bytes]:
        encoded = []
        for batch_start in range(0, len(chunks), CHUNKS_PER_CALL):
            batch = chunks[batch_start : batch_start + CHUNKS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed = np.array(encoding.ids, ID_TYPE).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * ID_TYPE.itemsize
            )
            encoded += [packed[start:end] for start, end in pairwise(offsets.tolist())]
        return encoded


def _detect_split_mode(config: dict) -> str | None:
    """Return ``words`` if the tokenizer splits into bare words, ``spaces`` if it splits before spaces, else None."""
    for token in config.get("added_tokens", []):
        is_bracketed = (
            token["content"].startswith(("<", "["))
            and len(token["content"].split()) == 1
        )
        if (
            not is_bracketed
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
        ):
            return None
    normalizers = get_stage_steps(config, "normalizer")
    pre_tokenizers = get_stage_steps(config, "pre_tokenizer")
    if pre_tokenizers == [WORD_SPLIT, BYTES_ONLY] and all(
        step in LOCAL_NORMALIZERS for step in normalizers
    ):
        return "words"
    return (
        "spaces"
        if pre_tokenizers == [{**BYTES_ONLY, "use_regex": True}] and not normalizers
        else None
    )


def _build_boundary_table(config: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that no token can span. Texts are not split for an unknown tokenizer."""
    boundaries = np.zeros((256, 256), bool)
    if split_mode := _detect_split_mode(config):
        special_token_chars = "".join(
            token["content"] for token in config.get("added_tokens", [])
        )
        punctuation = list(
            set(string.punctuation.encode()) - set(special_token_chars.encode())
        )
        boundaries[np.ix_(list(string.ascii_letters.encode()), punctuation)] = True
        # If whitespace is preserved, runs of it must not be split, and a non-ASCII byte may end a whitespace character.
        boundaries[0x21 : 0x100 if split_mode == "words" else 0x7F, list(b" \n")] = True
    return boundaries
