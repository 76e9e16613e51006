"""Fast document tokenization using a cache of word-level chunks.

A pre-tokenizer never merges a word with the whitespace after it, so splitting a text at those boundaries does not
change its tokens. Nearly all of the resulting chunks are cache hits, and only the misses are sent to the tokenizer.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakemart.llm.corpus import is_space
from lakemart.llm.tasks import as_buffer, sizes_to_offsets, from_buffer

T = TypeVar("T")

# Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format that trainers read.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MEMO_BYTES = 96 << 20

# Tokenize cache misses in batches of this size, since each chunk takes a kilobyte of memory until it is cached.
_CHUNK_BATCH_SIZE = 5000

# The second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_MARKS = [0x80, 0x81, 0x9A, 0xC2]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate that a tokenizer supports chunked encoding, then broadcast its JSON definition."""
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(definition)
    probe = "One,  two\n\n3 é\t four. "
    chunks = Chunks.of(pa.array([probe])).values.to_pylist()
    chunked_ids = [
        token
        for chunk in chunks
        for token in tokenizer.encode(chunk.decode(), add_special_tokens=False).ids
    ]
    has_whitespace_tokens = any(
        token["rstrip"] or len(token["content"].split()) != 1
        for token in added_tokens(definition)
    )
    if (
        has_whitespace_tokens
        or chunked_ids != tokenizer.encode(probe, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"The tokens of {path} depend on text beyond the next white space"
        )
    return spark.sparkContext.broadcast(definition)


def added_tokens(definition: str) -> list[dict]:
    return json.loads(definition).get("added_tokens") or []


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism is off by default, since a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def resident(build: Callable[[str], T], definition: str) -> T:
    """Return ``build(definition)``, cached across tasks. Each Python worker caches one result at a time."""
    return build(definition)


@dataclass(frozen=True)
class Chunks:
    """Texts split after each word. The chunks of text i are ``values[bounds[i]:bounds[i + 1]]``; nulls have none."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        data, text_bounds = as_buffer(texts)
        space_mask = is_space(data)
        word_ends = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
        maybe_unicode_space = (data[word_ends - 1] >= 0x80) & np.isin(
            data[word_ends - 2], _WIDE_SPACE_MARKS
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_ends[~maybe_unicode_space]] = is_boundary[text_bounds] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return cls(
            from_buffer(data, chunk_offsets),
            np.searchsorted(chunk_offsets, text_bounds),
        )


class ChunkCache:
    """A size-bounded cache of ``tokenize`` results per chunk, backed by Arrow arrays."""

    def __init__(self, tokenize: Callable[[list[str]], pa.ListArray]):
        self._tokenize = tokenize
        self._forget()

    def tokens(self, chunks: pa.Array) -> pa.ListArray:
        """Return the ``tokenize`` result for each chunk."""
        encoded = chunks.dictionary_encode()
        if (
            self._chunks.nbytes + self._lists.nbytes + 2 * self._hashes.nbytes
            > _MEMO_BYTES
        ):
            self._forget()
        entry_idx = self._entries(encoded.dictionary)
        return self._lists.take(entry_idx).take(encoded.indices)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the text boundaries. ``tokenize`` must return ids."""
        chunks = Chunks.of(texts)
        tokens = self.tokens(chunks.values)
        return (
            tokens.flatten().to_numpy().astype(TOKEN_ID_DTYPE),
            sizes_to_offsets(tokens.value_lengths())[chunks.bounds],
        )

    def _entries(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index. Look up by hash, compare bytes to confirm hits, and insert any misses."""
        values = distinct_chunks.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
        )
        hash_order = np.argsort(hashes)
        entry_idx = np.zeros(len(values), np.int64)
        is_cached = np.zeros(len(values), bool)
        if len(self._hashes):
            entry_idx[hash_order] = self._by_hash.take(
                np.searchsorted(self._hashes, hashes[hash_order]), mode="clip"
            )
            is_cached = pc.equal(
                self._chunks.take(entry_idx), distinct_chunks
            ).to_numpy(zero_copy_only=False)

        miss_idx = hash_order[~is_cached[hash_order]]
        entry_idx[miss_idx] = len(self._chunks) + np.arange(len(miss_idx))
        batches = np.array_split(
            values[miss_idx], len(miss_idx) // _CHUNK_BATCH_SIZE + 1
        )
        token_lists = [
            self._tokenize([chunk.decode(errors="replace") for chunk in batch])
            for batch in batches
        ]
        self._chunks = pa.concat_arrays([self._chunks, distinct_chunks.take(miss_idx)])
        self._lists = pa.concat_arrays([self._lists, *token_lists])
        insert_positions = np.searchsorted(self._hashes, hashes[miss_idx])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[miss_idx])
        self._by_hash = np.insert(self._by_hash, insert_positions, entry_idx[miss_idx])
        return entry_idx

    def _forget(self) -> None:
        self._chunks, self._lists = pa.array([], pa.binary()), self._tokenize([])
        self._hashes, self._by_hash = np.empty(0, np.uint64), np.empty(0, np.int64)


def library_encoder(definition: str) -> ChunkCache:
    """Build a cached token id encoder backed by the ``tokenizers`` library. No special tokens are added."""
    tokenizer = load_tokenizer(definition)

    def tokenize(chunks: list[str]) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    return ChunkCache(tokenize)
