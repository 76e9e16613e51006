"""Byte-pair encoding with a priority queue over a linked list, and decoding by concatenation.

The vocabulary, merges and preprocessing settings come from a tokenizer's JSON file. Normalization and
pre-tokenization are delegated to the ``tokenizers`` library because they depend on its Unicode tables; merging and
decoding are implemented here. All three operators work row by row, with no shuffle. A null text or id list is
treated as empty, and duplicate rows are preserved.
"""

import json
import re
from collections.abc import Mapping, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lakemart.llm.tasks import as_buffer, derive_columns, from_buffer
from lakemart.llm.tokens import (
    TOKEN_ID_DTYPE,
    ChunkCache,
    added_tokens,
    load_tokenizer,
    resident,
    broadcast_tokenizer,
)

# Maps a pair of adjacent symbols to (merge rank, merged symbol).
Merges = Mapping[tuple[int, int], tuple[int, int]]

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "fuse_unk",
    "byte_fallback",
    "ignore_merges",
)
_SENTINEL = -1


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text``, adding ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit integers)."""
    tokenizer_bc = _validate_and_broadcast_tokenizer(docs, tokenizer_path)
    output_types = {"n_tokens": "bigint", "ids": "binary"}
    return derive_columns(
        docs,
        ["text"],
        output_types,
        lambda texts: resident(Codec, tokenizer_bc.value).encode(texts),
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a new ``decoded`` text column. Out-of-vocabulary ids are skipped."""
    tokenizer_bc = _validate_and_broadcast_tokenizer(df, tokenizer_path)
    return derive_columns(
        df,
        ["ids"],
        {"decoded": "string"},
        lambda ids: [resident(Codec, tokenizer_bc.value).decode(ids)],
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    tokenizer_bc = _validate_and_broadcast_tokenizer(docs, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        codec = resident(Codec, tokenizer_bc.value)
        counts, ids = codec.encode(texts)
        return [counts, ids, codec.decode(ids)]

    return derive_columns(
        docs,
        ["text"],
        {"n_tokens": "bigint", "ids": "binary", "decoded": "string"},
        encode_and_decode,
    )


def merge_symbols(word: Sequence[int], merges: Merges) -> list[int]:
    """Repeatedly apply the lowest-ranked merge, leftmost first, until none applies. Runs in O(n log n).

    Symbols form a doubly linked list between two sentinels. The heap uses lazy deletion: an entry whose
    pair has changed since it was pushed is skipped when popped.
    """
    symbols = [_SENTINEL, *word, _SENTINEL]
    prev_pos = list(range(-1, len(word) + 1))
    next_pos = list(range(1, len(word) + 3))
    heap = [
        (*merge, pos)
        for pos, merge in enumerate(map(merges.get, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    while heap:
        rank, merged, pos = heappop(heap)
        second_pos = next_pos[pos]
        if merges.get((symbols[pos], symbols[second_pos])) != (rank, merged):
            continue
        left, right = prev_pos[pos], next_pos[second_pos]
        symbols[pos], symbols[second_pos] = merged, _SENTINEL
        next_pos[pos], prev_pos[right] = right, pos
        if merge := merges.get((symbols[left], merged)):
            heappush(heap, (*merge, left))
        if merge := merges.get((merged, symbols[right])):
            heappush(heap, (*merge, pos))
    return [symbol for symbol in symbols if symbol != _SENTINEL]


class Codec:
    """BPE encoder and decoder for Arrow arrays, built from a tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        added = added_tokens(definition)
        model = config["model"]
        decoder = (config.get("decoder") or {}).get("type")
        unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
        unsupported += [
            option
            for token in added
            for option in ("single_word", "lstrip", "normalized")
            if token[option]
        ]
        if model["type"] != "BPE" or decoder not in (None, "ByteLevel") or unsupported:
            raise ValueError(
                f"Not a plain BPE tokenizer: {model['type']}, decoder {decoder}, options {unsupported}"
            )

        tokenizer = load_tokenizer(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._vocabulary = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._unknown = vocab.get(model.get("unk_token"))
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._added = {token["content"]: token["id"] for token in added}
        added_patterns = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._added_pattern = re.compile(f"({'|'.join(added_patterns) or '(?!)'})")
        self._word_ids = lru_cache(maxsize=1 << 16)(self._encode_word)
        self._memo = ChunkCache(
            lambda chunks: pa.array(
                map(self._encode_chunk, chunks), pa.list_(pa.uint32())
            )
        )

        # Without a decoder, tokens are emitted verbatim and separated by spaces.
        to_bytes, self._separator = (
            (_token_to_bytes, b"") if decoder else (str.encode, b" ")
        )
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in (vocab | self._added).items()
        }
        self._strings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the token count and packed token ids of each text."""
        ids, offsets = self._memo.ids(texts)
        return pa.array(np.diff(offsets)), from_buffer(ids, offsets)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = as_buffer(packed_ids)
        tokens = self._strings.take(
            np.minimum(data.view(TOKEN_ID_DTYPE), len(self._strings) - 1)
        )
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        num_skipped = np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        token_lists = pa.ListArray.from_arrays(
            pa.array(offsets - num_skipped, pa.int32()), tokens.drop_null()
        )
        joined = pc.binary_join(token_lists, pa.scalar(self._separator))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(chunk):
            if part in self._added:
                ids.append(self._added[part])
                continue
            text = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            for word, _ in (
                [(text, None)]
                if self._splitter is None
                else self._splitter.pre_tokenize_str(text)
            ):
                ids += self._word_ids(word)
        return ids

    def _encode_word(self, word: str) -> list[int]:
        chars = [*word[:-1], word[-1] + self._word_end] if word else []
        symbols = (self._vocabulary.get(char, self._unknown) for char in chars)
        return merge_symbols(
            [symbol for symbol in symbols if symbol is not None], self._merges
        )


@lru_cache(maxsize=1)
def _unicode_to_byte_map() -> dict[str, int]:
    """Map byte-level characters to bytes. Visible Latin-1 maps to itself; other bytes are numbered from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _token_to_bytes(token: str) -> bytes:
    byte_values = list(map(_unicode_to_byte_map().get, token))
    return token.encode() if None in byte_values else bytes(byte_values)


def _validate_and_broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast:
    """Broadcast the tokenizer, failing on the driver before any task starts if it is unsupported."""
    tokenizer_bc = broadcast_tokenizer(df.sparkSession, tokenizer_path)
    Codec(tokenizer_bc.value)
    return tokenizer_bc
