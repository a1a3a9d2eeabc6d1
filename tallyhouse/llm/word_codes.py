"""Shared tokenizer utilities: loading model files and caching token ids per distinct word."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tallyhouse.llm import ragged
from tallyhouse.sources.files import HadoopFileSystem

# Number of bytes of text to split into words at a time.
CHUNK_BYTES = 2**22
# Approximate size limit, in bytes, of each worker's cache of words and token ids.
CACHE_BYTES = 2**24


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{(folder or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


def read_model(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path, or from a URI through the session's Hadoop file system."""
    return (
        HadoopFileSystem(spark, path).read(path)
        if "://" in path
        else Path(path).read_bytes()
    )


class WordTokenCache:
    """Caches token ids per word, for tokenizers whose tokens never cross word boundaries.

    ``encode`` maps an array of distinct byte strings to an array of token id lists. When the cache is full, the most
    recently added half is evicted, since frequent words tend to appear early.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._encode = encode
        self._memory_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.Array:
        """Return the token ids of each text. ``is_word_start`` marks the bytes at which a text may be split."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        # Dictionary encoding assigns indices in order of first appearance, so cached words keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._words, ragged.to_bytes(data, word_offsets)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(self._words[num_cached:])]
        )
        token_ids = self._ids.take(dict_encoded.indices[num_cached:])
        while self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Arrow would otherwise retain the hash table's memory, which the executor JVM on the same host needs more.
        pa.default_memory_pool().release_unused()
        return ragged.to_lists(
            token_ids.values,
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )
