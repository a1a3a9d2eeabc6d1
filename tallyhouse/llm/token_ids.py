"""Encode text with a Hugging Face ``tokenizers`` file, caching ids so each distinct word is tokenized only once."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm import ragged
from tallyhouse.llm.word_codes import WordTokenCache

_WORD_BATCH_SIZE = 512


class TokenEncoder:
    """Produces the same ids as tokenizing each full text, without adding special tokens, truncating or padding."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.greatest_id = max(vocabulary.values())
        # A byte-level token has one character per input byte.
        self._token_bytes = np.zeros(self.greatest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._codes = (
            WordTokenCache(self._encode_words)
            if self._keeps_words_apart(vocabulary)
            else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Nulls are treated as empty."""
        if self._codes is None:
            encodings = (
                self._tokenizer.encode(text or "", add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return pa.array(
                (encoding.ids for encoding in encodings), pa.list_(pa.int32())
            )
        data, offsets = ragged.from_bytes(texts)
        return self._codes.encode(data, offsets, _token_starts(data))

    def _keeps_words_apart(self, vocabulary: dict[str, int]) -> bool:
        """Return whether text reaches the standard ByteLevel pre-tokenizer unchanged, as ``_token_starts`` assumes."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and all(
                token.content.isascii() and set(token.content).isdisjoint(" \n.,")
                for token in added_tokens
            )
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = words.view(pa.large_string())
        batches = (
            texts[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(texts), _WORD_BATCH_SIZE)
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._encode_group, batches)), np.int32
        )
        _, word_offsets = ragged.from_bytes(words)
        return ragged.to_lists(
            ids,
            np.searchsorted(
                ragged.sizes_to_offsets(self._token_bytes[ids]), word_offsets
            ),
        )

    def _encode_group(self, words: pa.Array) -> list[int]:
        batch = words.to_numpy(zero_copy_only=False).tolist()
        return self._tokenizer.encode_batch_fast(
            [batch], is_pretokenized=True, add_special_tokens=False
        )[0].ids


@lru_cache(1)
def token_encoder(definition: bytes) -> TokenEncoder:
    """Return the process's cached encoder, so that its word cache is reused across tasks."""
    return TokenEncoder(definition)


def _token_starts(data: np.ndarray) -> np.ndarray:
    """Flag bytes where the ByteLevel pre-tokenizer always splits and where pre-splitting leaves the tokens unchanged.

    These are a space or newline after a known non-whitespace character, a visible ASCII character after such a
    newline, and a period or comma after an ASCII letter.
    """

    def in_range(low: int, high: int, values: np.ndarray = data) -> np.ndarray:
        return (values >= low) & (values <= high)

    is_visible = in_range(ord("!"), ord("~"))
    is_newline = data == ord("\n")
    # In UTF-8, all non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    after_non_whitespace = np.zeros(len(data), bool)
    after_non_whitespace[1:] = is_visible[:-1]
    after_non_whitespace[2:] |= in_range(0xC3, 0xDF)[:-2]
    after_non_whitespace[3:] |= (in_range(0xE4, 0xEF) | (data == 0xE0))[:-3]
    is_start = after_non_whitespace & (is_newline | (data == ord(" ")))
    is_start[1:] |= (is_start & is_newline)[:-1] & is_visible[1:]
    is_start[1:] |= (
        in_range(ord("a"), ord("z"), data | 0x20)[:-1]
        & ((data == ord(".")) | (data == ord(",")))[1:]
    )
    return is_start
