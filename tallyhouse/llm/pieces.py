"""Distributed SentencePiece encoding and decoding.

Each task normalizes its texts with the model, splits them into words, and runs the shared-prefix Viterbi search on
the sorted, distinct words that are not yet cached. No shuffle is needed. The sentencepiece package is only used to
load the model and normalize text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import ragged
from tallyhouse.llm.viterbi import UnigramLattice, BpeLattice
from tallyhouse.llm.word_codes import CHUNK_BYTES, WordTokenCache, read_model
from tallyhouse.llm.workers import make_arrow_udf, map_batches

# The character that represents a space in a piece, and the decoded form of the unknown piece.
WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "

_WORD_BATCH_SIZE = 2**15


def encode_pieces(
    docs: DataFrame, model_path: str, *, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of the full ``text``, without BOS or EOS ids.

    Null text yields null and empty text yields an empty array. All rows are preserved, including duplicates, and
    empty input gives empty output. An existing output column is overwritten; other columns pass through. Ties between
    merges are resolved left to right.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        read_model(docs.sparkSession, model_path)
    )
    encode_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: _get_codec(model.value).encode(texts),
        "array<int>",
    )
    return docs.withColumn(ids, encode_udf(text))


def decode_pieces(
    df: DataFrame, model_path: str, *, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Add a ``text`` column with the normalized text decoded from ``ids``.

    As in any SentencePiece decoder, a literal ``WORD_BOUNDARY_MARKER`` decodes to a space. Null yields null and an
    empty array yields an empty string. Control ids are skipped, null or out-of-range ids decode to ``UNKNOWN_TEXT``,
    and invalid UTF-8 bytes become U+FFFD. Rows and columns are preserved as in ``encode_pieces``.
    """
    model = df.sparkSession.sparkContext.broadcast(
        read_model(df.sparkSession, model_path)
    )
    decode_udf = make_arrow_udf(
        df.sparkSession,
        lambda id_lists: _get_codec(model.value).decode(id_lists),
        "string",
    )
    return df.withColumn(text, decode_udf(ids))


def encode_and_verify(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the input text) per row.

    Equivalent to ``encode_pieces`` followed by ``decode_pieces``, but run in the same worker, a few megabytes at a
    time. Null text yields null ids and zero tokens, and passes the round-trip check. Other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        read_model(docs.sparkSession, model_path)
    )

    def round_trip_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(model.value)
        for chunk in ragged.text_chunk_slices(batch["text"], CHUNK_BYTES):
            texts = batch["text"][chunk]
            ids = codec.encode(texts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "ids": ids,
                    "n_tokens": pc.list_value_length(ids).fill_null(0).cast(pa.int64()),
                    "round_trip": pc.equal(codec.decode(ids), texts).fill_null(True),
                }
            )

    input_df = docs.select(col("doc_id").cast("bigint"), "text")
    return map_batches(
        input_df,
        round_trip_batch,
        "doc_id bigint, ids array<int>, n_tokens bigint, round_trip boolean",
    )


class PieceCodec:
    """Encodes and decodes Arrow batches with a serialized BPE or unigram model. Pieces must not span words."""

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        pieces, byte_ids, decoded_pieces = {}, {}, []
        for piece_id in range(self._model.get_piece_size()):
            piece = self._model.id_to_piece(piece_id)
            if self._model.is_byte(piece_id):
                byte_ids[byte := int(piece.strip("<>"), 16)] = piece_id
                decoded_pieces.append(bytes([byte]))
            elif self._model.is_unknown(piece_id):
                decoded_pieces.append(UNKNOWN_TEXT.encode())
            elif self._model.is_control(piece_id) or self._model.is_unused(piece_id):
                decoded_pieces.append(b"")
            else:
                pieces[piece] = piece_id, self._model.get_score(piece_id)
                decoded_pieces.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        ):
            raise ValueError("the model has pieces that span words")

        # BPE scores are integer ranks, whereas unigram scores are log-probabilities.
        lattice_cls = (
            BpeLattice
            if all(score.is_integer() for _, score in pieces.values())
            else UnigramLattice
        )
        self._lattice = lattice_cls(
            pieces,
            [piece_id for _, piece_id in sorted(byte_ids.items())],
            self._model.unk_id(),
        )
        self._codes = WordTokenCache(self._encode_words)
        self._lines_end_words = not any("\n" in piece[:-1] for piece in pieces)
        self._spellings = pa.array(decoded_pieces, pa.large_binary())
        # If the model prepends a boundary marker (dummy prefix), decoding strips it from the first piece.
        self._opens_text = np.zeros(len(decoded_pieces), bool)
        if self._model.normalize("a").startswith(WORD_BOUNDARY_MARKER):
            self._opens_text[
                [
                    piece_id
                    for piece, (piece_id, _) in pieces.items()
                    if piece.startswith(WORD_BOUNDARY_MARKER)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        encoded = []
        for chunk in ragged.text_chunk_slices(texts, CHUNK_BYTES):
            raw_texts = texts[chunk].cast(pa.large_binary()).fill_null(b"").to_pylist()
            data, offsets = ragged.from_bytes(
                pa.array(map(self._model.normalize, raw_texts), pa.large_binary())
            )
            encoded.append(self._codes.encode(data, offsets, self._word_starts(data)))
        return _propagate_nulls(texts, pa.concat_arrays(encoded))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        decoded = []
        for chunk in ragged.chunk_slices(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), 2**18
        ):
            ids, id_offsets = ragged.from_lists(id_lists[chunk])
            ids = np.where(
                (ids >= 0) & (ids < len(self._spellings)), ids, self._model.unk_id()
            ).astype(np.int32)
            data, byte_offsets = ragged.from_bytes(self._spellings.take(ids))
            starts, ends = byte_offsets[id_offsets[:-1]], byte_offsets[id_offsets[1:]]
            non_empty = np.flatnonzero(starts < ends)
            starts[non_empty] += self._opens_text[
                ids[np.searchsorted(byte_offsets, starts[non_empty], "right") - 1]
            ]
            texts = (
                str(data[start:end], "utf-8", "replace")
                for start, end in zip(starts, ends)
            )
            decoded.append(pa.array(texts, pa.string()))
        return _propagate_nulls(id_lists, pa.concat_arrays(decoded))

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Flag word starts: the first boundary marker in a run, and the byte after a newline if no piece spans one."""
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        is_marker = np.zeros(len(data), bool)
        is_marker[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_start = is_marker.copy()
        is_start[3:] &= ~is_marker[:-3]
        if self._lines_end_words:
            is_start[1:] |= data[:-1] == ord("\n")
        return is_start

    def _encode_words(self, words: pa.Array) -> pa.Array:
        order = pc.sort_indices(words)
        sorted_words = words.take(order).view(pa.large_string())
        batches = (
            sorted_words[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(sorted_words), _WORD_BATCH_SIZE)
        )
        segmented = (
            self._lattice.segment(batch.to_numpy(zero_copy_only=False))
            for batch in batches
        )
        ids = pa.chunked_array(segmented, pa.list_(pa.int32())).combine_chunks()
        return ids.take(pc.sort_indices(order))


@lru_cache(1)
def _get_codec(model: bytes) -> PieceCodec:
    """Return the worker's cached codec, so that its word cache is reused across tasks."""
    return PieceCodec(model)


def _propagate_nulls(inputs: pa.Array, results: pa.Array) -> pa.Array:
    """Return ``results`` with nulls wherever ``inputs`` is null."""
    return (
        pc.if_else(inputs.is_valid(), results, None) if inputs.null_count else results
    )
