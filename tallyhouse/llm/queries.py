"""Predefined corpus jobs over the ``documents``, ``embeddings`` and ``benchmark`` tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, coalesce, col, crc32, lit, size

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.jaccard import jaccard_join
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.neighbours import build_index, nearest_neighbours
from tallyhouse.llm.pieces import encode_and_verify
from tallyhouse.llm.token_store import read_tokens, write_tokens
from tallyhouse.llm.word_codes import get_tokenizer_path
from tallyhouse.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_ID = 2
QUERY_EVERY, NEIGHBOURS, RELAXATION = 50, 5, 1.5


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents, and count the lines removed from each document."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50, excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(build_index(vectors), queries, NEIGHBOURS, RELAXATION)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of matched items and the highest similarity."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        "leaks",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents are flagged ``held_out`` and not used in training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_files(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write token ids to a scratch store, then read back each document's offset, token count and checksum."""
    store_path = new_scratch_path(spark, "tokens")
    write_tokens(
        read_table(spark, folder, "documents"),
        store_path,
        get_tokenizer_path(BYTE_TOKENIZER, tokenizers),
        EOS_ID,
    )
    return read_tokens(spark, store_path, as_bytes=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def sentence_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, token count and round-trip check result."""
    return encode_and_verify(
        read_table(spark, folder, "documents"),
        get_tokenizer_path(PIECE_MODEL, tokenizers),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard_join(read_table(spark, folder, "documents"))
