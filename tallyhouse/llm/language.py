"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text, pre-aggregating within each partition before the shuffle.
Prediction broadcasts the log-probability matrix and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.llm import ragged
from tallyhouse.llm.corpus import with_fields
from tallyhouse.llm.workers import make_arrow_udf, ship_library

UNDETERMINED = "und"
# Maximum matrix size (languages x buckets). Limits the collected and broadcast matrix to 256 MiB.
MAX_MATRIX_CELLS = 2**26

# The odd number nearest to 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class CharNgrams:
    """Feature extractor that hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse matrix (bucket indices, row offsets) for each n-gram length, with one row per text.

        Texts are lowercased and padded with spaces, so that n-grams never span adjacent texts in the batch.
        """
        padding = self.longest - 1
        padded = pc.binary_join_element_wise(
            " " * padding, pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
        lengths = pc.utf8_length(padded).to_numpy()
        code_points = np.frombuffer(
            str(ragged.from_bytes(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        is_ngram_end = np.ones(len(code_points), bool)
        is_ngram_end[
            ragged.concat_ranges(
                ragged.sizes_to_offsets(lengths)[:-1], np.full(len(texts), padding)
            )
        ] = False
        offsets = ragged.sizes_to_offsets(lengths - padding)
        hashes = np.zeros(len(code_points) - padding, np.uint32)
        for lag in range(self.longest):
            hashes = (
                (hashes ^ (hashes >> 15))
                + code_points[padding - lag : len(code_points) - lag]
            ) * _HASH_MULTIPLIER
            yield (hashes[is_ngram_end[padding:]] >> (32 - self.bits)).astype(
                np.intp
            ), offsets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: sorted languages, their log-priors and a row of bucket log-probabilities for each."""

    grams: CharNgrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probability of each language, with one row per text."""
        scores = np.tile(self.log_priors, (len(texts), 1))
        for chunk in ragged.text_chunk_slices(texts, 2**16):
            for buckets, offsets in self.grams.of(texts[chunk]):
                for language_index, log_probs in enumerate(self.log_probabilities):
                    scores[chunk, language_index] += ragged.segment_sums(
                        log_probs.take(buckets), offsets
                    )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame, ngrams: CharNgrams = CharNgrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` and ``lang`` of every row where both are non-null, including duplicate rows.

    With no such rows, the model has no languages. Raises ``ValueError`` if it would exceed ``MAX_MATRIX_CELLS``.
    """
    labelled_df = docs.select("text", "lang").dropna()
    num_buckets = 2**ngrams.bits
    max_languages = MAX_MATRIX_CELLS // num_buckets
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().take(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"a model of {num_buckets} buckets has room for {max_languages} languages; use fewer bits"
        )
    languages = tuple(doc_counts)

    counts = np.full((len(languages), num_buckets), smoothing, np.float32)
    totals = (
        _count_ngrams(labelled_df, ngrams, languages)
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts.reshape(-1)[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    counts /= counts.sum(axis=1, keepdims=True, dtype=np.float64)
    priors = np.array(list(doc_counts.values()), np.float64)
    return LanguageModel(
        ngrams, languages, np.log(priors / priors.sum()), np.log(counts, out=counts)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most probable language of the full ``text``, and ``score``, its probability.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. All rows are kept, including duplicates; empty input yields empty output.
    Existing ``lang_pred`` and ``score`` columns are overwritten; all other columns pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        posteriors = broadcast_model.value.posteriors(texts.fill_null(""))
        top_languages = pa.array(broadcast_model.value.languages).take(
            posteriors.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [top_languages, posteriors.max(axis=1)], ["lang_pred", "score"]
        )

    result = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model.languages:
        prediction = make_arrow_udf(
            docs.sparkSession, predict, "lang_pred string, score double"
        )("text")
        result = when(col("text").rlike(r"\p{L}"), prediction).otherwise(result)
    return with_fields(docs, result, ["lang_pred", "score"])


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.9
) -> DataFrame:
    """Keep rows whose language ``identify_languages`` detects with at least ``min_score``. Rows are unchanged."""
    scored_df = identify_languages(docs.select("text", struct("*").alias("row")), model)
    return scored_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _count_ngrams(
    labelled_df: DataFrame, ngrams: CharNgrams, languages: tuple[str, ...]
) -> DataFrame:
    """Return a per-partition n-gram ``count`` for each nonzero ``cell`` of the language-by-bucket matrix."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 2**ngrams.bits), np.int64)
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                bucket_counts = counts[languages.index(language.as_py())]
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in ragged.text_chunk_slices(texts):
                    for buckets, _ in ngrams.of(texts[chunk]):
                        bucket_counts += np.bincount(
                            buckets, minlength=len(bucket_counts)
                        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": cells.astype(np.int32), "count": counts.take(cells)}
        )

    ship_library(labelled_df.sparkSession)
    return labelled_df.mapInArrow(count_partition, "cell int, count bigint")
