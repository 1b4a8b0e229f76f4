"""Language identification using multinomial naive Bayes over hashed character n-grams.

Text is lowercased, and each run of non-letters is collapsed to a single space. Training counts the n-grams of all
labelled texts, pre-aggregating within each task so that only counts are shuffled. The model is a matrix of languages by
hash buckets, so its size does not depend on the corpus size. It is broadcast and multiplied by each batch's sparse
n-gram matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from tapewise.llm.batches import (
    Characters,
    batch_by_bytes,
    all_code_points,
    sizes_to_offsets,
)
from tapewise.llm.expressions import sanitize_text

UNDETERMINED = "und"
# Each language adds half a megabyte to the model.
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_FACTOR = 0x9E3779B1
_BATCH_BYTES = 2**19
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: sorted languages, their log priors, and per-language log probabilities of each bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame,
    smoothing: float = 0.1,
    max_languages: int = MAX_LANGUAGES,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a model on the full text of all documents with a non-null language. Rows are not deduplicated.

    Raises ``ValueError`` if there are more than ``max_languages`` languages, which bounds the amount of data that is
    collected and broadcast.
    """
    labelled = (
        docs.select(sanitize_text(text), col(lang).cast("string"))
        .toDF("text", "lang")
        .dropna()
    )
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    languages = tuple(doc_counts)
    hasher = _NgramHasher()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                counts = hasher.count(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                buckets = np.flatnonzero(counts)
                flat_indices = (
                    languages.index(language.as_py()) * _NUM_BUCKETS + buckets
                )
                yield pa.record_batch({"cell": flat_indices, "count": counts[buckets]})

    totals = (
        labelled.mapInArrow(count_ngrams, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    # Buckets unseen in training carry no evidence. Smoothing them would favour the language with the least text.
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, is_seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    n_docs = np.array(list(doc_counts.values()), float)
    return LanguageModel(languages, np.log(n_docs / n_docs.sum()), log_probabilities)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred`` and its posterior probability as ``score``.

    Text that is null or has no letters gets ``und`` and a score of 0, as does every row if the model has no languages.
    Ties go to the language that sorts first. Each row is scored independently, including duplicates. Existing columns
    with the output names are overwritten.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    hasher = _NgramHasher()

    @arrow_udf("lang_pred string, score double")
    def predict_language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in batch_by_bytes(batch, _BATCH_BYTES):
                log_likelihood, has_letter = hasher.multiply(
                    texts, broadcast_log_probs.value
                )
                log_joint = log_likelihood + log_priors
                posterior = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
                predicted = labels.take(
                    np.where(has_letter, log_joint.argmax(axis=1), len(labels) - 1)
                )
                yield pa.StructArray.from_arrays(
                    [predicted, pa.array(posterior * has_letter)],
                    ["lang_pred", "score"],
                )

    prediction = predict_language_udf(sanitize_text(text))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


class _NgramHasher:
    """Extracts hashed character n-grams from batches of texts."""

    def __init__(self) -> None:
        characters = all_code_points()
        self._is_letter = pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)
        is_mark = pc.match_substring_regex(characters, r"\p{M}").to_numpy(
            zero_copy_only=False
        )
        self._folded = np.where(
            self._is_letter | is_mark,
            Characters.of(pc.utf8_lower(characters)).points,
            _SPACE,
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the n-grams in each hash bucket across all texts."""
        counts = np.zeros(_NUM_BUCKETS, np.int64)
        for batch in batch_by_bytes(texts, _BATCH_BYTES):
            for buckets, invalid_positions in _hash_ngrams(*self._fold(batch)):
                counts += np.bincount(buckets, minlength=_NUM_BUCKETS)
                np.subtract.at(counts, buckets[invalid_positions], 1)
        return counts

    def multiply(
        self, texts: pa.Array, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram count matrix times the transposed weights, and a mask of texts that contain a letter.

        The buckets and offsets are the column indices and row pointers of a CSR matrix whose entries are all 1.
        """
        code_points, offsets = self._fold(texts)
        product = np.zeros((len(texts), len(weights)))
        for buckets, invalid_positions in _hash_ngrams(code_points, offsets):
            for column, bucket_weights in enumerate(weights):
                ngram_weights = bucket_weights.take(buckets)
                ngram_weights[invalid_positions] = 0
                product[:, column] += np.add.reduceat(
                    ngram_weights, offsets[:-1], dtype=np.float64
                )
        return product, np.logical_or.reduceat(
            self._is_letter[code_points], offsets[:-1]
        )

    def _fold(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Normalise each text, padded with a space on both sides, and return the code points and text offsets."""
        space = pa.scalar(" ", texts.type)
        separator = pa.scalar("", texts.type)
        characters = Characters.of(
            pc.binary_join_element_wise(space, texts, space, separator)
        )
        code_points = self._folded[characters.points]
        is_space = code_points == _SPACE
        keep = ~(is_space & characters.following(is_space, False))
        return code_points[keep], sizes_to_offsets(
            np.add.reduceat(keep, characters.text_offsets[:-1], dtype=np.int64)
        )


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the bucket of the n-gram at every position and the positions that cross a text boundary."""
    hashes = np.zeros(len(code_points), np.uint32)
    invalid_positions = np.zeros(0, np.int64)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + np.roll(code_points, -shift)) * np.uint32(_HASH_FACTOR)
        yield (hashes >> (32 - _BUCKET_BITS)).astype(np.intp), invalid_positions
        invalid_positions = np.union1d(
            invalid_positions, np.maximum(offsets[1:] - 1 - shift, 0)
        )
