"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended-spectrum presence kernel (Popescu and Ionescu, 2013): the
cosine-normalised count of character n-grams, up to a maximum length, that two texts share.
The solution is approximated with a small set of landmark texts (the Nyström method), and each
language is fitted one-vs-rest. The normal equations are aggregated on the executors; their size
depends on the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udf, col, count, row_number, xxhash64

from filefeed.llm.batches import Batches, Columns, map_batches, run_start_mask
from filefeed.scratch import materialize
from filefeed.session import ship_package

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

# Bit width of the hash that identifies an n-gram.
_NGRAM_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_BATCH = 64
_NGRAMS_PER_BATCH = 1 << 18
_PRODUCT_COLUMNS = 1 << 13
_TRAINING_TASKS = 8
# Inverse softmax temperature. With targets of +1 and -1, a confident prediction scores above 0.999.
_SHARPNESS = 5.0


class Spectrum:
    """The n-gram vocabulary of the landmarks. Only these n-grams can match in the kernel."""

    def __init__(self, max_ngram_length: int, landmarks: list[np.ndarray]):
        self.longest = max_ngram_length
        self.grams = np.unique(np.concatenate([np.empty(0, np.uint32), *landmarks]))

    def project(
        self, texts: pa.Array, get_matrix_rows: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Multiply the texts' unit presence vectors by a matrix with one row per known n-gram."""
        vocab_size = len(self.grams)
        hash_to_index = np.full(1 << _NGRAM_HASH_BITS, vocab_size, np.int32)
        hash_to_index[self.grams] = np.arange(vocab_size)
        products = [get_matrix_rows(np.empty(0, int))]
        for batch in _batch_ngram_sets(
            _hash_ngrams(text.as_py() or "", self.longest) for text in texts
        ):
            ngram_counts = np.array([len(ngrams) for ngrams in batch])
            indices = hash_to_index[np.concatenate(batch)]
            seen = np.zeros(vocab_size + 1, bool)
            seen[indices] = True
            presence = np.zeros((len(batch), seen.sum()), np.float32)
            presence[
                np.repeat(np.arange(len(batch)), ngram_counts),
                (np.cumsum(seen) - 1)[indices],
            ] = 1
            columns = np.flatnonzero(seen[:vocab_size])
            product = np.zeros((len(batch), products[0].shape[1]))
            for start in range(0, len(columns), _PRODUCT_COLUMNS):
                chunk = columns[start : start + _PRODUCT_COLUMNS]
                product += presence[:, start : start + len(chunk)] @ get_matrix_rows(
                    chunk
                )
            products.append(product / np.sqrt(ngram_counts)[:, None])
        return np.concatenate(products)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model. ``weights`` is the landmarks' presence matrix times their coefficients."""

    languages: list[str]
    spectrum: Spectrum
    weights: np.ndarray

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Classify the full text and return a struct of ``lang_pred`` and a ``score`` from 0 to 1.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model
        has no languages. Ties go to the language that sorts first.
        """
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("lang_pred string, score double")
        def classify(texts: pa.Array) -> pa.Array:
            return broadcast_model.value._classify(texts)

        # Prevent the optimizer from duplicating the UDF call in every expression that uses it.
        return classify.asNondeterministic()(text)

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            outputs = self.spectrum.project(
                texts.filter(has_letters), self.weights.__getitem__
            )
            exp_logits = np.exp(
                _SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True))
            )
            row_mask = has_letters.to_numpy(zero_copy_only=False)
            predictions[row_mask] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[row_mask] = 1 / exp_logits.sum(axis=1)
        columns = [pa.array(predictions, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit(
    labelled: DataFrame,
    max_ngram_length: int = 4,
    landmarks: int = 384,
    examples_per_language: int = 2000,
    ridge: float = 1e-3,
) -> LanguageClassifier:
    """Fit a classifier on ``text`` and ``lang``, ignoring rows with no label or no letters.

    The model is fitted on at most ``examples_per_language`` texts per language, sampled by hash,
    and languages are weighted equally. The ``landmarks`` are split evenly across languages.
    """
    sample = materialize(_sample_per_language(labelled, examples_per_language))
    counts = dict(sample.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(counts)
    if not languages:
        return LanguageClassifier(
            [], Spectrum(max_ngram_length, []), np.empty((0, 0), np.float32)
        )

    landmark_texts = sample.filter(col("position") <= -(-landmarks // len(languages)))
    ngram_sets = _collect_ngram_sets(landmark_texts, max_ngram_length)
    spectrum = Spectrum(max_ngram_length, ngram_sets)
    rows_by_landmark = [
        np.searchsorted(spectrum.grams, ngrams) for ngrams in ngram_sets
    ]
    packed = np.zeros((len(spectrum.grams), -(-len(rows_by_landmark) // 8)), np.uint8)
    for landmark, rows in enumerate(rows_by_landmark):
        packed[rows, landmark // 8] |= 0x80 >> (landmark % 8)
    get_presence_rows = partial(_unpack_bit_rows, packed, len(rows_by_landmark))

    class_weights = {
        language: 1 / (counts[language] * len(languages)) for language in languages
    }
    gram_matrix, moments = _compute_normal_equations(
        sample, spectrum, get_presence_rows, class_weights
    )
    kernel = np.zeros_like(gram_matrix)
    for start in range(0, len(packed), _PRODUCT_COLUMNS):
        block = get_presence_rows(slice(start, start + _PRODUCT_COLUMNS))
        kernel += block.T @ block
    # Use least squares because duplicate landmarks make the system singular.
    coefficients = np.linalg.lstsq(gram_matrix + ridge * kernel, moments, rcond=1e-12)[
        0
    ]

    weights = np.zeros((len(spectrum.grams), len(languages)))
    for rows, coefficient in zip(rows_by_landmark, coefficients):
        weights[rows] += coefficient
    return LanguageClassifier(languages, spectrum, weights.astype(np.float32))


def _sample_per_language(labelled: DataFrame, examples_per_language: int) -> DataFrame:
    """Sample distinct texts per language by hash, so only the sampled texts are shuffled."""
    valid_rows = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed_texts = valid_rows.select("lang", "text", xxhash64("text").alias("hash"))
    position = row_number().over(Window.partitionBy("lang").orderBy("hash"))
    distinct_hashes = materialize(hashed_texts.select("lang", "hash").distinct())
    # Hashes are uniform, so prefilter with a cutoff that oversamples before the exact ranking.
    fraction = (2 * examples_per_language + 64) / count("*")
    cutoffs = distinct_hashes.groupBy("lang").agg(
        ((2 * fraction - 1) * 2.0**63).alias("cutoff")
    )
    sampled_hashes = (
        distinct_hashes.join(cutoffs.limit(MAX_LANGUAGES + 1).hint("broadcast"), "lang")
        .filter(col("hash") <= col("cutoff"))
        .select("lang", "hash", position.alias("position"))
        .filter(col("position") <= examples_per_language)
    )
    return hashed_texts.join(
        sampled_hashes.hint("broadcast"), ["lang", "hash"]
    ).dropDuplicates(["lang", "hash"])


def _collect_ngram_sets(
    landmarks: DataFrame, max_ngram_length: int
) -> list[np.ndarray]:
    def hash_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "grams": [
                    _hash_ngrams(text.as_py(), max_ngram_length).tobytes()
                    for text in batch["text"]
                ]
            }

    rows = map_batches(landmarks.select("text"), hash_batches, "grams binary").collect()
    return [np.frombuffer(row.grams, np.uint32) for row in sorted(rows)]


def _compute_normal_equations(
    sample: DataFrame,
    spectrum: Spectrum,
    get_presence_rows: Callable,
    class_weights: dict[str, float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return K'WK and K'WY for the sample-landmark kernel matrix K, weights W and targets Y."""

    def aggregate_partition(batches: Batches) -> Iterator[Columns]:
        total = None
        for batch in batches:
            labels = pc.index_in(
                batch["lang"], pa.array(list(class_weights))
            ).to_numpy()
            kernel = spectrum.project(batch["text"], get_presence_rows)
            targets = 2 * np.eye(len(class_weights))[labels] - 1
            weighted_kernel = (
                kernel * np.array(list(class_weights.values()))[labels, None]
            )
            sums = weighted_kernel.T @ np.hstack([kernel, targets])
            total = sums if total is None else total + sums
        if total is not None:
            yield {"landmarks": [len(total)], "sums": [total.tobytes()]}

    partitioned_sample = sample.select("lang", "text").repartition(_TRAINING_TASKS)
    rows = map_batches(
        partitioned_sample, aggregate_partition, "landmarks int, sums binary"
    ).collect()
    sums = sum(np.frombuffer(row.sums).reshape(row.landmarks, -1) for row in rows)
    return sums[:, : len(sums)], sums[:, len(sums) :]


def _hash_ngrams(text: str, max_ngram_length: int) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the lowercased, space-padded text."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    hashes = [(code_points + np.uint32(1)) * _HASH_MULTIPLIER]
    for length in range(1, max_ngram_length):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[length:])
            * _HASH_MULTIPLIER
        )
    ngrams = np.sort(np.concatenate(hashes) >> (32 - _NGRAM_HASH_BITS))
    return ngrams[run_start_mask(ngrams)]


def _batch_ngram_sets(ngram_sets: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    batch, ngram_count = [], 0
    for ngrams in ngram_sets:
        if batch and (
            len(batch) == _TEXTS_PER_BATCH
            or ngram_count + len(ngrams) > _NGRAMS_PER_BATCH
        ):
            yield batch
            batch, ngram_count = [], 0
        batch.append(ngrams)
        ngram_count += len(ngrams)
    if batch:
        yield batch


def _unpack_bit_rows(
    packed: np.ndarray, width: int, rows: np.ndarray | slice
) -> np.ndarray:
    return np.unpackbits(packed[rows], axis=1, count=width).astype(np.float32)
