"""Train a distributed trigram language model on a corpus of any size and score documents with it.

The probability of word w in context h is P(w | h) = (c(hw) + m P(w | h')) / (c(h) + m), where h' is
h without its first word and m is the prior strength (MacKay and Peto, 1995). Unigrams use add-one
smoothing. Each n-gram's value includes the backoff weights it incurs as the context of the next
word (Heafield, Koehn and Lavie, 2012). A document's log probability is therefore the sum of one
quantized value per token: that of the longest n-gram ending at the token.

N-grams are stored in reverse word order in a sharded trie, and no task holds more than one shard.
Each corpus chunk's distinct trigrams are shuffled to their shards for lookup, and the results are
regrouped by chunk.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from filefeed.llm import ngram_trie
from filefeed.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    Batches,
    Columns,
    from_flat_bytes,
    map_batches,
    map_cogroups,
    map_each_group,
    pack_ints,
    run_boundaries,
    unpack_ints,
)
from filefeed.llm.shared_files import new_file, open_file
from filefeed.llm.vocabulary import (
    END,
    TokenFrequencies,
    encode_chunks,
    build_vocabulary,
    split_chunks,
)
from filefeed.llm.windows import mix64
from filefeed.operators.joins import counted_side
from filefeed.operators.rowwise import task_count
from filefeed.scratch import materialize, materialize_result, make_scratch_path, store
from filefeed.storage import qualify_path

# Log10 values are stored as integer multiples of this step, so their sums are order-independent.
QUANTIZATION_STEP = 1 / 256
# Number of tokens a task processes at a time. Each token needs about 200 bytes of memory.
TOKENS_PER_TASK = 500_000

_LOOKUP_RESULT_SCHEMA = "shard int, chunk bigint, quanta binary, has_trie boolean"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
# Bigram counts are precomputed for the top N words. Any other bigram has a frequency below 1/N.
_NUM_FREQUENT_WORDS = 1024
_PIECES_PER_SHARD = 8


class ShardLayout(NamedTuple):
    """Maps trigrams to shards. Its size grows at most with the square root of the corpus size.

    N-grams are hash-partitioned by their last word. To limit skew, a word with more than ``piece``
    occurrences is salted with the previous word, and a bigram above the same threshold is also
    salted with the trigram's first word.
    """

    shards: int
    piece: int
    first_ids: np.ndarray
    counts: np.ndarray
    pair_counts: np.ndarray

    @property
    def frequencies(self) -> TokenFrequencies:
        return TokenFrequencies(self.first_ids, self.counts)

    def known_pair_counts(
        self, words: np.ndarray, prev_words: np.ndarray
    ) -> np.ndarray:
        """Look up precomputed bigram counts. Rare words map to the all-zero last row or column."""
        last_idx = len(self.pair_counts) - 1
        return self.pair_counts[
            np.minimum(words, last_idx), np.minimum(prev_words, last_idx)
        ]

    def deal_pairs(
        self, words: np.ndarray, prev_words: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bigram's partition key and the number of salt values for its trigrams."""
        num_salts = np.where(
            word_counts > 0, word_counts // self.piece + 1, self.shards
        )
        keys = mix64(
            mix64(words.view(np.uint64)) + (prev_words % num_salts).view(np.uint64)
        )
        return keys, self.known_pair_counts(words, prev_words) // self.piece + 1

    def shards_of(
        self, bigram_keys: np.ndarray, num_salts: np.ndarray, first_words: np.ndarray
    ) -> np.ndarray:
        keys = mix64(bigram_keys + (first_words % num_salts).view(np.uint64))
        return (keys >> np.uint64(32)).view(np.int64) * self.shards >> 32


@dataclass(frozen=True)
class LanguageModel:
    """A saved model: the ``vocabulary`` table, the tries listed in ``shards``, and the layout."""

    location: str
    layout: ShardLayout

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LanguageModel:
        location = qualify_path(spark, location)
        with open_file(f"{location}/layout.npz") as file:
            return cls(location, ShardLayout(**np.load(io.BytesIO(file.read()))))

    def score(self, docs: DataFrame, task_tokens: int = TOKENS_PER_TASK) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` per row, including duplicates.

        Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or
        empty text yields only the end token. ``score`` is the document's log10 probability,
        accurate to half a ``QUANTIZATION_STEP`` per token. ``base_score`` is its log10 probability
        under the add-one unigram model.
        """
        spark = docs.sparkSession

        def encode_corpus() -> DataFrame:
            chunks = materialize(
                split_chunks(docs, lit(False)), **LARGE_ROW_PARQUET_OPTIONS
            )
            vocabulary = spark.read.parquet(f"{self.location}/vocabulary")
            return encode_chunks(chunks, vocabulary, self.layout.frequencies.unknown)

        corpus = materialize_result(spark, encode_corpus, **LARGE_ROW_PARQUET_OPTIONS)
        # Salt the shard key to bound group size, even if the corpus is much larger than the model.
        num_salts = -(
            -_estimate_task_count(corpus, task_tokens) // int(self.layout.shards)
        )
        salted_key = col("shard").cast("bigint") * num_salts + pmod(
            xxhash64("chunk"), num_salts
        )
        shard_manifest, _ = counted_side(spark.read.parquet(f"{self.location}/shards"))
        requests = _build_trigram_blocks(self.layout, corpus).join(
            shard_manifest, "shard", "left"
        )

        def lookup_group(blocks: pa.Table) -> Iterator[Columns]:
            yield _lookup_trigrams(
                self,
                blocks,
                _unpack_blocks(blocks),
                bool(blocks["has_trie"][0].as_py()),
            )

        lookup_results = map_each_group(
            requests.withColumn("turn", salted_key),
            "turn",
            lookup_group,
            _LOOKUP_RESULT_SCHEMA,
        )
        return _compute_scores(self.layout, corpus, lookup_results)


def train(
    docs: DataFrame,
    training_filter: Column,
    location: str | None = None,
    task_tokens: int = TOKENS_PER_TASK,
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows matching ``training_filter`` and return the model and scores for all rows.

    N-grams are not pruned and rows are not deduplicated. If the training set is empty, every token
    is unknown and has probability 1. The model is written to ``location``, a new directory on
    shared storage, or to a scratch path by default. ``task_tokens`` does not affect the scores.
    """
    spark = docs.sparkSession
    location = (
        qualify_path(spark, location) if location else make_scratch_path(spark, "model")
    )
    frequencies = None

    def encode_corpus() -> DataFrame:
        nonlocal frequencies
        chunks = materialize(
            split_chunks(docs, training_filter), **LARGE_ROW_PARQUET_OPTIONS
        )
        vocabulary, frequencies = build_vocabulary(chunks)
        stored_vocabulary = store(vocabulary, f"{location}/vocabulary")
        return encode_chunks(chunks, stored_vocabulary, frequencies.unknown)

    corpus = materialize_result(spark, encode_corpus, **LARGE_ROW_PARQUET_OPTIONS)
    layout = _plan_layout(
        corpus, frequencies, _estimate_task_count(corpus, task_tokens)
    )
    model = LanguageModel(location, layout)

    # Training and scoring share one shuffle: build each shard's trie, then look up the same blocks.
    def build_and_query_trie(blocks: pa.Table) -> Iterator[Columns]:
        block_arrays = _unpack_blocks(blocks)
        has_trie = any(block[3].any() for block in block_arrays)
        if has_trie:
            levels = _build_trie_levels(
                layout,
                np.hstack([block.compress(block[3], 1) for block in block_arrays]),
            )
            ngram_trie.write_trie(
                levels, _trie_path(location, blocks["shard"][0].as_py())
            )
        yield _lookup_trigrams(model, blocks, block_arrays, has_trie)

    shard_results = map_each_group(
        _build_trigram_blocks(layout, corpus),
        "shard",
        build_and_query_trie,
        _LOOKUP_RESULT_SCHEMA,
    )
    lookup_results = materialize(shard_results, compression="zstd")
    store(lookup_results.select("shard", "has_trie").distinct(), f"{location}/shards")
    buffer = io.BytesIO()
    np.savez(buffer, **layout._asdict())
    with new_file(f"{location}/layout.npz") as file:
        file.write(buffer.getvalue())
    return model, _compute_scores(layout, corpus, lookup_results)


class _Chunk:
    """One unpacked row of the encoded corpus."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, row_idx: int):
        self.number = rows["chunk"][row_idx].as_py()
        self.ids = unpack_ints(rows["ids"][row_idx].as_py())
        self.tokens = unpack_ints(rows["tokens"][row_idx].as_py())
        # Wrapping around is safe: a chunk ends in END, the context of every document's first word.
        self.previous = np.roll(self.tokens, 1)
        self.starts = np.flatnonzero(self.previous == END)
        self.lengths = np.diff(self.starts, append=len(self.tokens))
        self.in_training = np.repeat(rows["training"][row_idx].as_py(), self.lengths)

    def trigrams(
        self, layout: ShardLayout
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct trigrams in shard order, their shards, and each token's trigram index."""
        first_tokens = np.where(self.previous == END, END, np.roll(self.previous, 1))
        bits = len(self.ids).bit_length()
        paths = np.stack([(self.tokens << bits) | self.previous, first_tokens])
        bigram_nodes, trigram_nodes = ngram_trie.iter_prefix_nodes(paths)
        last_tokens = bigram_nodes.words >> bits
        words = self.ids[last_tokens]
        prev_words = self.ids[bigram_nodes.words & ((1 << bits) - 1)]
        first_words = self.ids[trigram_nodes.words]
        keys, num_salts = layout.deal_pairs(
            words, prev_words, layout.frequencies.of(self.ids)[last_tokens]
        )
        shards = layout.shards_of(
            keys[trigram_nodes.parents], num_salts[trigram_nodes.parents], first_words
        )
        order = np.sort((shards << 32) | np.arange(len(shards))) & 0xFFFFFFFF
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        parents = trigram_nodes.parents[order]
        trigrams = np.stack([words[parents], prev_words[parents], first_words[order]])
        return trigrams, shards[order], inverse_order[trigram_nodes.of_path]


def _iter_chunks(batches: Batches) -> Iterator[_Chunk]:
    return (
        _Chunk(batch, row_idx) for batch in batches for row_idx in range(len(batch))
    )


def _estimate_task_count(corpus: DataFrame, task_tokens: int) -> int:
    total_tokens = corpus.agg(F.sum("n_tokens")).first()[0] or 0
    return max(-(-total_tokens // task_tokens), task_count(corpus.sparkSession))


def _plan_layout(
    corpus: DataFrame, frequencies: TokenFrequencies, num_shards: int
) -> ShardLayout:
    skew_threshold = frequencies.tokens // (num_shards * _PIECES_PER_SHARD) + 1
    num_frequent = 1 + int(
        (frequencies.of(np.arange(1, _NUM_FREQUENT_WORDS)) >= skew_threshold).sum()
    )
    bigram_counts = np.zeros((num_frequent + 1, num_frequent + 1), np.int64)

    def count_bigrams(batches: Batches) -> Iterator[Columns]:
        totals = np.zeros(num_frequent**2, np.int64)
        for chunk in _iter_chunks(batches):
            words = chunk.ids[chunk.tokens]
            prev_words = chunk.ids[chunk.previous]
            mask = (
                chunk.in_training & (words < num_frequent) & (prev_words < num_frequent)
            )
            totals += np.bincount(
                (words * num_frequent + prev_words)[mask], minlength=len(totals)
            )
        yield {"pair": np.flatnonzero(totals), "n": totals[totals > 0]}

    partial_counts = map_batches(corpus, count_bigrams, "pair int, n bigint")
    frequent_bigrams = (
        partial_counts.groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= skew_threshold)
    )
    for bigram_idx, count in frequent_bigrams.collect():
        bigram_counts[divmod(bigram_idx, num_frequent)] = count
    return ShardLayout(num_shards, skew_threshold, *frequencies, bigram_counts)


def _build_trigram_blocks(layout: ShardLayout, corpus: DataFrame) -> DataFrame:
    """Return one block of distinct trigrams and their training counts per chunk and shard."""

    def build_blocks(batches: Batches) -> Iterator[Columns]:
        for chunk in _iter_chunks(batches):
            trigrams, shards, token_to_trigram = chunk.trigrams(layout)
            counts = np.bincount(
                token_to_trigram[chunk.in_training], minlength=len(shards)
            )
            bounds = run_boundaries(shards)
            blocks = [
                pack_ints(np.vstack([trigrams[:, start:end], counts[start:end]]))
                for start, end in pairwise(bounds)
            ]
            yield {
                "shard": shards[bounds[:-1]],
                "chunk": [chunk.number] * len(blocks),
                "numbers": blocks,
            }

    return map_batches(corpus, build_blocks, "shard int, chunk bigint, numbers binary")


def _unpack_blocks(blocks: pa.Table) -> list[np.ndarray]:
    return [unpack_ints(block.as_py()).reshape(4, -1) for block in blocks["numbers"]]


def _build_trie_levels(
    layout: ShardLayout, counted_trigrams: np.ndarray
) -> list[ngram_trie.Level]:
    """Build the trie levels from trigrams (rows 0-2) and their counts (row 3)."""
    unigrams, bigrams, trigrams = nodes = list(
        ngram_trie.iter_prefix_nodes(counted_trigrams[:3])
    )
    frequencies = layout.frequencies
    word_counts, prev_counts, first_counts = (
        frequencies.of(level.words) for level in nodes
    )
    last_words = unigrams.words[bigrams.parents]
    last_counts = word_counts[bigrams.parents]
    # A salted bigram has only a partial count in this shard, so use its precomputed global count.
    global_counts = layout.known_pair_counts(last_words, bigrams.words)
    bigram_counts = np.maximum(
        np.bincount(bigrams.of_path, counted_trigrams[3]), global_counts
    )
    mass, backoff = _compute_bigram_terms(
        frequencies, last_words, last_counts, prev_counts, bigram_counts
    )

    # The first word of a document has no two-token context.
    scale = np.where(
        bigrams.words == END, 0, 1 / _backoff_weight(prev_counts, prev_counts)
    )
    expected_counts = prev_counts[trigrams.parents] * (
        first_counts / frequencies.tokens
    )
    trigram_mass = (
        np.bincount(trigrams.of_path, counted_trigrams[3])
        / _prior_strength(expected_counts)
        * scale[trigrams.parents]
    )
    values = (
        frequencies.add_one(word_counts) * _backoff_weight(word_counts, word_counts),
        mass * backoff,
        (mass[trigrams.parents] + trigram_mass) * backoff[trigrams.parents],
    )
    return list(map(ngram_trie.Level.of, nodes, map(_quantize_log_probs, values)))


def _compute_bigram_terms(
    frequencies: TokenFrequencies,
    words: np.ndarray,
    word_counts: np.ndarray,
    prev_counts: np.ndarray,
    bigram_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two factors of each bigram's value.

    The first is its probability divided by its context's backoff weight. The second is the product
    of the backoff weights it incurs as the context of the next word.
    """
    mass = frequencies.add_one(word_counts) + bigram_counts / _prior_strength(
        prev_counts
    )
    expected_counts = prev_counts * (word_counts / max(frequencies.tokens, 1))
    bigram_backoff = np.where(
        words == END, 1, _backoff_weight(bigram_counts, expected_counts)
    )
    return mass, _backoff_weight(word_counts, word_counts) * bigram_backoff


def _prior_strength(context_count: np.ndarray) -> np.ndarray:
    """Return the prior strength for a context with the given count.

    It grows at the same rate as the context's number of distinct successors. For a two-word
    context, pass the expected count derived from the unigram counts.
    """
    return 30 + 4 * context_count**0.8


def _backoff_weight(count: np.ndarray, expected_count: np.ndarray) -> np.ndarray:
    strength = _prior_strength(expected_count)
    return strength / (count + strength)


def _quantize_log_probs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / QUANTIZATION_STEP).astype(np.int64)


def _trie_path(location: str, shard: int) -> str:
    return f"{location}/tries/{shard // 1000:04d}/{shard:07d}.arrow"


def _lookup_trigrams(
    model: LanguageModel,
    blocks: pa.Table,
    block_arrays: list[np.ndarray],
    has_trie: bool,
) -> Columns:
    layout = model.layout
    trigrams = np.hstack([block[:3] for block in block_arrays])
    quantized_scores, depths = np.zeros((2, trigrams.shape[1]), np.int64)
    if has_trie:
        levels = ngram_trie.open_trie(
            _trie_path(model.location, blocks["shard"][0].as_py())
        )
        quantized_scores, depths = ngram_trie.find_longest_matches(levels, trigrams)
    # A salted word or bigram may be missing from this shard, so fall back to the layout's counts.
    bigram_miss_idx = np.flatnonzero(depths < 2)
    fallback_idx = bigram_miss_idx[
        (depths[bigram_miss_idx] == 0)
        | (layout.known_pair_counts(*trigrams[:2, bigram_miss_idx]) > 0)
    ]
    bigrams = trigrams[:2, fallback_idx]
    frequencies = layout.frequencies
    counts = *frequencies.of(bigrams), layout.known_pair_counts(*bigrams)
    quantized_scores[fallback_idx] = _quantize_log_probs(
        np.multiply(*_compute_bigram_terms(frequencies, bigrams[0], *counts))
    )
    byte_offsets = 2 * np.cumsum([0, *(block.shape[1] for block in block_arrays)])
    return {
        "shard": blocks["shard"].to_numpy(),
        "chunk": blocks["chunk"].to_numpy(),
        "quanta": from_flat_bytes(quantized_scores.astype("<i2"), byte_offsets),
        "has_trie": [has_trie] * len(blocks),
    }


def _compute_scores(
    layout: ShardLayout, corpus: DataFrame, answers: DataFrame
) -> DataFrame:
    return map_cogroups(
        corpus,
        answers,
        "chunk",
        partial(_aggregate_chunk_scores, layout),
        _SCORE_SCHEMA,
    )


def _aggregate_chunk_scores(
    layout: ShardLayout, rows: pa.Table, answers: pa.Table
) -> Columns:
    chunk = _Chunk(rows, 0)
    frequencies = layout.frequencies
    quantized_scores = np.frombuffer(
        b"".join(answers.sort_by("shard")["quanta"].to_pylist()), "<i2"
    )
    counts = frequencies.of(chunk.ids)
    sum_per_doc = partial(np.add.reduceat, indices=chunk.starts)
    return {
        "doc_id": rows["doc_ids"][0].values,
        "n_tokens": chunk.lengths,
        "n_known": sum_per_doc((counts > 0)[chunk.tokens], dtype=np.int64),
        "base_score": sum_per_doc(np.log10(frequencies.add_one(counts))[chunk.tokens]),
        "score": sum_per_doc(
            quantized_scores[chunk.trigrams(layout)[2]], dtype=np.int64
        )
        * QUANTIZATION_STEP,
    }
