"""Build a frequency-ranked vocabulary and encode the corpus as word ids.

Documents are processed in chunks of a few megabytes. Each chunk is dictionary-encoded, and only its
distinct words are joined to the vocabulary, so a frequent word costs one row per chunk and the
vocabulary is never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    ceil,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from filefeed.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_each_group,
    pack_ints,
    rebatch_by_text_size,
)
from filefeed.llm.corpus import drop_null_ids
from filefeed.operators.ordering import with_preceding_aggregates
from filefeed.operators.rowwise import task_count
from filefeed.scratch import materialize

# End-of-text token id. Word ids start at 1, in descending order of frequency.
END = 0
_CHUNK_BYTES = 6 << 20
_PASSTHROUGH_SCHEMA = (
    "doc_ids array<bigint>, training array<boolean>, tokens binary, n_tokens int"
)


class TokenFrequencies(NamedTuple):
    """Run-length encoded training counts: the run starting at ``first_ids[i]`` has ``counts[i]``.

    For N tokens the distinct counts sum to at most N, so there are fewer than sqrt(2N) + 2 runs.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @property
    def unknown(self) -> int:
        """The id for out-of-vocabulary words."""
        return int(self.first_ids[-1])

    @property
    def tokens(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        """Convert token counts to probabilities with Laplace (add-one) smoothing."""
        vocab_size = self.unknown if self.tokens else 0
        return (counts + 1) / (self.tokens + vocab_size + 1)


def split_chunks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Return one row per chunk with its ``words``, their training ``counts``, and its ``tokens``.

    Token n refers to the nth word. Materialize the result before use, since ``chunk`` ids are
    nondeterministic until then.
    """
    flagged_docs = drop_null_ids(docs).select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        is_training.eqNullSafe(True).alias("training"),
    )
    schema = f"{_PASSTHROUGH_SCHEMA}, words array<string>, counts array<int>"
    return map_batches(flagged_docs, _chunks, schema).withColumn(
        "chunk", monotonically_increasing_id()
    )


def build_vocabulary(chunks: DataFrame) -> tuple[DataFrame, TokenFrequencies]:
    """Return the training vocabulary (``word``, ``id``) and the frequency of each id."""
    spark = chunks.sparkSession
    chunk_counts = chunks.select(inline(arrays_zip("words", "counts"))).filter(
        "counts > 0"
    )
    word_counts = materialize(
        chunk_counts.groupBy("words").sum("counts").toDF("word", "n")
    )
    histogram = sorted(word_counts.groupBy("n").count().collect(), reverse=True)
    num_texts = chunks.agg(F.sum(size(array_remove("training", False)))).first()[0] or 0
    frequencies = TokenFrequencies(
        np.cumsum([END, 1, *(num_words for _, num_words in histogram)]),
        np.array([num_texts, *(count for count, _ in histogram), 0]),
    )
    first_ids = pa.table(
        {"n": frequencies.counts[1:], "first_id": frequencies.first_ids[1:]}
    )
    # With N tokens, at most N / n words have count n, so no slice exceeds one task's share of N.
    slices = pmod(xxhash64("word"), ceil(task_count(spark) / col("n")))
    ranked = with_preceding_aggregates(
        word_counts, ["n"], ["word"], sums={"number": lit(1)}, slice_by=slices
    )
    joined = ranked.join(spark.createDataFrame(first_ids).hint("broadcast"), "n")
    return (
        joined.select("word", (col("first_id") + col("number")).alias("id")),
        frequencies,
    )


def encode_chunks(
    chunks: DataFrame, vocabulary: DataFrame, unknown_id: int
) -> DataFrame:
    """Replace each chunk's words with vocabulary ``ids``, so that token n maps to ``ids[n]``."""

    def collect_ids(words: pa.Table) -> Iterator[Columns]:
        ids = np.full(len(words) + 1, END)
        ids[words["place"].to_numpy() + 1] = (
            words["id"].fill_null(unknown_id).to_numpy()
        )
        yield {"chunk": [words["chunk"][0].as_py()], "ids": [pack_ints(ids)]}

    chunk_words = chunks.select("chunk", posexplode("words")).toDF(
        "chunk", "place", "word"
    )
    word_ids = chunk_words.join(vocabulary.hint("shuffle_hash"), "word", "left").drop(
        "word"
    )
    # Materialize the ids to release the words' shuffle data before the tokens are shuffled.
    ids = materialize(
        map_each_group(word_ids, "chunk", collect_ids, "chunk bigint, ids binary")
    )
    encoded = chunks.drop("words", "counts").join(ids, "chunk", "left")
    empty_chunk_ids = lit(pack_ints(np.array([END])))
    return encoded.withColumn("ids", coalesce("ids", empty_chunk_ids))


def _chunks(batches: Batches) -> Iterator[Columns]:
    for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(chunk["text"]))
        is_nonempty = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(is_nonempty).dictionary_encode()
        doc_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        codes = encoded.indices.to_numpy()
        num_words = len(encoded.dictionary)
        is_training = chunk["training"].to_numpy(zero_copy_only=False)
        tokens = np.full(len(codes) + len(chunk), END)
        tokens[np.arange(len(codes)) + doc_indices] = codes + 1
        yield {
            "doc_ids": _to_single_row_list(chunk["doc_id"]),
            "training": _to_single_row_list(chunk["training"]),
            "tokens": [pack_ints(tokens)],
            "n_tokens": [len(tokens)],
            "words": _to_single_row_list(encoded.dictionary),
            "counts": _to_single_row_list(
                pa.array(
                    np.bincount(codes[is_training[doc_indices]], minlength=num_words)
                )
            ),
        }


def _to_single_row_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
