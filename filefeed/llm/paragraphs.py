"""Split documents into paragraphs and excerpts, and compute MinHash LSH bands for paragraphs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from filefeed.llm.batches import (
    Batches,
    Columns,
    map_batches,
    run_boundaries,
    rebatch_by_text_size,
)
from filefeed.llm.corpus import select_text_bytes
from filefeed.llm.windows import minimizers, mix64, window_hashes

_SPAN_SCHEMA = "doc_id bigint, start int, end int, node bigint"
_CHUNK_BYTES = 1 << 19
_SEED = 0


@dataclass(frozen=True)
class ParagraphRules:
    """Settings for paragraph extraction and duplicate matching.

    A paragraph is a line of at least ``min_words`` words; shorter lines repeat by chance. Text is
    split on ASCII whitespace, and A-Z are lowercased. Two paragraphs match when the Jaccard
    similarity of their shingle sets is at least ``min_similarity``. The number of LSH bands is
    chosen so that a pair at this threshold collides with probability ``recall``; more similar
    pairs are more likely to collide.

    Paragraph matching misses text that is embedded in other lines or spans short lines, so
    passages are also matched exactly. A passage is any ``passage_words`` consecutive words, or an
    entire shorter text with at least ``min_words`` words. Its anchor is a window of ``min_words``
    words selected by content alone. Adjacent passages that share an anchor form an excerpt.
    """

    min_words: int = 25
    passage_words: int = 48
    shingle_words: int = 5
    min_similarity: float = 0.8
    band_rows: int = 4
    recall: float = 0.99

    def __post_init__(self):
        if not 0 < self.shingle_words <= self.min_words <= self.passage_words:
            raise ValueError(
                "0 < shingle_words <= min_words <= passage_words must hold"
            )
        if not (0 < self.min_similarity < 1 and 0 < self.recall < 1):
            raise ValueError("min_similarity and recall must lie between 0 and 1")

    @property
    def bands(self) -> int:
        band_miss_probability = 1 - self.min_similarity**self.band_rows
        return math.ceil(math.log(1 - self.recall) / math.log(band_miss_probability))


def split_units(docs: DataFrame, rules: ParagraphRules) -> DataFrame:
    """Return one row per paragraph or excerpt, with ``doc_id`` and ``start``/``end`` byte offsets.

    ``node`` is a 64-bit hash of the unit's words. ``bands`` is set only for paragraphs, and
    ``anchor`` only for excerpts.
    """
    schema = f"{_SPAN_SCHEMA}, bands array<bigint>, anchor bigint"
    return map_batches(select_text_bytes(docs), partial(_extract_units, rules), schema)


def split_passages(excerpts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id, start, end, node`` for each ``width``-word window of excerpt ``text``."""

    def extract_passages(batches: Batches) -> Iterator[Columns]:
        for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
            words = _TokenizedChunk(chunk, chunk["start"].to_numpy())
            starts = words.windows(width)
            digests = window_hashes(words.hashes, width)[starts].view(np.int64)
            yield {**words.places(starts, starts + width), "node": digests}

    return map_batches(excerpts, extract_passages, _SPAN_SCHEMA)


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the 64-bit hashes of the distinct shingles in a text."""
    return np.unique(window_hashes(_hash_words(text), shingle_words)).view(np.int64)


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)


class _TokenizedChunk:
    """A chunk of texts split into words. ``offset`` is each text's byte offset in its document."""

    def __init__(self, chunk: pa.RecordBatch, offset: np.ndarray | int = 0):
        texts = chunk["text"].to_pylist()
        joined = b"\n".join([b"", *texts, b""])
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts[:-1])])
        data = np.frombuffer(joined, np.uint8)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        self._starts, self._ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
        )
        self._doc_ids = chunk["doc_id"]
        self._doc_starts = text_starts - offset
        self.owners = np.searchsorted(text_starts, self._starts, "right") - 1
        self.lines = np.searchsorted(self._starts, np.flatnonzero(data == ord("\n")))
        self.hashes = _hash_words(joined)

    def windows(self, width: int) -> np.ndarray:
        """Return the start indices of all ``width``-word windows that lie within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def places(self, word_starts: np.ndarray, word_ends: np.ndarray) -> Columns:
        text_indices = self.owners[word_starts]
        return {
            "doc_id": self._doc_ids.take(text_indices),
            "start": self._starts[word_starts] - self._doc_starts[text_indices],
            "end": self._ends[word_ends - 1] - self._doc_starts[text_indices],
        }

    def units(self, word_starts: np.ndarray, word_ends: np.ndarray) -> Columns:
        spans = zip(word_starts.tolist(), word_ends.tolist())
        digests = (xxh3_64_intdigest(self.hashes[start:end]) for start, end in spans)
        nodes = np.fromiter(digests, np.uint64).view(np.int64)
        nulls = pa.nulls(len(word_starts))
        return {
            **self.places(word_starts, word_ends),
            "node": nodes,
            "bands": nulls,
            "anchor": nulls,
        }


def _extract_units(rules: ParagraphRules, batches: Batches) -> Iterator[Columns]:
    for words in map(_TokenizedChunk, rebatch_by_text_size(batches, _CHUNK_BYTES)):
        paragraphs = _filter_spans_by_length(words.lines, rules.min_words)
        yield {
            **words.units(*paragraphs),
            "bands": _compute_lsh_bands(words.hashes, *paragraphs, rules),
        }
        yield _extract_excerpts(words, rules)
        text_bounds = run_boundaries(words.owners)
        short_texts = words.units(
            *_filter_spans_by_length(text_bounds, rules.min_words, rules.passage_words)
        )
        yield {**short_texts, "anchor": short_texts["node"]}


def _filter_spans_by_length(
    bounds: np.ndarray, min_length: int, length_limit: float = math.inf
) -> tuple[np.ndarray, ...]:
    """Return starts and ends of spans between ``bounds`` sized ``[min_length, length_limit)``."""
    in_range = (np.diff(bounds) >= min_length) & (np.diff(bounds) < length_limit)
    return bounds[:-1][in_range], bounds[1:][in_range]


def _extract_excerpts(words: _TokenizedChunk, rules: ParagraphRules) -> Columns:
    anchor_hashes = window_hashes(words.hashes, rules.min_words)
    passages = words.windows(rules.passage_words)
    anchor_indices = minimizers(
        anchor_hashes, rules.passage_words - rules.min_words + 1
    )[passages]
    run_starts, run_ends = _filter_spans_by_length(run_boundaries(anchor_indices), 1)
    excerpts = words.units(
        passages[run_starts], passages[run_ends - 1] + rules.passage_words
    )
    return {
        **excerpts,
        "anchor": anchor_hashes[anchor_indices[run_starts]].view(np.int64),
    }


def _compute_lsh_bands(
    word_hashes: np.ndarray,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
    rules: ParagraphRules,
) -> pa.Array:
    shingles = window_hashes(word_hashes, rules.shingle_words) >> np.uint64(32)
    # Starts and ends are interleaved, so every other reduceat result is a paragraph's minimum.
    shingles = np.append(shingles.astype(np.uint32), np.uint32(0))
    bounds = np.column_stack([word_starts, word_ends - rules.shingle_words + 1]).ravel()
    shape = rules.bands, rules.band_rows, 2
    permutations = (
        np.random.default_rng(_SEED).integers(1 << 32, size=shape, dtype=np.uint32) | 1
    )
    keys = np.zeros((rules.bands, len(word_starts)), np.uint64)
    for band, rows in enumerate(permutations):
        for multiplier, increment in rows:
            min_hashes = np.minimum.reduceat(shingles * multiplier + increment, bounds)[
                ::2
            ]
            keys[band] = mix64(mix64(keys[band]) + min_hashes)
    return pa.FixedSizeListArray.from_arrays(keys.T.ravel().view(np.int64), rules.bands)
