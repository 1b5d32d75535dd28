"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from filefeed.llm.batches import Batches, Columns, map_batches, rebatch_by_text_size
from filefeed.llm.corpus import select_texts

ID_BYTES = 4
_CHUNK_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_MAX_CACHED_WORDS = 1_000_000


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize into ``doc_id, piece, start, length, ids``, with ids as 32-bit little-endian ints.

    ``eos_id`` is appended to every document, so a null or empty one has length 1. Only documents
    longer than ``max_length`` are split, into full pieces and a remainder. Duplicate rows produce
    duplicate pieces. ``tokenizer_file`` is a ``tokenizers`` JSON file readable by every executor.

    ``by_word`` encodes each distinct word once and is several times faster. It is only valid for
    tokenizers that discard whitespace and encode each word independently.
    """
    piece_bytes = max_length * ID_BYTES
    packed_eos = eos_id.to_bytes(ID_BYTES, "little")

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        encoder = _get_encoder(tokenizer_file)
        encode = encoder.encode_by_word if by_word else encoder.encode
        for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
            rows = []
            for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encode(chunk["text"])):
                ids += packed_eos
                for piece, offset in enumerate(range(0, len(ids), piece_bytes)):
                    piece_ids = ids[offset : offset + piece_bytes]
                    rows.append(
                        (
                            doc_id,
                            piece,
                            piece * max_length,
                            len(piece_ids) // ID_BYTES,
                            piece_ids,
                        )
                    )
            yield dict(zip(("doc_id", "piece", "start", "length", "ids"), zip(*rows)))

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(select_texts(docs), tokenize_batches, schema)


class _CachingEncoder:
    """A tokenizer with a bounded cache of encoded words."""

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(tokenizer.encode, add_special_tokens=False)
        # Arrow stores a word and its ids in about 40 bytes, a fifth of what a Python dict needs.
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, batch: pa.Array) -> list[bytes]:
        return [
            np.array(self._encode(text.as_py()).ids, "<u4").tobytes() for text in batch
        ]

    def encode_by_word(self, batch: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(batch)
        dict_encoded = word_lists.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, caching new entries and evicting the oldest."""
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        batches = (
            misses.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = pa.array(
            chain.from_iterable(map(self._encode_words, batches)), pa.binary()
        )
        new_entries = pa.table([misses, ids], schema=self._known.schema)
        self._known = pa.concat_tables([new_entries, self._known]).slice(
            0, _MAX_CACHED_WORDS
        )
        lookup = pa.concat_tables([new_entries, hits])
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def _encode_words(self, words: pa.Array) -> Iterator[bytes]:
        """Return each word's token ids. One batched call costs half as much as a call per word."""
        decoded = [
            word.decode(errors="replace")
            for word in words.cast(pa.binary()).to_pylist()
        ]
        encoding = self._encode(" ".join(decoded))
        word_starts = np.cumsum([0, *(len(word) + 1 for word in decoded)])
        bounds = (
            np.searchsorted([start for start, _ in encoding.offsets], word_starts)
            * ID_BYTES
        )
        ids = np.array(encoding.ids, "<u4").tobytes()
        return (ids[start:end] for start, end in pairwise(bounds.tolist()))


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_file: str) -> _CachingEncoder:
    """Return the encoder shared by all tasks on a Python worker."""
    return _CachingEncoder(tokenizer_file)
