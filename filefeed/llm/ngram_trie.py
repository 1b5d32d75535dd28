"""An n-gram trie whose levels are Elias-Fano sequences (Pibiri and Venturini, 2017).

Nodes in a level are sorted by parent, then by word. ``pointers`` holds the offset of each parent's
first child. ``words`` stores each child's word ID plus a base, the last value of the previous
parent's children, so the whole level is monotonically increasing. A child is found by a successor
search for its word relative to that base. Levels are stored in an Arrow file and read directly from
its memory map.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from filefeed.llm.batches import (
    to_flat_bytes,
    factorize,
    run_boundaries,
    run_start_mask,
)
from filefeed.llm.elias_fano import EliasFano, PackedInts
from filefeed.llm.shared_files import new_file, open_file


class Nodes(NamedTuple):
    """The sorted distinct prefixes of one length. ``of_path`` maps each path to its prefix."""

    parents: np.ndarray
    words: np.ndarray
    of_path: np.ndarray


class Level(NamedTuple):
    pointers: EliasFano
    words: EliasFano
    codes: PackedInts
    lowest: int

    @classmethod
    def of(cls, nodes: Nodes, values: np.ndarray) -> Level:
        """Build a compressed level from nodes and their integer values."""
        pointers = np.append(0, np.cumsum(np.bincount(nodes.parents)))
        deltas = np.where(
            run_start_mask(nodes.parents),
            nodes.words + 1,
            np.diff(nodes.words, prepend=0),
        )
        min_value = int(values.min())
        codes = PackedInts.of(
            values - min_value, (int(values.max()) - min_value).bit_length()
        )
        prefix_sums = np.append(0, np.cumsum(deltas))
        return cls(EliasFano.of(pointers), EliasFano.of(prefix_sums), codes, min_value)

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child index per (parent, word), or -1. Input should be grouped by parent."""
        bounds = run_boundaries(parents)
        run_parents = parents[bounds[:-1]]
        run_lengths = np.diff(bounds)
        bases = np.repeat(self.words[self.pointers[run_parents]], run_lengths)
        positions, found = self.words.successor(bases + words + 1)
        found &= positions <= np.repeat(self.pointers[run_parents + 1], run_lengths)
        return np.where(found, positions - 1, -1)


def iter_prefix_nodes(paths: np.ndarray) -> Iterator[Nodes]:
    """Yield the nodes of each level. ``paths`` has one row per level and one column per path."""
    path_to_node = np.zeros(paths.shape[1], np.int64)
    for words in paths:
        bits = int(words.max(initial=0)).bit_length()
        keys, path_to_node = factorize((path_to_node << bits) | words)
        yield Nodes(keys >> bits, keys & ((1 << bits) - 1), path_to_node)


def find_longest_matches(
    levels: list[Level], paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and depth of each path's longest prefix match, or zeros if there is none."""
    node_ids, values, depths = np.zeros((3, 1), np.int64)
    for level, query_nodes in zip(levels, iter_prefix_nodes(paths)):
        node_ids, values, depths = (
            array[query_nodes.parents] for array in (node_ids, values, depths)
        )
        active_idx = np.flatnonzero(node_ids >= 0)
        node_ids[active_idx] = level.children(
            node_ids[active_idx], query_nodes.words[active_idx]
        )
        matched_idx = np.flatnonzero(node_ids >= 0)
        values[matched_idx] = level.codes[node_ids[matched_idx]] + level.lowest
        depths += node_ids >= 0
    return values[query_nodes.of_path], depths[query_nodes.of_path]


def write_trie(levels: list[Level], location: str) -> None:
    rows = [
        {
            "pointers_low": level.pointers.low.data.tobytes(),
            "pointers_high": level.pointers.high.tobytes(),
            "words_low": level.words.low.data.tobytes(),
            "words_high": level.words.high.tobytes(),
            "codes": level.codes.data.tobytes(),
            "lowest": level.lowest,
        }
        for level in levels
    ]
    batch = pa.RecordBatch.from_pylist(rows)
    with new_file(location) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)


def open_trie(location: str) -> list[Level]:
    batch = pa.ipc.open_file(open_file(location)).get_batch(0)

    def get_buffer(name: str, depth: int) -> np.ndarray:
        return to_flat_bytes(batch[name][depth : depth + 1])[0]

    def load_sequence(name: str, depth: int) -> EliasFano:
        return EliasFano(
            PackedInts(get_buffer(f"{name}_low", depth)),
            get_buffer(f"{name}_high", depth),
        )

    return [
        Level(
            load_sequence("pointers", depth),
            load_sequence("words", depth),
            PackedInts(get_buffer("codes", depth)),
            min_value,
        )
        for depth, min_value in enumerate(batch["lowest"].to_pylist())
    ]
