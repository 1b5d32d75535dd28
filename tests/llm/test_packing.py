import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filefeed.llm import queries
from filefeed.llm.packing import assemble_sequences, pack
from filefeed.llm.packing_plan import plan_sequences
from filefeed.llm.tokens import tokenize_documents
from tests.helpers import assert_same_rows, frame, sample_dir, read_sample_rows, tuples
from tests.llm.corpora import documents, generate_text


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def reference_token_chunks(
    tokenizer_file: str, rows: list[tuple], capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chunks = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return chunks


def check_sequence_sizes(packed_df, capacity: int) -> dict[int, int]:
    """Assert that chunks are contiguous and within capacity; return token counts per sequence."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(
        tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sizes[sequence_id] and offset + length <= capacity
        sizes[sequence_id] += length
    return sizes


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 50), st.one_of(st.integers(1, 5), st.integers(1, 10**12))
    )
)
def test_plan_assigns_each_chunk_once_with_bounded_pattern_count(histogram):
    patterns = plan_sequences(histogram, 50)
    assigned_counts = Counter()
    for num_sequences, length_counts in patterns:
        assert num_sequences > 0 and 0 < sum(length_counts.elements()) <= 50
        assigned_counts.update(
            {length: num_sequences * count for length, count in length_counts.items()}
        )
    assert assigned_counts == Counter(histogram)
    assert len(patterns) <= 6 * len(histogram)


@pytest.mark.parametrize(
    ("lengths", "sequences"),
    [
        ([60, 40], 1),
        ([50, 30, 25, 25, 35, 35], 2),
        ([55, 55, 20, 15, 15, 15, 13, 12], 2),
        ([51] * 3, 3),
    ],
)
def test_plan_fills_remaining_capacity_with_exact_fits(lengths, sequences):
    assert (
        sum(pattern.sequences for pattern in plan_sequences(Counter(lengths), 100))
        == sequences
    )


def test_plan_is_no_worse_than_best_fit_decreasing_on_uniform_lengths():
    rng = random.Random(0)
    lengths = [rng.randrange(1, 256) for _ in range(3000)]
    free_space = []
    for length in sorted(lengths, reverse=True):
        free_space += [256] if max(free_space, default=0) < length else []
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    assert sum(
        pattern.sequences for pattern in plan_sequences(Counter(lengths), 256)
    ) <= len(free_space)


@pytest.mark.parametrize("by_word", [False, True])
def test_chunks_packs_and_assembles_edge_case_documents(spark, tokenizer_file, by_word):
    rng = random.Random(9)
    texts = [
        None,
        "",
        " \n",
        "a " * 63,
        "a " * 64,
        "It's<|endoftext|>ΟΔΟΣ İ ́e\xa0f\x1c9 😀\0",
    ]
    texts += [
        generate_text(rng, 20_000),
        *["the same"] * 80,
        *(generate_text(rng, n % 40) for n in range(120)),
    ]
    rows = [*enumerate(texts), (3, texts[3])]
    packed_df = pack(
        tokenize_documents(documents(spark, rows), tokenizer_file, 64, 1, by_word), 64
    )
    expected_chunks = reference_token_chunks(tokenizer_file, rows, 64)
    assert_same_rows(
        tuples(packed_df, "doc_id", "piece", "start", "length", "ids"), expected_chunks
    )
    sizes = check_sequence_sizes(packed_df, 64)
    assert len(sizes) <= math.ceil(sum(sizes.values()) / 64) + 1

    sequences = dict(tuples(assemble_sequences(packed_df), "sequence_id", "ids"))
    for sequence_id, offset, token_ids in tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)


def test_query_reaches_sequence_count_lower_bound_on_samples(spark, tokenizer_file):
    data_dir = sample_dir("sf0.01")
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    ]
    packed_df = queries.pack_sequences(spark, data_dir)
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in reference_token_chunks(tokenizer_file, rows, 4096)
    ]
    assert_same_rows(tuples(packed_df, *packed_df.columns[:5]), expected)
    sizes = check_sequence_sizes(packed_df, 4096)
    assert len(sizes) == math.ceil(sum(sizes.values()) / 4096)


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert queries.build_sequence_layout(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="length"):
        pack(frame(spark, "doc_id bigint, piece int, length bigint", [(1, 0, 65)]), 64)
