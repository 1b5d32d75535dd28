import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filefeed.llm import queries
from filefeed.llm.spans import remove_spans
from filefeed.llm.suffix_dedup import remove_duplicate_substrings, find_duplicate_spans
from filefeed.llm.suffix_index import SuffixIndex
from filefeed.llm.windows import window_ranks
from tests.helpers import (
    Stopped,
    assert_same_rows,
    sample_dir,
    read_sample_rows,
    stop_before_storing,
    tuples,
)
from tests.llm.corpora import documents, replace_random_words, generate_text


def brute_force_deduplicate(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return each document's ID, original size in bytes, removed spans and remaining bytes."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + window_size]
        for _, data in encoded_docs
        for i in range(len(data) - window_size + 1)
    )
    results = []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if window_counts[data[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, remaining_bytes))
    return results


def outcomes(deduped_df) -> list[tuple]:
    return [
        (
            doc_id,
            size,
            tuple((span["start"], span["end"]) for span in removed_spans),
            remaining_bytes,
        )
        for doc_id, size, removed_spans, remaining_bytes in tuples(deduped_df)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    passage = generate_text(rng, 30)
    original = generate_text(rng, 200)
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        "",
        "short",
        "short",
        original,
        original,
        long_text + " " + long_text[50_000:50_100],
    ]
    texts += [
        "a" * 40,
        "b" * 41,
        "c" * 39,
        "c" * 39,
        "xy" * 3000,
        "é" * 19 + "è",
        "é" * 19 + "ê",
    ]
    texts += [replace_random_words(rng, original, 6) for _ in range(12)]
    texts += [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(60)
    ]
    texts += ["".join(rng.choices("01", weights=[12, 1], k=400)) for _ in range(8)]
    # These two form a duplicate only if concatenated; matches must not cross document boundaries.
    texts += [long_text[900:930], long_text[930:960]]
    duplicate_row = (2**62, generate_text(rng, 30))
    return [*enumerate(texts, -5), duplicate_row, duplicate_row]


@pytest.mark.parametrize(("depth", "batches", "group_rows"), [(6, 3, 4), (40, 1, 512)])
def test_deduplication_matches_brute_force(spark, rows, depth, batches, group_rows):
    deduped_df = remove_duplicate_substrings(
        documents(spark, rows), 40, depth, batches, group_rows
    )
    assert_same_rows(outcomes(deduped_df), brute_force_deduplicate(rows, 40))


def test_index_merges_equal_size_levels_and_recovers_from_interrupted_write(
    spark, tmp_path, rows
):
    def open_index() -> SuffixIndex:
        return SuffixIndex(
            spark, str(tmp_path / "index"), shards=3, min_bytes=40, depth=12
        )

    level_sizes = []
    for batch_index in range(5):
        batch_df = documents(spark, rows[batch_index::5])
        if batch_index == 3:
            with pytest.raises(Stopped), stop_before_storing("index"):
                open_index().add(batch_df, "day3")
        for _ in range(2):
            open_index().add(batch_df, f"day{batch_index}")
        level_sizes.append(open_index().level_sizes())
    assert level_sizes == [[1], [2], [1, 2], [4], [1, 4]]
    match_counts_df = (
        open_index()
        .matches()
        .filter("doc_id < 1000")
        .groupBy("doc_id", "start")
        .count()
    )
    assert match_counts_df.filter("count > 1").isEmpty()
    docs_df = documents(spark, rows)
    deduped_df = remove_spans(docs_df, find_duplicate_spans(open_index(), docs_df))
    assert_same_rows(outcomes(deduped_df), brute_force_deduplicate(rows, 40))


def test_query_matches_brute_force_on_samples(spark):
    data_dir = sample_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
            remaining_bytes.decode(errors="replace"),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_deduplicate(rows, 400)
    ]
    assert_same_rows(tuples(queries.suffix_dedup(spark, data_dir)), expected)


def test_query_returns_remaining_text_as_valid_utf8(spark, tmp_path):
    # Synthetic passages of 80 words each, 400 and 399 bytes long respectively.
    long_text = "".join(f"a{i:03d} " for i in range(80))
    short_text = " ".join(f"b{i:03d}" for i in range(80))
    cases = [
        (f"one[{long_text}]two", b"one[]two", "one[]two"),
        (f"three({long_text})four", b"three()four", "three()four"),
        (f"[{short_text}]", f"[{short_text}]".encode(), f"[{short_text}]"),
        (f"({short_text})", f"({short_text})".encode(), f"({short_text})"),
        # These two characters share a UTF-8 lead byte, so the removed span ends mid-character.
        (f"<{long_text}é>", b"<\xa9>", "<\ufffd>"),
        (f"/{long_text}è/", b"/\xa8/", "/\ufffd/"),
        (long_text, b"", ""),
        ("déjà vu", "déjà vu".encode(), "déjà vu"),
        (None, b"", ""),
    ]
    docs_df = documents(spark, enumerate(text for text, _, _ in cases))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    deduped_df = queries.suffix_dedup(spark, str(tmp_path))
    expected = [
        (doc_id, hashlib.sha256(remaining_bytes).hexdigest(), remaining_text)
        for doc_id, (_, remaining_bytes, remaining_text) in enumerate(cases)
    ]
    assert_same_rows(
        tuples(deduped_df.select("doc_id", "kept_sha256", "text")), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=60, max_size=200),
    st.integers(1, 60),
)
def test_window_ranks_follow_lexicographic_order(values, window_size):
    windows = [
        bytes(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    ranks = window_ranks(np.array(values, np.uint8), window_size).tolist()
    assert [sorted(set(ranks)).index(rank) for rank in ranks] == [
        sorted(set(windows)).index(window) for window in windows
    ]
