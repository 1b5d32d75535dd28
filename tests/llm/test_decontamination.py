import math
import random
import re
from collections import Counter

import pytest

from filefeed.llm import decontamination, queries
from filefeed.llm.decontamination import find_contamination
from tests.helpers import (
    assert_same_rows,
    frame,
    get_physical_plan,
    sample_dir,
    read_sample_rows,
    tuples,
)
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(*(words[offset:] for offset in range(5))))


def brute_force_best_windows(
    rows: list[tuple], items: dict[int, str | None]
) -> list[tuple]:
    """Return the best matching window starting at a benchmark shingle, per document and item."""
    item_counts = {item_id: Counter(shingles(text)) for item_id, text in items.items()}
    item_freq = Counter(
        shingle for counts in item_counts.values() for shingle in counts
    )

    def idf_weight(counts: Counter) -> int:
        return sum(
            n * (8 - int(math.log2(item_freq[shingle] or 1)))
            for shingle, n in counts.items()
        )

    matches = []
    for doc_id, doc_shingles in {
        doc_id: shingles(text) for doc_id, text in rows
    }.items():
        padded = doc_shingles + [None] * 200
        starts = [
            start for start, shingle in enumerate(doc_shingles) if shingle in item_freq
        ]
        for item_id, counts in item_counts.items():
            if counts.keys() & set(doc_shingles):
                windows = (
                    (Counter(padded[pos : pos + counts.total()]), pos) for pos in starts
                )
                scored = [
                    (
                        idf_weight(w & counts) / max(idf_weight(w), idf_weight(counts)),
                        -pos,
                    )
                    for w, pos in windows
                ]
                if max(scored)[0] >= 0.8:
                    matches.append((doc_id, item_id, -max(scored)[1], max(scored)[0]))
    return matches


@pytest.fixture(scope="module")
def items() -> dict[int, str | None]:
    rng = random.Random(13)
    prefix = generate_text(rng, 9)
    texts = [f"{prefix} {generate_text(rng, 10 + 4 * i)}" for i in range(16)]
    return dict(
        enumerate(
            [
                *texts,
                generate_text(rng, 5),
                "la " * 12,
                texts[3],
                None,
                "",
                "too few words",
            ]
        )
    )


@pytest.fixture(scope="module")
def rows(items) -> list[tuple]:
    rng = random.Random(14)
    leaked = [text for text in items.values() if text]
    texts = [
        None,
        "",
        *leaked,
        "la " * 200,
        f"{generate_text(rng, 30_000)} {leaked[2]}",
    ]
    texts += [
        f"{generate_text(rng, 7)}. {text.upper().replace(' ', '!!  ')}\n{generate_text(rng, 7)}"
        for text in leaked
    ]
    texts += [
        f"{generate_text(rng, 9)} {replace_random_words(rng, text, 1)} {generate_text(rng, 9)}"
        for text in leaked[:16] * 4
    ]
    texts += [f"{text[: len(text) // 2]} {generate_text(rng, 60)}" for text in leaked]
    return [*enumerate(texts), (5, texts[5])]


def test_contamination_matches_brute_force_and_default_radius_has_high_recall(
    spark, rows, items
):
    docs = documents(spark, rows)
    benchmark = with_conflicting_columns(
        frame(spark, ITEMS_SCHEMA, [*items.items(), (0, items[0]), (None, items[1])])
    )
    expected = brute_force_best_windows(rows, items)
    assert_same_rows(
        tuples(find_contamination(docs, benchmark, radius=31, blocks=16)), expected
    )

    result = find_contamination(docs, benchmark)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result)
    )
    actual = set(tuples(result, "doc_id", "item_id"))
    assert (
        {row[:2] for row in expected if row[3] == 1}
        <= actual
        <= {row[:2] for row in expected}
    )
    assert len(actual) >= 0.97 * len(expected)


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (17, 6)])
def test_hamming_join_returns_each_fingerprint_within_radius_once(
    spark, radius, blocks
):
    rng = random.Random(radius)
    centre = rng.getrandbits(63)
    distances = [
        rng.choice([0, radius - 1, radius, radius, radius + 1]) for _ in range(500)
    ]
    fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), d)) for d in distances
    ]
    rows = [
        (i, 9, (value + 2**63) % 2**64 - 2**63) for i, value in enumerate(fingerprints)
    ]
    windows = frame(spark, "number int, size int, window_print bigint", rows)
    items = frame(spark, "size int, item_print bigint", [(9, centre), (8, centre)])
    result = decontamination.join_within_hamming_radius(windows, items, radius, blocks)
    assert sorted(tuples(result, "number")) == [
        (i,) for i, d in enumerate(distances) if d <= radius
    ]


def test_empty_inputs_return_no_contamination(spark, rows, items):
    assert find_contamination(
        documents(spark, rows), frame(spark, ITEMS_SCHEMA, [])
    ).isEmpty()
    assert find_contamination(
        documents(spark, []), frame(spark, ITEMS_SCHEMA, list(items.items()))
    ).isEmpty()


def test_query_flags_only_documents_containing_a_benchmark_item(spark):
    data_dir = sample_dir("sf0.01")
    items = [row["text"].lower() for row in read_sample_rows(data_dir, "benchmark")]
    expected = {
        row["doc_id"]: any(item in row["text"].lower() for item in items)
        for row in read_sample_rows(data_dir, "documents")
    }
    assert (
        dict(tuples(queries.decontaminate(spark, data_dir), "doc_id", "contaminated"))
        == expected
    )
