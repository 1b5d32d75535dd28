import random
from collections import Counter
from itertools import combinations

import pytest

from filefeed.llm import queries
from filefeed.llm.paragraph_dedup import cluster_duplicates, remove_duplicate_paragraphs
from filefeed.llm.paragraphs import ParagraphRules, split_units
from tests.helpers import sample_dir, read_sample_rows, tuples
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    find_connected_components,
)


def jaccard(left: str, right: str) -> float:
    a, b = (
        set(zip(*(text.split()[offset:] for offset in range(5))))
        for text in (left, right)
    )
    return len(a & b) / len(a | b)


def reference_deduplicate_passages(
    texts: dict[int, str], window_size: int
) -> dict[int, list[str]]:
    """Return each document's words, excluding previously seen passages of ``window_size`` words."""
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, duplicate_indices = text.lower().split(), set()
        for start in range(len(words) - window_size + 1):
            passage = tuple(words[start : start + window_size])
            if passage in seen:
                duplicate_indices.update(range(start, start + window_size))
            seen.add(passage)
        remaining_words[doc_id] = [
            word for i, word in enumerate(text.split()) if i not in duplicate_indices
        ]
    return remaining_words


def test_lsh_meets_target_recall_at_similarity_threshold(spark):
    rng = random.Random(4)
    originals = [generate_text(rng, 49) for _ in range(1500)]
    pairs = [
        (text, " ".join([*text.split()[:20], "changed", *text.split()[21:]]))
        for text in originals
    ]
    assert jaccard(*pairs[0]) == pytest.approx(0.8)
    units_df = split_units(
        documents(spark, enumerate(map("\n".join, pairs))), ParagraphRules()
    )
    postings_df = units_df.selectExpr("doc_id", "explode(bands) AS band")
    collisions_df = postings_df.groupBy("doc_id", "band").count().filter("count > 1")
    assert collisions_df.select("doc_id").distinct().count() >= 0.98 * len(pairs)


@pytest.mark.parametrize("bucket_rows", [6, 256])
def test_clusters_match_brute_force_regardless_of_bucket_size(spark, bucket_rows):
    rng = random.Random(5)
    long_text = generate_text(rng, 90)
    short_text = generate_text(rng, 40)
    template = generate_text(rng, 60)
    texts = [
        long_text,
        short_text,
        *(replace_random_words(rng, long_text, rng.randint(1, 3)) for _ in range(50)),
    ]
    texts += [replace_random_words(rng, short_text, 1) for _ in range(40)]
    texts += [replace_random_words(rng, text, 1) for text in texts[2:30]]
    texts += [text.rsplit(" ", rng.randint(1, 25))[0] for text in texts[2:40]]
    texts += [f"{template} {i}" for i in range(30)] + [
        generate_text(rng, 50) for _ in range(20)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(texts[a], texts[b]) >= 0.8
    ]
    component_ids = find_connected_components(range(len(texts)), edges)
    component_sizes = Counter(component_ids.values())

    rules = ParagraphRules(recall=1 - 1e-7)
    clusters_df = cluster_duplicates(
        documents(spark, enumerate(texts)), rules, bucket_rows
    )
    paragraph_rows = tuples(clusters_df.filter("kind = 'paragraph'").drop("kind"))
    assert all(row[1:3] == (0, len(texts[row[0]].encode())) for row in paragraph_rows)
    canonical_ids = {
        cluster: doc_id
        for doc_id, _, _, cluster, is_canonical in paragraph_rows
        if is_canonical
    }
    assert {row[0]: canonical_ids[row[3]] for row in paragraph_rows} == {
        doc_id: component_id
        for doc_id, component_id in component_ids.items()
        if component_sizes[component_id] > 1
    }


def test_removes_duplicates_at_any_position_and_preserves_clean_texts(spark):
    rng = random.Random(6)
    passage = generate_text(rng, 51)
    paragraph = generate_text(rng, 70)
    short_paragraph = generate_text(rng, 12)
    texts_with_passage = {
        doc_id: f"{generate_text(rng, 30)} {passage.replace(' ', chr(10), doc_id % 9)} {generate_text(rng, 30)}"
        for doc_id in range(100, 140)
    }
    clean_texts = {
        1: None,
        2: "",
        3: "\n \n",
        4: generate_text(rng, 120_000),
        5: f"{short_paragraph}\n{generate_text(rng, 40)}",
    }
    clean_texts |= {
        6: f"{generate_text(rng, 40)}\n{short_paragraph}",
        7: generate_text(rng, 60),
    }
    texts_with_paragraph = {
        8: f"{paragraph}\nbetween\n{paragraph}",
        9: f"é\n  {replace_random_words(rng, paragraph, 1)}\r\nend",
    }
    rows = [
        *(clean_texts | texts_with_paragraph | texts_with_passage).items(),
        (7, clean_texts[7]),
    ]
    deduped_rows = tuples(
        remove_duplicate_paragraphs(documents(spark, rows)), "doc_id", "kept"
    )
    assert sorted(doc_id for doc_id, _ in deduped_rows) == sorted(
        doc_id for doc_id, _ in rows
    )
    actual = {doc_id: data.decode() for doc_id, data in deduped_rows}
    assert all(actual[doc_id] == (text or "") for doc_id, text in clean_texts.items())
    assert (actual[8], actual[9]) == (f"{paragraph}\nbetween\n", "é\n  \r\nend")
    assert actual[100] == texts_with_passage[100]
    assert {
        doc_id: actual[doc_id].split() for doc_id in texts_with_passage
    } == reference_deduplicate_passages(texts_with_passage, 48)


def test_removes_only_words_in_previously_seen_passages(spark):
    rng = random.Random(7)
    source_words = generate_text(rng, 400).split()
    texts = {0: "la " * 300, 1: "one two three " * 90}
    for doc_id in range(2, 80):
        start = rng.randrange(300)
        excerpt = " ".join(source_words[start : start + rng.randint(40, 160)])
        prefix, suffix = (generate_text(rng, rng.choice([0, 8, 40])) for _ in range(2))
        texts[doc_id] = (
            f"{prefix} {replace_random_words(rng, excerpt, rng.randrange(3))} {suffix} w{doc_id}"
        )
    texts |= {80: texts[9].replace("a", "A"), 81: f"{generate_text(rng, 48)} " * 2}
    # Put one word on each line so that no line qualifies as a paragraph.
    rows = [(doc_id, "\n".join(text.split())) for doc_id, text in texts.items()]
    deduped_rows = tuples(
        remove_duplicate_paragraphs(documents(spark, rows)), "doc_id", "kept"
    )
    assert {
        doc_id: data.decode().split() for doc_id, data in deduped_rows
    } == reference_deduplicate_passages(texts, 48)


def test_paragraph_is_not_a_duplicate_of_its_own_prefix(spark):
    prefix = generate_text(random.Random(8), 25)
    docs_df = documents(spark, [(1, f"{prefix} and more"), (2, prefix)])
    actual = dict(tuples(remove_duplicate_paragraphs(docs_df), "doc_id", "kept"))
    assert actual == {1: f"{prefix} and more".encode(), 2: b""}


def test_query_strips_content_from_later_duplicate_documents(spark):
    data_dir = sample_dir("sf0.001")
    deduped_texts = dict(
        tuples(queries.paragraph_dedup(spark, data_dir), "doc_id", "text")
    )
    first_id_by_text = {}
    for row in read_sample_rows(data_dir, "documents"):
        if first_id_by_text.setdefault(row["text"], row["doc_id"]) != row["doc_id"]:
            assert len(deduped_texts[row["doc_id"]].split()) < 25
    assert len(first_id_by_text) < len(deduped_texts)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_paragraphs(documents(spark, [])).isEmpty()
