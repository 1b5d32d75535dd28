import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from filefeed.llm import golay, queries
from filefeed.llm.components import with_component_id
from filefeed.llm.simhash_dedup import link_similar_fingerprints, find_near_duplicates
from tests.helpers import assert_same_rows, frame, sample_dir, read_sample_rows, tuples
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    find_connected_components,
)


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_fingerprints(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def test_words_within_hamming_distance_two_share_a_codeword():
    flip_masks = [
        0,
        *(a | b for a in (1 << np.arange(23)) for b in (1 << np.arange(23)) if a <= b),
    ]
    for word in random.Random(2).sample(range(1 << 23), 60):
        positions, indices = golay.find_nearby_codeword_indices(
            word ^ np.array(flip_masks)
        )
        key_sets = [
            set(indices[positions == position]) for position in range(len(flip_masks))
        ]
        assert {len(keys) for keys in key_sets} <= {1, 6}
        assert all(key_sets[0] & keys for keys in key_sets)


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(0, 1024), (2, 24), (5, 1024), (8, 1024)]
)
def test_fingerprint_clusters_match_brute_force(spark, distance, bucket_rows):
    rng = random.Random(distance)

    def flip_random_bits(centre: int, num_bits: int) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    values = centres + [
        flip_random_bits(centre, distance + rng.randrange(2)) for centre in centres
    ]
    values += [flip_random_bits(centres[0], 3) for _ in range(300)]
    fingerprints = dict(enumerate(dict.fromkeys(values)))
    nodes_df = frame(
        spark,
        "node bigint, fingerprint bigint",
        [(node, to_signed_int64(value)) for node, value in fingerprints.items()],
    )
    components_df = with_component_id(
        nodes_df, "node", link_similar_fingerprints(nodes_df, distance, bucket_rows)
    )
    assert dict(tuples(components_df, "node", "component_id")) == cluster_fingerprints(
        fingerprints, distance
    )


def test_clusters_match_brute_force_on_edge_case_documents(spark):
    rng = random.Random(3)
    original = generate_text(rng, 1500)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one  TWO",
        "É a\xa0b\x1cc",
        "é a\xa0b\x1cc",
        "a b c d",
    ]
    texts += [
        generate_text(rng, 20_000),
        *[original] * 20,
        *(replace_random_words(rng, original, 1) for _ in range(15)),
    ]
    rows = [*enumerate(texts, -3), (0, "One")]
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    cluster_ids = cluster_fingerprints(fingerprints, 2)
    assert len(set(cluster_ids.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), cluster_ids[doc_id])
        for doc_id, _ in rows
    ]
    assert_same_rows(tuples(find_near_duplicates(documents(spark, rows))), expected)


def test_query_matches_brute_force_on_samples(spark):
    data_dir = sample_dir("sf0.001")
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_sample_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_id)
        for doc_id, cluster_id in cluster_fingerprints(fingerprints, 2).items()
    ]
    assert_same_rows(tuples(queries.simhash_dedup(spark, data_dir)), expected)


def test_handles_empty_input_and_rejects_excessive_max_distance(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        find_near_duplicates(documents(spark, []), max_distance=9)
