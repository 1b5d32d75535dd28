import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from filefeed.llm import ngram_trie, queries
from filefeed.llm.elias_fano import EliasFano
from filefeed.llm.language_model import QUANTIZATION_STEP, LanguageModel, train
from tests.helpers import sample_dir, read_sample_rows, tuples
from tests.llm.corpora import documents, generate_text

END = b""


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


class ReferenceModel:
    """Reference implementation of the smoothed trigram model, without quantization."""

    def __init__(self, texts: list[str | None]):
        self.counts, self.contexts = Counter(), Counter()
        for ngram in (
            ngram for text in texts for ngrams in self.grams(text) for ngram in ngrams
        ):
            self.counts[ngram] += 1
            self.contexts[ngram[:-1]] += 1
        self.total = self.contexts[()]
        self.distinct = sum(len(ngram) == 1 for ngram in self.counts)

    @staticmethod
    def grams(text: str | None) -> list[list[tuple]]:
        padded_tokens = (END, *tokens(text))
        ends = range(2, len(padded_tokens) + 1)
        return [
            [padded_tokens[end - size : end] for size in (1, 2, 3) if size <= end]
            for end in ends
        ]

    def probability(self, ngrams: list[tuple]) -> float:
        estimate = (self.counts[ngrams[0]] + 1) / (self.total + self.distinct + 1)
        for ngram in ngrams[1:]:
            context_prob = math.prod(
                self.counts[(word,)] / self.total for word in ngram[:-1]
            )
            prior_strength = 30 + 4 * (context_prob * self.total) ** 0.8
            smoothed_count = self.counts[ngram] + prior_strength * estimate
            estimate = smoothed_count / (self.contexts[ngram[:-1]] + prior_strength)
        return estimate

    def assert_scores(self, scores_df, rows: list[tuple]) -> None:
        actual = sorted(
            tuples(scores_df, "doc_id", "n_tokens", "n_known", "base_score", "score")
        )
        assert [row[0] for row in actual] == sorted(doc_id for doc_id, _ in rows)
        for doc_id, n_tokens, n_known, base_score, score in actual:
            token_ngrams = self.grams(dict(rows)[doc_id])
            assert (n_tokens, n_known) == (
                len(token_ngrams),
                sum(ngrams[0] in self.counts for ngrams in token_ngrams),
            )
            expected_base_score = sum(
                math.log10(self.probability(ngrams[:1])) for ngrams in token_ngrams
            )
            assert base_score == pytest.approx(expected_base_score, rel=1e-10)
            expected_score = sum(
                math.log10(self.probability(ngrams)) for ngrams in token_ngrams
            )
            assert score == pytest.approx(
                expected_score, abs=n_tokens * QUANTIZATION_STEP / 2 + 1e-9
            )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(10)
    texts = [
        None,
        "",
        " \t",
        "One",
        "one É é",
        "a\xa0b\x1cc",
        "la " * 3000,
        generate_text(rng, 20_000),
    ]
    texts *= 2
    texts += [
        " ".join(f"{generate_text(rng, 2)} of the" for _ in range(40))
        for _ in range(60)
    ]
    return [*enumerate(texts), (100, "only here only"), (3, "One")]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**50), min_size=1),
    st.lists(st.integers(0, 2**51)),
)
def test_elias_fano_round_trips_values_and_finds_successors(numbers, extra_targets):
    values = np.sort(numbers)
    targets = np.array([*extra_targets, *values, *(values + 1), 0])
    sequence = EliasFano.of(values)
    indices, found = sequence.successor(targets)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert found.tolist() == np.isin(targets, values).tolist()


def test_trie_is_compact_and_supports_memory_mapped_lookups(tmp_path):
    rng = np.random.default_rng(11)
    paths, query_paths = rng.zipf(1.4, (2, 3, 50_000)) % 5000
    levels, values_by_prefix = [], {}
    for depth, nodes in enumerate(ngram_trie.iter_prefix_nodes(paths), 1):
        values = rng.integers(-256, 0, len(nodes.words))
        levels.append(ngram_trie.Level.of(nodes, values))
        values_by_prefix |= zip(map(tuple, paths[:depth].T), values[nodes.of_path])
    ngram_trie.write_trie(levels, str(tmp_path / "trie"))
    assert (tmp_path / "trie").stat().st_size < 3 * len(values_by_prefix)

    trie = ngram_trie.open_trie(str(tmp_path / "trie"))
    assert not trie[2].words.high.flags.writeable
    expected = [
        next(
            (
                (values_by_prefix[path[:n]], n)
                for n in (3, 2, 1)
                if path[:n] in values_by_prefix
            ),
            (0, 0),
        )
        for path in map(tuple, query_paths.T)
    ]
    assert list(zip(*ngram_trie.find_longest_matches(trie, query_paths))) == expected


def test_smoothed_probabilities_sum_to_one(rows):
    model = ReferenceModel([text for _, text in rows])
    words = [b"never seen", *(ngram[0] for ngram in model.counts if len(ngram) == 1)]
    for first, second in [
        (b"of", b"the"),
        (END, b"la"),
        (b"new", b"la"),
        (b"new", b"newer"),
    ]:
        ngrams = ([(word,), (second, word), (first, second, word)] for word in words)
        assert sum(map(model.probability, ngrams)) == pytest.approx(1)


def test_scores_match_reference_regardless_of_sharding(spark, rows, tmp_path):
    docs_df = documents(spark, rows)
    is_training = col("doc_id") % 5 != 0
    reference = ReferenceModel([text for doc_id, text in rows if doc_id % 5])
    model, scores_df = train(
        docs_df, is_training, str(tmp_path / "model"), task_tokens=500
    )
    assert model.layout.pair_counts.max() > 10 * model.layout.piece
    reference.assert_scores(scores_df, rows)
    assert sorted(tuples(train(docs_df, is_training)[1], "score")) == sorted(
        tuples(scores_df, "score")
    )

    new_rows = [
        (1, "of the unheard la la"),
        (2, None),
        (3, generate_text(random.Random(12), 300)),
    ]
    loaded_model = LanguageModel.load(spark, str(tmp_path / "model"))
    reference.assert_scores(
        loaded_model.score(documents(spark, new_rows), task_tokens=2), new_rows
    )


def test_empty_training_set_yields_no_known_tokens(spark):
    _, scores_df = train(documents(spark, [(1, "a b"), (2, None)]), lit(None))
    assert sorted(tuples(scores_df)) == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
    assert train(documents(spark, []), lit(True))[1].isEmpty()


def test_query_outperforms_unigram_model_on_held_out_samples(spark):
    data_dir = sample_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    ]
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    reference = ReferenceModel([text for doc_id, text in rows if not held_out[doc_id]])
    scores_df = queries.score_documents(spark, data_dir)
    reference.assert_scores(scores_df, rows)
    actual = tuples(
        scores_df, "doc_id", "held_out", "train_tokens", expr("score - base_score")
    )
    assert {row[0]: row[1:3] for row in actual} == {
        doc_id: (is_held_out, reference.total)
        for doc_id, is_held_out in held_out.items()
    }
    assert sum(gain for _, is_held_out, _, gain in actual if is_held_out) > 0
