import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from filefeed.llm import language_id, queries
from tests.helpers import frame, sample_dir, read_sample_rows, tuples
from tests.llm.corpora import with_conflicting_columns

LABELLED_SCHEMA = "text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka la ma ta ri", "bb": "sch ung ei ber ta", "cc": "да ни мо ка ло"}


def generate_sentence(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(num_words)
    )


def collect_predictions(spark, model, texts: list[str | None]) -> list[tuple]:
    texts_df = frame(spark, "number int, text string", list(enumerate(texts)))
    predictions_df = texts_df.select(
        "number", model.predict(spark, col("text")).alias("prediction")
    )
    return [row[1:] for row in sorted(tuples(predictions_df, "number", "prediction.*"))]


def compute_cosine_kernel(left_texts: list[str], right_texts: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[i : i + n]
            for n in (1, 2, 3, 4)
            for i in range(len(text) + 3 - n)
        }

    left_ngrams = list(map(extract_ngrams, left_texts))
    right_ngrams = list(map(extract_ngrams, right_texts))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
            for a in left_ngrams
        ]
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    rng = random.Random(15)
    labels = sorted(SYLLABLES) * 8
    examples = [generate_sentence(rng, label, 6) for label in labels]
    mixed_texts = [
        f"{generate_sentence(rng, a, 2)} {generate_sentence(rng, b, 1)}"
        for a in SYLLABLES
        for b in SYLLABLES
    ]
    targets = np.where(np.array(labels)[:, None] == sorted(SYLLABLES), 1, -1)
    regularised_kernel = compute_cosine_kernel(examples, examples) + 0.01 * len(
        examples
    ) * np.eye(len(examples))
    exp_logits = np.exp(
        5
        * compute_cosine_kernel(mixed_texts, examples)
        @ np.linalg.solve(regularised_kernel, targets)
    )

    model = language_id.fit(
        frame(spark, LABELLED_SCHEMA, list(zip(examples, labels))), ridge=0.01
    )
    languages, scores = zip(*collect_predictions(spark, model, mixed_texts))
    assert list(languages) == [
        sorted(SYLLABLES)[index] for index in exp_logits.argmax(axis=1)
    ]
    assert scores == pytest.approx(
        exp_logits.max(axis=1) / exp_logits.sum(axis=1), abs=1e-3
    )


def test_fit_ignores_invalid_rows_and_predict_uses_full_text(spark):
    rng = random.Random(16)
    rows = [
        (generate_sentence(rng, label, 20), label)
        for label in ["aa"] * 300 + ["bb", "cc"] * 5
    ]
    rows += [rows[0]] * 100 + [(None, "xx"), ("", "xx"), ("123", "xx"), ("kala", None)]
    labelled_df = with_conflicting_columns(frame(spark, LABELLED_SCHEMA, rows))
    model = language_id.fit(labelled_df, landmarks=12, examples_per_language=40)
    assert model.languages == sorted(SYLLABLES)
    padded_text = "1 " * 300_000 + generate_sentence(rng, "bb", 30)
    predictions = collect_predictions(
        spark,
        model,
        [
            None,
            "",
            " 12 !? ²",
            padded_text,
            generate_sentence(rng, "cc", 3).upper(),
            "字",
        ],
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [language for language, _ in predictions[3:5]] == ["bb", "cc"]
    assert (
        predictions[5][0] in SYLLABLES
        and predictions[5][1] < 0.5 < predictions[4][1] <= 1
    )


def test_breaks_ties_alphabetically_and_handles_empty_input(spark):
    tied_model = language_id.fit(
        frame(spark, LABELLED_SCHEMA, [("same", "bb"), ("same", "aa")])
    )
    assert collect_predictions(spark, tied_model, ["same"]) == [
        ("aa", pytest.approx(0.5))
    ]
    assert collect_predictions(spark, tied_model, []) == []
    assert collect_predictions(
        spark, language_id.fit(frame(spark, LABELLED_SCHEMA, [])), ["a"]
    ) == [("und", 0.0)]


def test_query_is_accurate_on_held_out_samples(spark):
    data_dir = sample_dir("sf0.01")
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(data_dir, "documents")
    }
    predictions = tuples(queries.identify_languages(spark, data_dir))
    assert {row[0]: row[1] for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    is_correct = [
        language == labels[doc_id]
        for doc_id, held_out, language, _ in predictions
        if held_out
    ]
    assert np.mean(is_correct) > 0.98
