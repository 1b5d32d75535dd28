import random

import pytest

import corpus_pipeline
from filefeed.scratch import materialize
from tests.helpers import frame, sample_dir, tuples
from tests.llm.corpora import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    rng = random.Random(18)
    benchmark_text = generate_text(rng, 30)
    original = generate_text(rng, 4000)
    # The password is a dummy test value.
    texts = {
        1: None,
        2: "",
        3: "1 2 3",
        4: original,
        5: original,
        6: f"{original} again",
    }
    texts |= {
        7: f"{generate_text(rng, 50)} {benchmark_text} {generate_text(rng, 50)}",
        8: "bara password=madeupmadeup1 dilo",
    }
    texts |= {doc_id: generate_text(rng, 80) for doc_id in range(9, 20)}
    rows = [
        (doc_id, text, "xx" if doc_id % 2 else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs_df = frame(
        spark, DOCUMENTS_SCHEMA, [*rows, rows[-1], (None, "bara", "xx", "s", 4)]
    )
    with_conflicting_columns(docs_df).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = frame(spark, "item_id bigint, text string", [(0, benchmark_text)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def ids(docs_df) -> list[int]:
    return sorted(doc_id for (doc_id,) in tuples(docs_df, "doc_id"))


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("language_id", {1, 2, 3}),
        ("simhash_dedup", {2, 5, 6}),
        ("decontamination", {7}),
        ("secret_scan", ()),
    ],
)
def test_each_stage_drops_only_expected_documents(spark, folder, stage, dropped):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = materialize(dict(corpus_pipeline.STAGES)[stage](spark, docs_df, folder))
    assert result_df.dtypes == docs_df.dtypes
    assert ids(result_df) == [
        doc_id for doc_id in [*range(1, 20), 19] if doc_id not in dropped
    ]
    expected_changes = (
        [(8, "bara password=[REDACTED] dilo", 29)] if stage == "secret_scan" else []
    )
    assert (
        tuples(result_df.exceptAll(docs_df), "doc_id", "text", "n_chars")
        == expected_changes
    )


def test_language_filter_drops_unknown_language_and_keeps_all_samples(spark):
    data_dir = sample_dir("sf0.001")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    unknown_language_df = frame(
        spark, DOCUMENTS_SCHEMA, [(-1, "这不是任何已知的语言", None, "s", 10)]
    )
    result_df = corpus_pipeline.keep_identified_languages(
        spark, docs_df.union(unknown_language_df), data_dir
    )
    assert ids(result_df) == ids(docs_df)


def test_pipeline_runs_end_to_end(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    assert ids(packed_df.filter("piece = 0")) == [4, *range(8, 20), 19]


def test_each_stage_handles_empty_input(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, materialize(docs_df), folder))
        assert docs_df.isEmpty()
