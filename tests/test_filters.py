import pytest
from pyspark.sql.functions import lit
from filefeed.operators.manifests import take_batch
from filefeed.queries.common import read_table
from filefeed.settings import SettingsError, validate_feeds
from tests.helpers import at, frame, tuples

NOW = at("2024-03-02 01:30")


def kept(spark, schema: str, values: list, filter_func, *args, **kwargs) -> list:
    df = frame(spark, schema, [(value,) for value in values])
    return [value for (value,) in tuples(filter_func(df, *args, **kwargs))]


def test_ordered_batch_sorts_by_code_point(spark):
    files_df = frame(
        spark, "absolute_path string, filename string", [("/", n) for n in "a9Z1"]
    )
    assert tuples(take_batch(files_df, 3, ordered=True), "filename") == [
        ("1",),
        ("9",),
        ("Z",),
    ]


@pytest.mark.parametrize(
    ("setting", "value"),
    [
        ("file_regex", "("),
        ("file_regex", None),
        ("path_regex", "[a"),
        ("min_size", -1),
        ("max_files", 0),
        ("on_conflict", "merge"),
        ("feed", ".."),
    ],
)
def test_validation_error_names_invalid_setting(spark, data_dir, setting, value):
    feeds_df = read_table(spark, data_dir, "feeds").limit(1)
    invalid_df = feeds_df.withColumn(
        setting, lit(value).cast(feeds_df.schema[setting].dataType)
    )
    with pytest.raises(SettingsError, match=f"{setting} must be"):
        validate_feeds(invalid_df)


def test_rejects_duplicate_feeds(spark):
    with pytest.raises(SettingsError, match="more than once"):
        validate_feeds(frame(spark, "feed string", [("a",), ("a",)]))
