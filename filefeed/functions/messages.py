"""JSON messages for file notifications. Field names are spelled as consumers expect them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_format,
    from_json,
    get,
    lit,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from filefeed.functions import names
from filefeed.functions.columns import ColumnOrName, column, integer_divide
from filefeed.functions.paths import extension, without_last_slash
from filefeed.functions.times import MILLIS_TIME_FORMAT, SECONDS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(field_values: Mapping[str, Column | str | int]) -> Column:
    """Serialize columns and literals as a JSON object, omitting null fields."""
    fields = [lit(value).alias(name) for name, value in field_values.items()]
    return to_json(struct(*fields), {"ignoreNullFields": "true"})


def parse_json_object(text: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of strings; null unless ``text`` is one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    as the first of two array elements and accepted only if the parser reaches the second: a
    sentinel holding the text's hash, so that the input cannot spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"_end":"'), sentinel, lit('"}]'))
    fields_ddl = ", ".join(f"`{name}`: string" for name in [*field_names, "_end"])
    elements = from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)

    def extract_if_valid(pair: Column) -> Column:
        return when(get(pair, 1)["_end"] == sentinel, get(pair, 0).dropFields("_end"))

    # Bind the elements to a lambda variable so the JSON is parsed once, not once per reference.
    return get(transform(array(elements), extract_if_valid), 0)


def size_label(size: ColumnOrName) -> Column:
    """Format a size as ``<KiB>.<remaining bytes>``: 1536 is ``1.512``. This is not a decimal."""
    kibibytes = integer_divide(size, 1024)
    remainder = column(size) % 1024
    return concat(kibibytes.cast("string"), lit("."), remainder.cast("string"))


def _common_key_fields(
    filename: ColumnOrName,
    folder: ColumnOrName,
    size: ColumnOrName,
    topic: ColumnOrName,
) -> dict[str, Column | str]:
    is_original = ~names.is_correction(filename)
    return {
        "FileName": column(filename),
        "NasPath": without_last_slash(folder),
        "TYPE": column(topic),
        "Lenth": column(size).cast("string"),
        "BBB": names.correction_tag(filename),
        "TypeTag": when(is_original, "1").otherwise("0"),
        "CCX": when(is_original, ""),
        # Fields that are constant across all keys.
        "CCCC": "",
        "MD5": "",
        "PQC": "0",
        "FileType": "O",
        "DataType": "AWS",
    }


def build_content_key(
    filename: ColumnOrName,
    folder: ColumnOrName,
    size: ColumnOrName,
    topic: ColumnOrName,
    now: datetime,
) -> Column:
    """Build the key for a station report message, including its station and observation time."""
    observation_time = names.observation_text(filename)
    return json_object(
        {
            **_common_key_fields(filename, folder, size, topic),
            "IIIII": names.station(filename),
            "OTime": observation_time,
            "InTime": observation_time,
            "STime": date_format(lit(now), SECONDS),
            "Format": "txt",
            "FileSize": size_label(size),
        }
    )


def build_notification_key(
    filename: ColumnOrName,
    folder: ColumnOrName,
    size: ColumnOrName,
    topic: ColumnOrName,
    now: datetime,
) -> Column:
    """Build the key for a message that references a file's location without its content."""
    return json_object(
        {
            **_common_key_fields(filename, folder, size, topic),
            "IIIII": "",
            "OTime": "",
            "InTime": "",
            "STime": date_format(lit(now), "yyyy-MM-dd"),
            "Format": extension(filename),
            "FileSize": column(size).cast("string"),
        }
    )


def build_monitoring_record(
    filename: ColumnOrName,
    size: ColumnOrName,
    topic: ColumnOrName,
    data_time: ColumnOrName,
    start_time: ColumnOrName,
    now: datetime,
    system: str,
) -> Column:
    """Build the monitoring status record for a processed file."""
    end_time = date_format(lit(now), MILLIS_TIME_FORMAT)
    return json_object(
        {
            "DATA_TYPE": column(topic),
            "DATA_TIME": column(data_time),
            "SYSTEM": system,
            "PROCESS_START_TIME": date_format(start_time, MILLIS_TIME_FORMAT),
            "PROCESS_END_TIME": end_time,
            "RECORD_TIME": end_time,
            "FILE_NAME_O": column(filename),
            "FILE_NAME_N": column(filename),
            "FILE_SIZE": column(size),
            "IIiii": when(column(filename).contains("_I_"), ""),
            # Status codes for a successfully processed file.
            "PROCESS_STATE": 0,
            "BUSINESS_STATE": 2,
        }
    )
