import email
import email.policy
import json
import random
import stat

from pyspark.sql.functions import lit

from filefeed.functions import (
    attributes,
    messages,
    names,
    paths,
    permissions,
    times,
    web,
)
from tests import models
from tests.awkward_tables import EDGE_CASE_NAMES
from tests.helpers import at, frame, tuples


def evaluate(spark, func, values, data_type="string") -> list:
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in tuples(df, func("value"))]


def assert_maps(spark, func, expected: dict, data_type="string") -> None:
    assert dict(zip(expected, evaluate(spark, func, expected, data_type))) == expected


def test_filename_time_preserves_precision(spark):
    expected = {
        "a20210714": None,
        "a2021071422": "2021-07-14 22",
        "20210714224_20210714224659": None,
        "202107142246": "2021-07-14 22:46",
        "2021071422465": "2021-07-14 22:46:05",
        "20210714224659": "2021-07-14 22:46:59",
        "202107142246591": "2021-07-14 22:55:51",
        "20210714224659123": "2021-07-14 22:46:59:123",
        "20211314224659": "2022-01-14 22:46:59",
        "20210300000000": "2021-02-28 00:00:00",
        None: None,
    }
    assert_maps(spark, names.filename_time, expected)


def test_strict_filename_time_does_not_roll_over(spark):
    expected = {
        "2021071422": "2021-07-14 22",
        "202107142246005": "2021-07-14 22:46:05",
        "202107142246591": None,
        "20210714224660000": None,
        "20210230000000": None,
        "2021070024": None,
    }
    assert_maps(spark, lambda name: names.filename_time(name, lenient=False), expected)


def test_filename_time_matches_reference_model_on_random_digits(spark):
    rng = random.Random(1)
    years = ["1599", "1600", "2024", "9998", "9999"]
    digit_strings = [
        rng.choice(years) + "".join(rng.choices("00012359", k=rng.randint(5, 19)))
        for _ in range(3000)
    ]
    assert_maps(
        spark,
        names.filename_time,
        {digits: models.name_time(digits) for digits in digit_strings},
    )


def test_correction_tags(spark):
    expected = {
        "a-CCA.TXT": "CCA",
        "a-ccb-CCC.txt": "ccb",
        "a-CC": "CC",
        "a_CCA.TXT": "",
    }
    assert_maps(spark, names.correction_tag, expected)


def test_station_fields_of_short_names_are_empty(spark):
    full_name = "Z_SURF_I_A1-REG_20210709061700_O.BIN"
    assert_maps(
        spark, names.station, {full_name: "A1-REG", "a_b_c": "", "a_b_c_d": "d"}
    )
    expected = {full_name: "2021-07-09 06:17:00", "a_b_c_d": "", "a_b_c_d_2021": ""}
    assert_maps(spark, names.observation_text, expected)


def test_size_label_shows_kib_and_remainder_bytes(spark):
    expected = {0: "0.0", 1023: "0.1023", 1025: "1.1", 1536: "1.512"}
    assert_maps(spark, messages.size_label, expected, "bigint")


def test_infer_local_time_shifts_timestamps_at_least_seven_hours_old(spark):
    expected = {
        at("2024-01-01 05:00:01"): at("2024-01-01 05:00:01"),
        at("2024-01-01 05:00:00"): at("2024-01-01 13:00:00"),
    }
    noon = at("2024-01-01 12:00")
    assert_maps(
        spark,
        lambda timestamp: times.infer_local_time(timestamp, noon),
        expected,
        "timestamp",
    )


def test_all_permission_modes_round_trip(spark):
    rwx_by_mode = {mode: stat.filemode(mode)[1:] for mode in range(512)}
    assert_maps(
        spark,
        permissions.mode_to_rwx,
        {f"{mode:o}": rwx_by_mode[mode] for mode in rwx_by_mode},
    )
    assert_maps(
        spark,
        permissions.rwx_to_mode,
        {rwx_by_mode[mode]: mode for mode in rwx_by_mode},
    )


def test_malformed_permissions(spark):
    expected = {"698": -1, "": -1, None: None, "wr-r--r--": 0o044, "1777": 1023}
    assert_maps(spark, permissions.rwx_to_mode, expected)
    assert_maps(
        spark, permissions.strict_mode, {"698": None, "wr-r--r--": None, "1777": 0o777}
    )


def test_path_parts(spark):
    expected = {
        "/d/a.txt.bak/a.txt": {
            "folder": "/d/a.txt.bak",
            "filename": "a.txt",
            "extension": ".txt",
        },
        "/a": {"folder": "", "filename": "a", "extension": ""},
        ".a": {"folder": None, "filename": ".a", "extension": ".a"},
    }
    assert_maps(spark, paths.path_parts, expected)


def test_resolve_path(spark):
    expected = {
        "a": "/home/a",
        "/a": "/a",
        "\\a\\b": "/a/b",
        "a\\b": "/home/a/b",
        None: None,
    }
    home = lit("/home")
    assert_maps(
        spark, lambda path: paths.resolve_path(home, path, backslashes=True), expected
    )


def test_enclosing_folders(spark):
    expected = {"/a/b/": ["/", "/a/", "/a/b/"], "/a/f": ["/", "/a/"], "f": []}
    assert_maps(spark, paths.enclosing_folders, expected)


def test_update_attributes_is_idempotent(spark):
    def update(current):
        updates = {"a": lit("new"), "b": lit(None)}
        return attributes.update_attributes(current, updates, remove=["c"])

    maps = [None, [("a", "old"), ("b", "kept"), ("c", "gone")]]
    results = evaluate(
        spark, lambda value: update(update(value)), maps, "map<string,string>"
    )
    assert [dict(result) for result in results] == [
        {"a": "new"},
        {"a": "new", "b": "kept"},
    ]
    unchanged = evaluate(
        spark, attributes.update_attributes, maps, "map<string,string>"
    )
    assert unchanged == [[], maps[1]]


def test_parse_json_object_requires_single_complete_object(spark):
    valid_json = '{"a": "\\u00e9\\"", "extra": [1]}'
    invalid_inputs = [
        None,
        "",
        "null",
        "[]",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "x",
        "{'a': 'b'}",
    ]
    invalid_inputs += [f"{valid_json},{valid_json}", valid_json + ',{"_end": "1"}]']
    expected = {
        f" {valid_json}\n": {"a": 'é"'},
        '{"A": "b"}': {"a": None},
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps(spark, lambda text: messages.parse_json_object(text, ["a"]), expected)


def test_content_key_for_correction_file(spark):
    name = 'Z_T_I_S"1_20240229060000_O_P-CCA.TXT'

    def build_key(value):
        return messages.build_content_key(
            value, lit("/in/"), lit(1536), lit("t"), at("2024-03-02")
        )

    assert json.loads(evaluate(spark, build_key, [name])[0]) == {
        "BBB": "CCA",
        "CCCC": "",
        "DataType": "AWS",
        "FileName": name,
        "FileSize": "1.512",
        "FileType": "O",
        "Format": "txt",
        "IIIII": 'S"1',
        "InTime": "2024-02-29 06:00:00",
        "Lenth": "1536",
        "MD5": "",
        "NasPath": "/in",
        "OTime": "2024-02-29 06:00:00",
        "PQC": "0",
        "STime": "2024-03-02 00:00:00",
        "TYPE": "t",
        "TypeTag": "0",
    }


def test_multipart_bodies_decode_with_the_standard_library(spark):
    content = b"\xff\x00\r\n\r\n--\r\n"

    def build_body(name):
        return web.build_multipart_body("files", name, lit(content), lit("edge"))

    for name, body in zip(
        EDGE_CASE_NAMES, evaluate(spark, build_body, EDGE_CASE_NAMES)
    ):
        header = f"Content-Type: {web.MULTIPART_CONTENT_TYPE}edge\r\n\r\n".encode()
        (part,) = email.message_from_bytes(
            header + body, policy=email.policy.HTTP
        ).iter_parts()
        assert dict(part["Content-Disposition"].params) == {
            "name": "files",
            "filename": name,
        }
        assert part.get_payload(decode=True) == content


def test_invalid_utf8_replacement_matches_python(spark):
    rng = random.Random(2)
    blobs = {
        bytes(rng.choices(b"A\x80\xa0\xbf\xc2\xe0\xed\xf0\xf4\xff", k=5))
        for _ in range(500)
    }
    expected = {blob: blob.decode(errors="replace") for blob in blobs}
    assert_maps(spark, web.utf8_text, expected, "binary")
