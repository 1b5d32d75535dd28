import os
from pathlib import Path

from filefeed.sinks.drafts import get_temp_path, whole_file
from tests.helpers import read_tree


def test_temp_file_is_truncated_only_when_stale_content_is_longer(
    tmp_path, monkeypatch
):
    truncate_sizes, real_ftruncate = [], os.ftruncate
    monkeypatch.setattr(
        os,
        "ftruncate",
        lambda fd, size: (truncate_sizes.append(size), real_ftruncate(fd, size)),
    )
    Path(get_temp_path(f"{tmp_path}/retried", 0)).write_bytes(b"left by a lost task")
    files = {"fresh": b"report", "empty": b"", "retried": b"abc"}
    for name, content in files.items():
        with whole_file(f"{tmp_path}/{name}", 0, [content]):
            assert not (tmp_path / name).exists()
    assert read_tree(tmp_path) == files
    assert truncate_sizes == [3]


def test_short_writes_continue_until_complete(tmp_path, monkeypatch):
    real_write = os.write
    with monkeypatch.context() as patch:
        patch.setattr(os, "write", lambda fd, data: real_write(fd, data[:2]))
        with whole_file(f"{tmp_path}/a", 0, [b"first ", b"", b"and last."]):
            pass
    assert read_tree(tmp_path) == {"a": b"first and last."}
