"""Edge-case rows to append to the sample tables. All data, including corrupt payloads, is synthetic.

Values have low cardinality, so ties, duplicates, conflicts and hot keys are common.
"""

from __future__ import annotations

import bz2
import gzip
import json
import lzma
import random
import shutil
import tarfile
import zlib
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import at, make_tar

FEEDS = [f"odd_{number}" for number in range(6)]
HOSTS = ["up.test", "also-up.test", "down.test"]
HOME = "/home/odd/"

EDGE_CASE_NAMES = [
    "a_b",
    "a_b_c_d",
    "____20240229000000",
    "___S_20240229000000",
    ".hidden",
    "_under",
    "no extension",
    "ends-CC",
    "x-cc",
    "x-Cc语.TXT",
    'quote"back\\slash,comma%20*?[a]{b}#:.txt',
    "line\nbreak.txt",
    "Z_T_I_S1_２０２４０２２９０００００0_O_P.TXT",
    "Z_T_I_S1_2024022912_O_P.TXT",
    "Z_T_I_S1_20240229120_O_P.TXT",
    "Z_T_I_S1_202402291200_O_P.TXT",
    "Z_T_I_S1_202402291200591_O_P.TXT",
    "Z_T_I_S1_20240229120059123_O_P.TXT",
    "Z_T_I_S1_20240229120099123_O_P.TXT",
    "Z_T_I_S1_202402291200999999999_O_P.TXT",
    "Z_T_I_S1_2024022912009999999999_O_P.TXT",
    "Z_T_I_S1_20230229000000_O_P.TXT",
    "Z_T_I_S1_20241300000000_O_P.TXT",
    "Z_T_I_S1_20240229240000_O_P.TXT",
    "Z_T_I_S1_20240229235960_O_P.TXT",
    "Z_T_I_S1_00000101000000_O_P.TXT",
    "Z_T_I_S1_16000100000000_O_P.TXT",
    "Z_T_I_S1_16000101000000_O_P.TXT",
    "Z_T_I_S1_99991232000000_O_P.TXT",
    "Z_T_I_😀_20240302000000_O_P.TXT",
    "Z_T_I_～_20240302000000_O_P.TXT",
]
REQUESTED_MTIMES = [
    None,
    "2024-02-29T08:00:00+0800",
    "1971-01-01T00:00:00+1800",
    "2100-12-31T23:59:59-0000",
    "2101-01-01T00:00:00+0000",
    "1970-12-31T00:00:00+0000",
    "2023-02-29T08:00:00+0800",
    "2024-02-29T24:00:00+0000",
    "2024-02-29T08:00:00+1801",
    "2024-02-29T08:00:00+0860",
    "2024-02-29T08:00:00+0800\n",
]
REQUESTED_MODES = [
    None,
    "",
    "644",
    "698",
    "1777",
    "rw-r-----",
    "wr-r--r--",
    "17777777777",
]
REQUESTED_MODES += ["20000000000", "0" * 70 + "640", "644\n", "RW-R--R--"]


class _RowFactory:
    """Each public method generates rows for the table of the same name."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def _pick(self, *values):
        return self._random.choice(values)

    def _feed(self) -> str:
        return self._pick(*[FEEDS[0]] * 3, *FEEDS, "odd_unknown")

    def _time(self, steps: int = 30):
        offset = timedelta(minutes=10 * self._random.randrange(steps))
        return (
            at("2024-03-02 01:30")
            - offset
            + timedelta(milliseconds=self._pick(0, 0, 0, 1, -1))
        )

    def _name(self) -> str:
        if self._random.random() < 0.2:
            return self._pick(*EDGE_CASE_NAMES)
        obs_time = self._time().replace(minute=self._pick(0, 0, 17), second=0)
        tag = self._pick("", "", "", "-CCA", "-ccb", "-CCB")
        return f"Z_T_I_{self._pick('S1', 'S1', 's1', 'S2')}_{obs_time:%Y%m%d%H%M%S}_O_P{tag}.TXT"

    def _content(self) -> bytes | None:
        return self._pick(
            None, b"", b"a", b"b", b"\xff\xfe\r\n\r\n\xe2\x82", "é".encode() * 770
        )

    def _repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.sample(rows, len(rows) // 5)
        self._random.shuffle(rows)
        return rows

    def _pairs(self, *names: str) -> list[dict] | None:
        pairs = [
            {
                "name": self._pick(None, *names),
                "value": self._pick(None, "", "a b&c=~*é", "v"),
            }
            for _ in range(self._pick(0, 1, 4))
        ]
        return self._pick(None, pairs, pairs)

    def _place(self) -> dict:
        feed = self._feed()
        path = self._pick("/", "/", "a/", "a/b/", ".dot/", "_x y%20/")
        return {
            "feed": feed,
            "path": path,
            "absolute_path": f"/in/{feed}/{path.lstrip('/')}",
        }

    def feeds(self):
        for i, feed in enumerate(FEEDS):
            yield {
                "feed": feed,
                "topic": f"odd.{i % 2}",
                "structured": ["1", None, "2"][i % 3],
                "time_type": ["times", "cycle"][i % 2],
                "cycle_minutes": [60, 7, None][i % 3],
                "recurse": i != 4,
                "ignore_hidden": i % 2 == 1,
                "keep_source": i == 2,
                "file_regex": ["(?s).*", r"[^\.].*", "Z_.*|a"][i % 3],
                "path_regex": "a/b|_x.*" if i == 3 else None,
                "min_size": i % 2,
                "max_size": 1 if i == 5 else None,
                "min_age_ms": 600_000 * (i % 2),
                "max_age_ms": 7_200_000 if i == 1 else None,
                "batch_size": [7, 2000, 1][i % 3],
                "codec": [
                    "gzip",
                    "bzip2",
                    "xz-lzma2",
                    "lzma",
                    "deflate",
                    "snappy-hadoop",
                ][i],
                "update_filename": i != 1,
                "on_conflict": ["replace", "ignore", "fail"][i % 3],
                "create_dirs": i != 3,
                "max_files": [40, 5, None, 12, 1, 9][i],
                "upload_host": [*HOSTS, HOSTS[0], None, "unknown.test"][i],
            }

    def remote_sites(self):
        for host in HOSTS:
            online = host != "down.test"
            yield {
                "host": host,
                "port": 21,
                "login": "odd",
                "home_dir": HOME,
                "online": online,
            }

    def feed_files(self):
        files = {}
        for file_id in range(900):
            location = self._place()
            name = self._name()
            content = self._content()
            files[location["feed"], location["path"], name] = location | {
                "file_id": file_id,
                "filename": name,
                "content": content,
                "size": self._pick(*[len(content or b"")] * 5, 0, 100_000),
                "mtime": self._time() + timedelta(hours=self._pick(*[0] * 9, 8)),
                "arrived_at": self._time(self._pick(30, 30, 300)),
                "owner_name": self._pick(None, "ann"),
                "permissions": self._pick(None, "rwxr-x---", "-w-------", "wr-r--r--"),
                "dir_writable": self._pick(True, True, True, False),
                "target_dir": self._pick(
                    *["hot"] * 8, "Hot", "new", None, "", ".", "..", "a/b"
                ),
                "set_mtime": self._pick(*REQUESTED_MTIMES),
                "set_permissions": self._pick(*REQUESTED_MODES),
                "attributes": self._pairs("mime.type", "file.owner", "path", "x", "X"),
            }
        return files.values()

    def poll_listings(self):
        listings = {}
        for _ in range(1500):
            row = self._place() | {
                "poller": self._pick("p", "P"),
                "polled_at": self._time(self._pick(12, 12, 200)),
                "filename": self._pick(*["stuck"] * 4, "Stuck", self._name()),
            }
            listings[tuple(row.values())] = row | {
                "size": self._pick(None, 0, 5, 5, 5),
                "mtime": self._pick(None, at("2024-03-02 00:00"), self._time(8)),
            }
        return self._repeated(list(listings.values()))

    def target_entries(self):
        entries = {}
        for _ in range(60):
            target_dir = self._pick("hot", "Hot")
            row = {"feed": self._feed(), "target_dir": target_dir, "name": self._name()}
            is_dir = self._pick(False, False, True)
            entries[tuple(row.values())] = row | {
                "is_dir": is_dir,
                "size": self._pick(None, 3),
            }
        return entries.values()

    def _tar(self) -> bytes:
        names = [
            "._a",
            "./b._c",
            "d/._e",
            "d//f",
            "./d/f",
            "x" * 120 + "/存档.txt",
            self._name(),
        ]
        entries = [
            (self._pick(*names), self._content() or b"")
            for _ in range(self._pick(0, 2, 5))
        ]
        extras = [("d", None), (".", None), ("link", "d/f")]
        extras += [("in.TAR.gz", gzip.compress(make_tar()))]
        extras += [
            ("bad.gz", b"junk"),
            ("in.tar", make_tar(("y.xz", lzma.compress(b"y")))),
        ]
        entries += [
            self._pick(*extras),
            self._pick(*extras * 3, ("../up", b"x"), ("/abs", None)),
        ]
        self._random.shuffle(entries)
        return make_tar(
            *entries, layout=self._pick(tarfile.PAX_FORMAT, tarfile.GNU_FORMAT)
        )

    def packed_files(self):
        formats = [
            ("application/gzip", ".GZ", gzip.compress),
            ("application/x-bzip2", ".bz2", bz2.compress),
            ("application/x-xz", ".xz", lzma.compress),
            (
                "application/x-lzma",
                ".lzma",
                lambda data: lzma.compress(data, lzma.FORMAT_ALONE),
            ),
            ("application/deflate", ".zlib", zlib.compress),
            ("application/x-tar", "", bytes),
            ("application/x-tar", "", bytes),
        ]
        for pack_id in range(150):
            mime_type, extension, compress = self._pick(*formats)
            if pack_id % 2:
                name = self._pick("a.tar", "b.TAR")
                content = compress(self._tar())
            else:
                name = self._pick(
                    self._name(), self._name(), "", "..", "../x", "no.tar"
                )
                valid = compress(self._content() or b"")
                content = self._pick(
                    *[valid] * 4, valid * 2, valid[:-1], valid + b"\0", b""
                )
            yield {
                "pack_id": pack_id,
                "feed": self._feed(),
                "filename": name + extension,
                "mime_type": self._pick(*[mime_type] * 6, None, "application/gzip"),
                "content": content,
                "mtime": self._time(3),
            }

    def upload_chunks(self):
        rows = []
        for transfer_id in range(120):
            size = 300 if transfer_id == 0 else self._pick(0, 1, 4, 6)
            name = self._pick(
                "same", "same", "Same", f"file{transfer_id}", "", "..", "a/b"
            )
            chunks = [
                (start, b"ab"[: size - start], size) for start in range(0, size or 1, 2)
            ]
            if transfer_id % 2:
                payload = self._pick(None, b"", b"ab", b"zz", b"abcde")
                extra = (
                    self._pick(0, 1, 2, 6, 1 << 33),
                    payload,
                    self._pick(size, size, 0, 8),
                )
                chunks = [
                    *self._random.sample(chunks, len(chunks) - self._pick(0, 1)),
                    extra,
                ]
            rows += [
                {
                    "transfer_id": transfer_id,
                    "filename": name,
                    "chunk_no": start % 1000 // 2 * 1500,
                    "start_pos": start,
                    "byte_count": self._pick(2, 2, 2, 0),
                    "payload": payload,
                    "total_size": total_size,
                    "received_at": self._time(9),
                }
                for start, payload, total_size in chunks
            ]
        return self._repeated(rows)

    def _remote_folder(self) -> str:
        parts = [
            self._pick("a/", "a/", "A/", ".d/", "hot/")
            for _ in range(self._pick(0, 1, 2, 3))
        ]
        return self._pick(HOME, HOME, HOME, "/away/") + "".join(parts)

    def _remote_name(self) -> str:
        return self._pick("f.txt", "F.TXT", "Ä.txt", "ä.txt", ".hidden", "a_b", "a")

    def remote_entries(self):
        entries = {}
        for entry_id in range(700):
            host = self._pick(HOSTS[0], *HOSTS, "unknown.test")
            parent = self._remote_folder()
            kind = self._pick("file", "file", "dir", "dir", "link")
            names = {
                "file": self._remote_name(),
                "dir": self._pick("a", "A", ".d", "hot"),
            }
            name = names.get(kind, self._pick("l1", "l2", ".l", "new"))
            content = self._content() if kind == "file" else None
            entries[host, parent, name] = {
                "entry_id": entry_id,
                "host": host,
                "parent": parent,
                "name": name,
                "kind": kind,
                "link_target": self._remote_folder()[:-1] if kind == "link" else None,
                "readable": self._random.random() < 0.85,
                "size": self._pick(0, 1),
                "mtime": self._pick(None, self._time()),
                "content": content,
            }
        return entries.values()

    def fetch_requests(self):
        def make_request(request_id: int) -> dict:
            path = self._remote_folder() + self._remote_name()
            return {
                "request_id": request_id,
                "host": self._pick(*[HOSTS[0]] * 8, *HOSTS, None, "unknown.test"),
                "port": self._pick(*[21] * 12, 22, None),
                "login": self._pick(*["odd"] * 12, "Odd", None),
                "remote_file": self._pick(
                    *[path, path.removeprefix(HOME)] * 6, "", None
                ),
                "completion": self._pick(
                    None, "none", "Delete", "MOVE", "move", "move "
                ),
                "move_to": self._pick(
                    None, "", "done", "done/", "\\x\\y", "a", HOME, "/"
                ),
                "requested_at": self._time(3),
            }

        return self._repeated([make_request(request_id) for request_id in range(600)])

    def http_requests(self):
        def make_request(call_id: int) -> dict:
            path = self._remote_folder() + self._remote_name()
            url = f"http://{self._pick(HOSTS[0], *HOSTS)}{path}"
            return {
                "call_id": call_id,
                "method": self._pick(
                    "GET", "get", "Post", "POST", "put", "DELETE", "GET "
                ),
                "url": self._pick(
                    *[url] * 5, url + "?a=/b?c", None, "", "http://up.test", url[1:]
                ),
                "params": self._pairs("k", "k y", ""),
                "body": self._pick(None, "", " ", '{"é": 1'),
                "body_kind": self._pick(None, "form", "FORM", "json"),
                "requested_at": self._time(),
            }

        return self._repeated([make_request(call_id) for call_id in range(400)])

    def flow_events(self):
        def make_event(event_id: int) -> dict:
            uri = f"file:{self._place()['absolute_path']}{self._name()}"
            return {
                "event_id": event_id,
                "record_id": self._pick(0, *[self._random.randrange(200)] * 3),
                "kind": self._pick(
                    "RECEIVE", "FETCH", "MODIFY", "ROUTE", "SEND", "SEND"
                ),
                "event_time": self._time(self._pick(5, 30, 800)),
                "feed": self._feed(),
                "size": self._pick(None, 1, 5_000_000),
                "uri": self._pick(
                    None, *["file:/out/hot"] * 3, uri, "ftp://up.test", "ftp:///"
                ),
                "route": self._pick(None, "failure"),
                "duration_ms": self._pick(None, self._random.randrange(1000)),
            }

        return self._repeated([make_event(event_id) for event_id in range(1200)])

    def topic_messages(self):
        def make_message(message_id: int) -> dict:
            fields = {
                "FileName": self._pick("hot", "hot", "", None, self._name()),
                "NasPath": self._pick("/out", "/out", ""),
                "TYPE": self._pick("t", "t", ""),
                "IIIII": self._pick("S", "s"),
                "BBB": self._pick("", None, "cca", "CCB"),
                "OTime": self._pick(
                    *["2024-02-29 00:00:00"] * 3, "2023-02-29 00:00:00", "2024-2"
                ),
                "Lenth": self._pick("007", "-1", "", "9" * 18, "9" * 19, "１"),
                "filename": "another member",
            }
            fields.pop(self._pick(*fields))
            ensure_ascii = self._pick(True, False)
            indent = self._pick(None, 1)
            key = json.dumps(fields, ensure_ascii=ensure_ascii, indent=indent)
            invalid = [
                None,
                "",
                "null",
                "{}",
                f"[{key}]",
                key[:-1],
                key + "x",
                key + "]",
                key * 2,
            ]
            invalid += [f"{key},{key}", key.replace('"', "'")]
            return {
                "message_id": message_id,
                "cluster_name": self._pick("main", "Main"),
                "topic": self._pick("hot", "hot", "corrections"),
                "sent_at": self._time(),
                "msg_key": self._pick(key, key, self._pick(*invalid)),
                "msg_value": self._content(),
            }

        return self._repeated([make_message(message_id) for message_id in range(400)])


def write_edge_case_tables(sample_dir: str, output_dir: Path, seed: int = 7) -> None:
    factory = _RowFactory(seed)
    for name in [name for name in vars(_RowFactory) if not name.startswith("_")]:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(list(getattr(factory, name)()), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
    for name in ("delivery_receipts", "destination_files", "large_files"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", output_dir / f"{name}.parquet")
