import random

from pyspark.sql.functions import xxhash64

from filefeed.operators.chunks import split_chunks
from filefeed.plans.uploads import receive_uploads, send_uploads
from tests.helpers import at, read_tree, frame, md5, tuples

FILES_SCHEMA = "file_id bigint, filename string, content binary"
NOW = at("2024-03-02")


def test_split_chunks_with_default_and_fixed_chunk_size(spark):
    expected = {0: 1, 9: 9, 19: 19, 100: 10, 105: 11}
    files_df = frame(
        spark, FILES_SCHEMA, [(size, "a", bytes(size)) for size in expected]
    )
    assert dict(tuples(split_chunks(files_df).groupBy("file_id").count())) == expected
    fixed_size_df = split_chunks(files_df.filter("file_id = 105"), chunk_size=50)
    assert tuples(fixed_size_df, "start_pos", "byte_count") == [
        (0, 50),
        (50, 50),
        (100, 5),
    ]


def test_upload_round_trip_with_duplicate_and_out_of_order_chunks(spark, run, tmp_path):
    rng = random.Random(5)
    originals = {
        f"f{size}": rng.randbytes(size) for size in (0, 1, 9, 105, 5000, 3_000_000)
    }
    rows = [(file_id, *file) for file_id, file in enumerate(originals.items())]
    chunks_df = send_uploads(
        run, frame(spark, FILES_SCHEMA, [*rows, (-1, "unreadable", None)]), NOW
    )
    assert tuples(run.table("unreadable").read()) == [(-1, "unreadable")]

    reordered_df = chunks_df.unionByName(chunks_df.filter("chunk_no = 3")).orderBy(
        xxhash64("payload")
    )
    receipts_df = receive_uploads(
        run, reordered_df, str(tmp_path / "out"), block_bytes=1000
    )
    assert read_tree(tmp_path / "out") == originals
    assert dict(tuples(receipts_df, "filename", "md5")) == {
        n: md5(c) for n, c in originals.items()
    }


def test_overwrites_existing_file_and_quarantines_incomplete_upload(
    spark, run, tmp_path
):
    output_dir = tmp_path / "out"
    output_dir.mkdir()
    (output_dir / "a").write_bytes(b"an older and longer file")
    chunks_df = send_uploads(
        run, frame(spark, FILES_SCHEMA, [(1, "a", b"new"), (2, "b", b"gap")]), NOW
    )
    for _ in range(2):
        receive_uploads(
            run, chunks_df.filter("transfer_id = 1 OR chunk_no != 1"), str(output_dir)
        )
        assert read_tree(output_dir) == {"a": b"new"}
    quarantined = sorted(tuples(run.table("quarantine").read(), "payload", "error"))
    assert quarantined == [(b"g", "chunks are missing"), (b"p", "chunks are missing")]
