"""Text file I/O preserves file names, line order and bytes. Edge-case names and lines are synthetic."""

import gzip
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from footfall.session import temporary_settings
from footfall.sinks.text_files import in_blocks, write_text_files
from footfall.sources.text_files import (
    list_objects,
    read_files,
    read_tree,
    with_line_numbers,
)
from tests.support.compare import assert_rows
from tests.support.plans import count_files_read
from tests.support.rows import (
    MONDAY_EPOCH,
    read_all_files,
    to_line_rows,
    table,
    write_file,
)

FILES = {
    "data/2017/07/03/a.gz": ["", ' "quoted"\t\\ ', "é😀\x00\x85", "", "x" * 100_000],
    "data/year=2017/a b+c%20[1]{x,y}*.gz": ["odd name"],
    "long.gz": [str(number) for number in range(50_000)],
}


def create_positioned_lines_df(spark, files):
    return in_blocks(
        table(spark, "log_lines", to_line_rows(files)).withColumnRenamed(
            "line_no", "position"
        )
    )


def test_round_trip(spark, tmp_path):
    line_counts_df = write_text_files(
        create_positioned_lines_df(spark, FILES), str(tmp_path / "out é")
    )
    assert dict(line_counts_df.collect()) == {
        name: len(lines) for name, lines in FILES.items()
    }
    assert read_all_files(tmp_path / "out é") == FILES
    actual_df = read_tree(spark, str(tmp_path / "out é")).select("path", "line")
    assert_rows(actual_df, [(name, line) for name, _, line in to_line_rows(FILES)])


def test_write_overwrites_existing_file(spark, tmp_path):
    for lines in (["one", "two"], [None, "three"]):
        write_text_files(
            create_positioned_lines_df(spark, {"a.txt": lines}),
            str(tmp_path),
            compressed=False,
        )
    assert read_all_files(tmp_path) == {"a.txt": ["three"]}


def test_write_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="leaves the target folder"):
        write_text_files(
            create_positioned_lines_df(spark, {"../escaped.gz": ["x"]}),
            str(tmp_path / "out"),
        )
    assert read_all_files(tmp_path) == {}


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "plain.txt": [f"line {number}" for number in range(3000)],
        "packed.gz": ["a", "", "a"],
    }
    for name, lines in files.items():
        write_file(tmp_path / name, lines)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines = read_files(spark, str(tmp_path), list(files))
        assert_rows(
            with_line_numbers(lines, lines).select("path", "line_no", "line"),
            to_line_rows(files),
        )
        filtered_df = with_line_numbers(
            lines.where(F.col("line").isin("", "line 2500")), lines
        )
        assert_rows(
            filtered_df.select("path", "line_no"),
            [("packed.gz", 2), ("plain.txt", 2501)],
        )


def test_oversized_gzip_file_is_repartitioned(spark, tmp_path, no_coalescing):
    rng = random.Random(1)
    files = {
        "giant.gz": [rng.randbytes(100).hex() for _ in range(45_000)],
        "small.gz": ["a"],
    }
    for name, lines in files.items():
        write_file(tmp_path / name, lines)
    tree_df = read_tree(spark, str(tmp_path))
    assert (
        max(n for _, n in tree_df.groupBy(F.spark_partition_id()).count().collect())
        < 10_000
    )
    assert_rows(
        tree_df.select("path", "line"),
        [(name, line) for name, _, line in to_line_rows(files)],
    )
    lines = read_files(spark, str(tmp_path), list(files))
    assert_rows(
        with_line_numbers(lines, lines).select("path", "line_no", "line"),
        to_line_rows(files),
    )


def test_file_name_filter_prunes_files_before_reading(spark, tmp_path):
    for name in ("a/one", "b/two", "b/three"):
        write_file(tmp_path / name, [name])
    (tmp_path / "b/broken").write_bytes(b"\x1f\x8b")
    filtered_df = read_tree(spark, str(tmp_path), F.col("file_name") == "two").select(
        "line"
    )
    assert_rows(filtered_df, [("b/two",)])
    assert count_files_read(filtered_df) == 1


def test_detects_compression_from_content_and_includes_hidden_files(spark, tmp_path):
    text = "\ufeffone\r\ntwo\rthree\n\nlast".encode()
    files = {
        name: gzip.compress(text)
        for name in ("_x.gz", ".x.gz", "_folder/x.gz", "x.gz.1", "x.gz.bz2", "a:b.gz")
    }
    files |= dict.fromkeys(["plain.gz", "plain.zst", ".x.crc", "marked"], text)
    for name, data in (files | {"zero.gz": b""}).items():
        (tmp_path / "data" / name).parent.mkdir(exist_ok=True, parents=True)
        (tmp_path / "data" / name).write_bytes(data)
    expected = [
        (f"data/{name}", line)
        for name in files
        for line in ("\ufeffone", "two", "three", "", "last")
    ]
    assert_rows(read_tree(spark, str(tmp_path)).select("path", "line"), expected)
    listing_df = list_objects(spark, str(tmp_path), folders_per_task=0).select("path")
    assert_rows(listing_df, [(f"data/{name}",) for name in (*files, "zero.gz")])


def test_list_objects_returns_data_file_metadata(spark, tmp_path):
    write_file(tmp_path / "data/a b/c.txt", ["12345"], MONDAY_EPOCH)
    write_file(tmp_path / "data2/c.txt", ["elsewhere"])
    listing_df = list_objects(spark, str(tmp_path)).withColumn(
        "modified_at", F.unix_seconds("modified_at")
    )
    assert_rows(listing_df, [("data/a b/c.txt", MONDAY_EPOCH, 6)])
