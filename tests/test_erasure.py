"""Test that erasure removes users from every file and preserves all other data. All users and malformed lines are synthetic."""

import pyarrow.parquet as pq
import pytest

from footfall.plans import erasure
from footfall.plans.store import RecordStore
from footfall.session import temporary_settings
from tests.support.compare import assert_rows
from tests.support.rows import (
    MONDAY_EPOCH,
    read_all_files,
    record_line,
    table,
    view,
    write_file,
)

FIRST, SECOND, THIRD = (f"data/2017/07/0{day}/a.gz" for day in (3, 4, 5))
YEAR_9999 = 253_402_000_000
ERASED_LINES = [
    record_line("ann"),
    record_line("ann"),
    f"'{record_line('zoë')}'",
    record_line("ann")[:-9],
    "née zoë, ann and ann",
]
RETAINED_LINES = [
    record_line("Ann"),
    "",
    record_line("ann "),
    f"'{record_line('bob', url='http://ann/x')}'",
    "zoe an",
    "é",
]


def run_erasure(spark, tmp_path, *users):
    requests = spark.createDataFrame(zip(users), "user_id string")
    (tmp_path / "records").mkdir(exist_ok=True)
    store = RecordStore(spark, str(tmp_path / "store"))
    return erasure.erase_users(
        requests, store, str(tmp_path / "records"), str(tmp_path / "receipts")
    )


def get_file_mtimes(*directories):
    return {
        file: file.stat().st_mtime_ns
        for directory in directories
        for file in directory.rglob("*")
        if file.is_file()
    }


@pytest.mark.parametrize("time_type", ["INT96", "TIMESTAMP_MICROS"])
def test_erasure_removes_users_from_all_store_versions(spark, tmp_path, time_type):
    retained_views = [
        view("Ann", YEAR_9999, source=FIRST),
        view("bob", source=THIRD),
        view("cat", MONDAY_EPOCH + 1, source=FIRST),
    ]
    with temporary_settings(
        spark, {"spark.sql.parquet.outputTimestampType": time_type}
    ):
        views = [
            view("ann", source=FIRST),
            view("ann", source=FIRST),
            view("zoë", source=SECOND),
            *retained_views[:2],
        ]
        store = RecordStore.create(
            table(spark, "page_views", views), str(tmp_path / "store")
        )
        store.add(table(spark, "page_views", retained_views[2:]))
    mtimes_before = get_file_mtimes(tmp_path / "store")

    receipt = run_erasure(spark, tmp_path, "ann", "ann", "zoë", None)
    assert_rows(
        receipt,
        [
            ("store", FIRST, 2, 2, None),
            ("store", SECOND, 1, 0, None),
            ("store", THIRD, 0, 1, None),
        ],
    )
    assert_rows(store.read(), table(spark, "page_views", retained_views).collect())
    mtimes_after = get_file_mtimes(tmp_path / "store")
    arrow_tables = [
        pq.ParquetFile(file).read()
        for file in mtimes_after
        if file.suffix == ".parquet"
    ]
    assert {
        user
        for arrow_table in arrow_tables
        for user in arrow_table["user_id"].to_pylist()
    } == {"Ann", "bob", "cat"}
    assert mtimes_after.keys() == mtimes_before.keys()
    assert {
        file.parent.name[-2:]
        for file in mtimes_after
        if mtimes_after[file] != mtimes_before[file]
    } == {"03", "04"}


def test_erasure_preserves_file_names_and_other_lines_and_is_idempotent(
    spark, tmp_path
):
    mixed_lines = [
        line for pair in zip(RETAINED_LINES, [*ERASED_LINES, "ann"]) for line in pair
    ]
    input_files = {
        "mixed-1": mixed_lines,
        "deep/_mixed.gz": mixed_lines,
        "emptied": ERASED_LINES,
        "clean": RETAINED_LINES,
        "empty": [],
    }
    expected_files = {
        name: [line for line in lines if line in RETAINED_LINES]
        for name, lines in input_files.items()
    }
    for name, lines in input_files.items():
        write_file(tmp_path / "records" / name, lines, modified=MONDAY_EPOCH)

    def build_expected_receipt(files_before):
        return [
            (
                "folder",
                name,
                len(files_before[name]) - len(lines),
                len(lines),
                len("".join(lines).encode()),
            )
            for name, lines in expected_files.items()
        ]

    assert_rows(
        run_erasure(spark, tmp_path, "ann", "zoë"), build_expected_receipt(input_files)
    )
    assert read_all_files(tmp_path / "records") == expected_files
    mtimes_after = get_file_mtimes(tmp_path / "records")
    assert {
        file.name
        for file, mtime in mtimes_after.items()
        if mtime == MONDAY_EPOCH * 10**9
    } == {"clean", "empty"}
    assert_rows(
        run_erasure(spark, tmp_path, "ann", "zoë"),
        build_expected_receipt(expected_files),
    )
    assert_rows(run_erasure(spark, tmp_path), build_expected_receipt(expected_files))
    assert get_file_mtimes(tmp_path / "records") == mtimes_after


def test_erasure_preserves_line_order_across_input_splits(spark, tmp_path):
    lines = [
        record_line("bob" if epoch % 3 else "ann", epoch) for epoch in range(12_000)
    ]
    write_file(tmp_path / "records" / "long", lines)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        run_erasure(spark, tmp_path, "ann")
    assert read_all_files(tmp_path / "records") == {
        "long": [line for line in lines if "bob" in line]
    }
