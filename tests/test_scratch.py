"""Test that release() cleans up scratch tables and rejects other DataFrames."""

import mmap
from pathlib import Path

import pytest

from footfall.storage import folders
from footfall.storage.scratch import materialize, release


def test_release_deletes_files_and_preserves_derived_tables(spark):
    source_df = materialize(spark.range(100).repartition(3))
    derived_df = materialize(source_df.distinct())
    source_files = source_df.inputFiles()
    release(source_df)
    assert not any(folders.exists(spark, path) for path in source_files)
    assert derived_df.count() == 100


def test_release_rejects_non_scratch_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    with pytest.raises(KeyError):
        release(external_df)
    assert external_df.count() == 3


def test_release_returns_freed_jvm_memory_to_os(spark):
    scratch_df = materialize(spark.range(3))
    statm_path = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/statm")

    def get_resident_bytes():
        return int(statm_path.read_text().split()[1]) * mmap.PAGESIZE

    # Compressors allocate off-heap memory. Leaving a few open prevents the allocator from trimming it automatically.
    compressors = [
        [spark._jvm.java.util.zip.Deflater() for _ in range(50)] for _ in range(30)
    ]
    for _, *to_close in compressors:
        for compressor in to_close:
            compressor.end()
    bytes_before = get_resident_bytes()
    release(scratch_df)
    assert bytes_before - get_resident_bytes() > 40 << 20
