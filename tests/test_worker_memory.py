"""Python workers buffer only a few megabytes of a file at a time. Uses synthetic lines and users."""

import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.sinks.text_files import write_text_files
from footfall.storage import file_tasks


@pytest.mark.parametrize("compressed", [False, True])
def test_large_text_file_is_written_in_small_batches(
    spark, tmp_path, monkeypatch, compressed
):
    original_write_pieces = file_tasks.write_pieces

    def check_batch_size(batch):
        if batch.nbytes > 4 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        file_tasks,
        "write_pieces",
        lambda batches, **kwargs: original_write_pieces(
            map(check_batch_size, batches), **kwargs
        ),
    )
    lines_df = spark.range(0, 150_000, 1, 2).select(
        F.lit("large"), "id", F.sha2(F.col("id").cast("string"), 512)
    )
    write_text_files(
        lines_df.toDF("path", "position", "line"), str(tmp_path), compressed=compressed
    )
    with (gzip.open if compressed else open)(tmp_path / "large", "rt") as output_file:
        assert output_file.read().split() == [
            hashlib.sha512(b"%d" % n).hexdigest() for n in range(150_000)
        ]


def test_parquet_rewrite_does_not_load_entire_file_into_memory(tmp_path, monkeypatch):
    users = [f"user {n}" for n in range(300_000)]
    urls = [hashlib.sha512(user.encode()).hexdigest() for user in users]
    pq.write_table(pa.table({"user_id": users, "url": urls}), tmp_path / "views")
    memory_samples = []
    original_write_batch = pq.ParquetWriter.write_batch

    def record_memory_and_write(writer, batch):
        memory_samples.append(pa.total_allocated_bytes())
        original_write_batch(writer, batch)

    monkeypatch.setattr(pq.ParquetWriter, "write_batch", record_memory_and_write)
    request = pa.record_batch({"path": ["views"], "unwanted": [users[::2]]})
    baseline_bytes = pa.total_allocated_bytes()
    list(file_tasks.filter_parquet([request], f"file:{tmp_path}", "user_id"))
    assert max(memory_samples) - baseline_bytes < (tmp_path / "views").stat().st_size
    assert pq.read_table(tmp_path / "views").to_pydict() == {
        "user_id": users[1::2],
        "url": urls[1::2],
    }
