"""Builders for test input rows and files. All IDs, IP addresses and user agents are synthetic."""

import gzip
import json
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_TYPE = pa.timestamp("us")
LOCATION_FIELDS = [
    ("latitude", pa.float64()),
    ("longitude", pa.float64()),
    ("city", pa.string()),
    ("country", pa.string()),
]
USER_AGENT_FIELDS = [
    ("mobile", pa.bool_()),
    ("string", pa.string()),
    ("os_family", pa.string()),
    ("browser_family", pa.string()),
]
TABLE_SCHEMAS = {
    "log_lines": [
        ("path", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
    ],
    "bucket_objects": [
        ("path", pa.string()),
        ("modified_at", TIMESTAMP_TYPE),
        ("size_bytes", pa.int64()),
    ],
    "ingest_ledger": [
        ("run_id", pa.int64()),
        ("path", pa.string()),
        ("status", pa.string()),
        ("final_date", pa.float64()),
    ],
    "record_lines": [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
    ],
    "page_views": [
        ("user_id", pa.string()),
        ("url", pa.string()),
        ("event_time", TIMESTAMP_TYPE),
        ("location", pa.struct(LOCATION_FIELDS)),
        ("user_agent", pa.struct(USER_AGENT_FIELDS)),
        ("source_path", pa.string()),
        ("loaded_at", TIMESTAMP_TYPE),
    ],
    "geo_blocks": [("lo", pa.int64()), ("hi", pa.int64()), *LOCATION_FIELDS],
    "agent_rules": [
        ("kind", pa.string()),
        ("priority", pa.int32()),
        ("pattern", pa.string()),
        ("family", pa.string()),
    ],
    "report_requests": [
        ("request_id", pa.int64()),
        ("route", pa.string()),
        ("start_date", pa.string()),
        ("end_date", pa.string()),
    ],
}

USER = "u" * 40
URL = f"http://{'h' * 40}/{'p' * 40}"
MONDAY_EPOCH = 1_499_040_000
GEO_BLOCKS = [
    (0x01020300, 0x010203FF, 10.5, 20.25, "Onetown", "Oneland"),
    (0x05000000, 0x05FFFFFF, -3.0, 7.0, None, "Côte d'Five"),
]
AGENT_RULES = [
    ("browser", 10, r"Fox/[0-9]+ Pocket", "Fox Pocket"),
    ("browser", 20, r"Fox/[0-9]+", "Fox"),
    ("browser", 30, "O'Owl|[Hh]oot", "O'Owl"),
    ("os", 10, "Pebble", "PebbleOS"),
    ("mobile", 10, "Slate", "tablet"),
    ("mobile", 20, "Pocket", "mobile"),
]


def log_line(
    date="2014-10-12",
    time="17:01:01",
    user=USER,
    url=URL,
    addresses="1.2.3.4",
    agent="Fox/3",
) -> str:
    return "\t".join(
        field
        for field in (date, time, user, url, addresses, agent)
        if field is not None
    )


def record_line(
    user="ann", timestamp=MONDAY_EPOCH, url="http://a/x", **extra_fields
) -> str:
    return json.dumps(
        {"url": url, "user_id": user, "timestamp": timestamp, **extra_fields}
    )


def view(
    user="ann",
    at=MONDAY_EPOCH,
    url="http://a/x",
    place=(None, None, None, None),
    agent=(False, "Fox/3", "Other", "Fox"),
    source="data/2017/07/03/a.gz",
    loaded=None,
) -> tuple:
    """Build a ``page_views`` row, with timestamps in epoch seconds."""
    return user, url, at, place, agent, source, at + 60 if loaded is None else loaded


def to_line_rows(lines_by_file: Mapping[str, Iterable[str]]) -> list[tuple]:
    """Convert each file's lines to ``log_lines`` or ``record_lines`` rows."""
    return [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _to_arrow_table(name: str, rows: Iterable[tuple], timezone: str | None) -> pa.Table:
    rows = list(rows)
    columns = {}
    for index, (column, data_type) in enumerate(TABLE_SCHEMAS[name]):
        values = [row[index] for row in rows]
        if data_type == TIMESTAMP_TYPE:
            values, data_type = [
                seconds * 1_000_000 for seconds in values
            ], pa.timestamp("us", timezone)
        columns[column] = pa.array(values, data_type)
    return pa.table(columns)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows, "UTC"))


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Iterable[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, rows_by_table.get(name, []), None),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_file(path: Path, lines: Iterable[str], modified: float | None = None) -> None:
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.name.endswith(".gz") else content)
    if modified is not None:
        os.utime(path, (modified, modified))


def read_all_files(directory: Path) -> dict[str, list[str]]:
    """Read the lines of every file under a directory, including hidden files, without using Spark."""
    lines_by_file = {}
    for path in filter(Path.is_file, directory.rglob("*")):
        data = path.read_bytes()
        content = gzip.decompress(data) if path.name.endswith(".gz") else data
        lines_by_file[str(path.relative_to(directory))] = content.decode().split("\n")[
            :-1
        ]
    return lines_by_file
