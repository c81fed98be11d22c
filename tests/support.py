"""Test helpers for building small inputs and comparing results."""

import csv
import io
import json
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.frames import create_local_dataframe
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage import get_shared_folder

START = datetime(2025, 3, 1, tzinfo=UTC)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: Iterable,
    rel: float = 1e-9,
    near: float = 1e-9,
):
    """Assert that rows match in any order; floats use relative tolerance ``rel`` or absolute tolerance ``near``."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, rel, near
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if not isinstance(v, float | list)
    ]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, rel: float, near: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _values_match(a, e, rel, near) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=near)
    return actual == expected


def evaluate(
    spark: SparkSession, column_fn, values: Sequence, data_type: str = "string"
) -> list:
    """Apply a column function to each of ``values``."""
    df = create_local_dataframe(
        spark, enumerate(values), f"position int, value {data_type}"
    ).repartition(2)
    result: Column = column_fn(df["value"])
    return [
        value
        for _, value in sorted(
            collect_rows(df.select("position", result.alias("result")))
        )
    ]


def feed(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame for feed ``name``. By default the first column counts from 1, timestamps increase, and the rest are null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    timestamp_columns = [
        field.name for field in schema if field.dataType.typeName() == "timestamp"
    ]
    records = [
        {
            schema.names[0]: row_number,
            **dict.fromkeys(timestamp_columns, START + timedelta(minutes=row_number)),
            **row,
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    return create_local_dataframe(
        spark, [[row.get(column) for column in schema.names] for row in records], schema
    )


def make_landed_files(spark: SparkSession, *contents: str | bytes) -> DataFrame:
    """Build a DataFrame of landed files with the given contents, encoding strings as UTF-8."""
    encoded = [
        content.encode() if isinstance(content, str) else content
        for content in contents
    ]
    files = [
        {"file_path": f"file-{file_id}", "content": content}
        for file_id, content in enumerate(encoded, start=1)
    ]
    return feed(spark, "order_csv_files", files)


def read_part_files(output_dir: Path) -> list[bytes]:
    """Read the part files in an output directory, sorted by file name."""
    return [path.read_bytes() for path in sorted(output_dir.glob("part-*"))]


def read_csv_output(output_dir: Path) -> list[dict]:
    """Read all rows from a CSV output directory."""
    return [
        row
        for part in read_part_files(output_dir)
        for row in csv.DictReader(io.StringIO(part.decode("utf-8-sig")))
    ]


def read_json_output(output_dir: Path) -> list[dict]:
    """Read all records from a JSON Lines output directory."""
    return [
        json.loads(line)
        for part in read_part_files(output_dir)
        for line in part.splitlines()
    ]


def measure_stored_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the size in bytes of the intermediate results it leaves in the shared folder."""
    shared_folder = Path(urlparse(get_shared_folder(spark)).path)
    existing_entries = set(shared_folder.iterdir())
    total_bytes = 0
    action()
    for entry in set(shared_folder.iterdir()) - existing_entries:
        # Spark may clean up an unused checkpoint at any time.
        with suppress(FileNotFoundError):
            total_bytes += sum(part.stat().st_size for part in entry.rglob("part-*"))
    return total_bytes


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
