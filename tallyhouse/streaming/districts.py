"""Incrementally load district files into a single cleaned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.joins import Lookup
from tallyhouse.operators.versions import latest_versions
from tallyhouse.sinks.json import write_json
from tallyhouse.sources.csv_pieces import read_landed_csv_files
from tallyhouse.sources.districts import (
    MEASURES,
    TEXT_COLUMNS,
    district_rows,
    parse_district_files,
)
from tallyhouse.sources.files import loaded, refused_files
from tallyhouse.streaming.job import MicroBatchJob
from tallyhouse.streaming.rolling_table import RollingTable

_FILE_KEYS = ("file_path", "file_id", "landed_at")
_ROWS_SCHEMA = ", ".join(
    [
        "file_path string, file_id bigint, landed_at timestamp, encoding string, record_no bigint",
        *(f"{name} string" for name in TEXT_COLUMNS),
        *(f"{name} double" for name in MEASURES),
    ]
)

# Maximum number of batches stored as deltas before compaction.
MAX_PENDING_BATCHES = 16


def rows_of_latest_deliveries(rows: DataFrame) -> DataFrame:
    """Return the rows of the most recently landed file for each path, breaking ties by highest file ID."""
    files_df = rows.select(*_FILE_KEYS).distinct()
    latest_file_ids = latest_versions(
        files_df, ["file_path"], ["landed_at", "file_id"]
    ).select("file_id")
    return (
        Lookup.of(latest_file_ids)
        .join_onto(rows, ["file_id"], "left_semi")
        .select(*rows.columns)
    )


class DistrictLoader(MicroBatchJob):
    """Maintains the cleaned rows of the latest valid file per path. Invalid files are logged to ``refused``."""

    feed = "district_csv_files"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pending_batches: int = MAX_PENDING_BATCHES,
    ):
        super().__init__(spark, folder)
        self.table = RollingTable(
            spark,
            f"{folder}/rows",
            _ROWS_SCHEMA,
            rows_of_latest_deliveries,
            pending_batches,
            key=["file_path"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed_df = parse_district_files(read_landed_csv_files(self.spark, batch))
        with loaded(parsed_df, district_rows, keep=[*_FILE_KEYS, "encoding"]) as (
            rows,
            files_without_rows,
        ):
            write_json(
                refused_files(files_without_rows), self.batch_path("refused", batch_id)
            )
            self.table.commit(rows, batch_id)

    def result(self) -> DataFrame:
        """Return the file metadata, row count and monthly sales for each stored path."""
        return (
            self.table.read()
            .groupBy("file_path", "file_id", "encoding")
            .agg(
                F.count("*").alias("row_count"),
                F.count("monthly_sales").alias("sales_rows"),
                F.sum("monthly_sales").alias("sales_total"),
            )
        )
