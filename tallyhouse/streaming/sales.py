"""Streaming validation of manually entered sales rows, and running totals of JSON sales files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.frames import union_by_name
from tallyhouse.operators.sales_rules import (
    HIGH_VALUE,
    accepted_entries,
    quarantined_entries,
)
from tallyhouse.sinks.json import JSON_OPTIONS, read_json, write_json
from tallyhouse.sources.files import read_landed_files, loaded, refused_files
from tallyhouse.sources.sale_files import (
    parse_sale_documents,
    sale_records,
    validate_sale_documents,
)
from tallyhouse.streaming.job import MicroBatchJob, StreamJob
from tallyhouse.streaming.rolling_table import RollingTable, merge_by_sum

_ACCEPTED_SCHEMA = (
    "row_id bigint, month string, region string, amount double, category string"
)
_REJECTED_SCHEMA = (
    "row_id bigint, row struct<month: string, region: string, category: string>, "
    "errors array<struct<field: string>>"
)
_SUMMARY_SCHEMA = "month string, category string, n bigint, total double, high_n bigint, high_total double"


class EntryValidation(StreamJob):
    """Appends each sales row to ``accepted`` (typed Parquet) or to ``rejected`` (JSON with all its errors).

    Both are Spark file sinks, whose commit logs guarantee exactly-once output.
    """

    feed = "sale_entries"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        sinks = {
            "accepted": accepted_entries(stream, ["row_id"]).writeStream.format(
                "parquet"
            ),
            "rejected": quarantined_entries(stream, ["row_id"])
            .writeStream.format("json")
            .options(**JSON_OPTIONS),
        }
        return {
            name: sink.option("path", f"{self.folder}/{name}")
            for name, sink in sinks.items()
        }

    def result(self) -> DataFrame:
        """Return the union of both outputs, with ``failed_fields`` populated for rejected rows."""
        accepted_df = self.spark.read.schema(_ACCEPTED_SCHEMA).parquet(
            f"{self.folder}/accepted"
        )
        rejected_df = read_json(self.spark, f"{self.folder}/rejected", _REJECTED_SCHEMA)
        failed_fields = F.array_join("errors.field", ",").alias("failed_fields")
        return union_by_name(
            [
                accepted_df.select(
                    "row_id", F.lit(True).alias("accepted"), *accepted_df.columns[1:]
                ),
                rejected_df.select(
                    "row_id", F.lit(False).alias("accepted"), "row.*", failed_fields
                ),
            ]
        )


class RunningSalesSummary(MicroBatchJob):
    """Maintains month and category totals in ``summary`` as JSON files land, and logs invalid files to ``refused``."""

    feed = "sale_json_files"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.summary = RollingTable(
            spark,
            f"{folder}/summary",
            _SUMMARY_SCHEMA,
            merge_by_sum("month", "category"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        documents = validate_sale_documents(
            parse_sale_documents(read_landed_files(self.spark, batch))
        )
        with loaded(documents, sale_records) as (records, files_without_rows):
            write_json(
                refused_files(files_without_rows), self.batch_path("refused", batch_id)
            )
            amount = F.col("amount")
            is_high_value = amount >= HIGH_VALUE
            metric_columns = {
                "n": F.lit(1),
                "total": amount,
                "high_n": is_high_value.cast("int"),
                "high_total": F.when(is_high_value, amount).otherwise(0.0),
            }
            self.summary.commit(records.withColumns(metric_columns), batch_id)

    def result(self) -> DataFrame:
        return self.summary.read()
