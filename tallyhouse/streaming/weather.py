"""Streaming jobs on the API response log: current weather per city and hourly collector health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import cached, checkpoint
from tallyhouse.functions.dates import format_local_time, utc_day, utc_hour_start
from tallyhouse.joins import Lookup
from tallyhouse.operators.city_weather import (
    COORDINATE_COLUMNS,
    normalize_cities,
    numeric_readings,
)
from tallyhouse.operators.cleaning import drop_nulls
from tallyhouse.operators.versions import latest_versions
from tallyhouse.sources.responses import RESPONSE_FAULTS, parse_responses
from tallyhouse.storage import exists, escape_glob
from tallyhouse.streaming.job import MicroBatchJob
from tallyhouse.streaming.rolling_table import RollingTable, merge_by_sum

_RECENCY_COLUMNS = ("fetched_at", "response_id")
_CURRENT_WEATHER_SCHEMA = "city_id bigint, city string, response_id bigint, fetched_at timestamp, temperature double, local_time string"
_OUTCOMES = (*RESPONSE_FAULTS, "usable")
_HOURLY_COUNTS_SCHEMA = "api string, hour_start timestamp, " + ", ".join(
    f"{name} bigint" for name in ("responses", *_OUTCOMES)
)
_SEEN_IDS_SCHEMA = "response_id bigint, batch bigint"


class CurrentWeather(MicroBatchJob):
    """Maintains the latest valid reading for each city that has a name and a valid time zone."""

    feed = "api_responses"

    def __init__(self, spark: SparkSession, folder: str, cities: DataFrame):
        super().__init__(spark, folder)
        self.cities = drop_nulls(normalize_cities(cities), ["city", "zone"])
        self.current = RollingTable(
            spark,
            f"{folder}/current",
            _CURRENT_WEATHER_SCHEMA,
            lambda df: latest_versions(df, ["city_id"], _RECENCY_COLUMNS),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return numeric_readings(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Deduplicate to one reading per location first so that frequently polled cities do not skew the join.
        latest_df = latest_versions(batch, COORDINATE_COLUMNS, _RECENCY_COLUMNS).join(
            self.cities, COORDINATE_COLUMNS
        )
        local_time = format_local_time(F.col("fetched_at"), F.col("zone"))
        self.current.commit(latest_df.withColumn("local_time", local_time), batch_id)

    def result(self) -> DataFrame:
        return self.current.read()


class ResponseMonitor(MicroBatchJob):
    """Counts deduplicated responses by API, UTC hour and outcome.

    Duplicates can arrive arbitrarily late, so IDs can never expire. They are stored in the Parquet table ``seen``
    rather than in streaming state. A duplicate has the same timestamp as its original, so the table is partitioned
    by day and each batch reads only the partitions for its own days.
    """

    feed = "api_responses"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = RollingTable(
            spark,
            f"{folder}/hourly",
            _HOURLY_COUNTS_SCHEMA,
            merge_by_sum("api", "hour_start"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_responses(stream).select(
            "response_id",
            "api",
            utc_hour_start(F.col("fetched_at")).alias("hour_start"),
            F.coalesce("fault", F.lit("usable")).alias("outcome"),
            F.coalesce(
                utc_day(F.col("fetched_at")).cast("string"), F.lit("unknown")
            ).alias("day"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # The seen table is the larger side, so filter it to the batch's IDs first (no shuffle if they are few).
            response_ids = Lookup.of(batch.select("response_id").distinct())
            duplicate_ids = response_ids.join_onto(
                self.seen_before(batch, batch_id), ["response_id"], "left_semi"
            )
            new_df = checkpoint(
                batch.distinct().join(duplicate_ids, "response_id", "left_anti")
            )
        # A replayed batch appends its IDs again, which does not affect the result.
        new_ids = new_df.select(
            "response_id", F.lit(batch_id).cast("bigint").alias("batch"), "day"
        )
        new_ids.hint("rebalance", "day").write.partitionBy("day").parquet(
            f"{self.folder}/seen", mode="append"
        )
        outcome_counts = (
            F.count_if(F.col("outcome") == name).alias(name) for name in _OUTCOMES
        )
        self.hours.commit(
            new_df.groupBy("api", "hour_start").agg(
                F.count("*").alias("responses"), *outcome_counts
            ),
            batch_id,
        )

    def seen_before(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the IDs that earlier batches recorded for the days in ``batch``, without listing other partitions."""
        partition_paths = (
            f"{self.folder}/seen/day={day}"
            for (day,) in batch.select("day").distinct().collect()
        )
        existing_paths = [
            escape_glob(path) for path in partition_paths if exists(self.spark, path)
        ]
        return (
            self.spark.read.schema(_SEEN_IDS_SCHEMA)
            .parquet(*existing_paths)
            .filter(F.col("batch") < batch_id)
        )

    def result(self) -> DataFrame:
        return self.hours.read()
