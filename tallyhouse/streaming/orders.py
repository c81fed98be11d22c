"""Incremental order processing: totals excluding outliers, model scoring and a table of current versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ParameterError
from tallyhouse.frames import create_local_dataframe
from tallyhouse.functions.dates import utc_day
from tallyhouse.models.ridge import RidgeModel
from tallyhouse.operators.aggregates import monthly_totals
from tallyhouse.operators.cleaning import coerce_numbers
from tallyhouse.operators.outliers import IqrBounds
from tallyhouse.operators.versions import (
    ORDER_VERSION_COLUMNS,
    latest_versions,
    order_dedup_keys,
)
from tallyhouse.sinks.parquet import write_parquet
from tallyhouse.sources.orders import GROUP_KEYS
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage import exists
from tallyhouse.streaming.job import MicroBatchJob
from tallyhouse.streaming.rolling_table import RollingTable, merge_by_sum

_TOTALS_SCHEMA = "region string, category string, total double, count bigint, outliers bigint, null_amounts bigint"
_ERRORS_SCHEMA = "load_day date, scored bigint, kept bigint, absolute_error double, squared_error double"

# Maximum number of loads stored as deltas before compaction.
MAX_PENDING_LOADS = 16


def load_pinned_fence(spark: SparkSession, folder: str) -> IqrBounds | None:
    """Load the IQR bounds saved on the first run of the job in ``folder``, or None if it has never run."""
    if not exists(spark, f"{folder}/fence/_SUCCESS"):
        return None
    return IqrBounds(*spark.read.parquet(f"{folder}/fence").first())


def _pin_fence(spark: SparkSession, folder: str, fence: IqrBounds) -> IqrBounds:
    """Return the pinned bounds, saving ``fence`` if there are none. Totals under different bounds cannot be combined."""
    pinned_fence = load_pinned_fence(spark, folder)
    if pinned_fence is None:
        write_parquet(
            create_local_dataframe(
                spark, [(fence.q1, fence.q3)], "q1 double, q3 double"
            ),
            f"{folder}/fence",
        )
    return pinned_fence or fence


def _pin_model(spark: SparkSession, folder: str, model_path: str) -> RidgeModel:
    """Copy the model on the job's first run and load that copy, so that retraining does not affect the job."""
    if not all(
        exists(spark, f"{folder}/pinned_model/{part}/_SUCCESS")
        for part in ("levels", "settings")
    ):
        RidgeModel.load(spark, model_path).save(f"{folder}/pinned_model")
    return RidgeModel.load(spark, f"{folder}/pinned_model")


class InlierTotals(MicroBatchJob):
    """Maintains totals within fixed IQR bounds, plus outlier and null counts, per region and category."""

    feed = "sale_orders"

    def __init__(self, spark: SparkSession, folder: str, fence: IqrBounds):
        super().__init__(spark, folder)
        self.fence = _pin_fence(spark, folder, fence)
        self.totals = RollingTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, merge_by_sum(*GROUP_KEYS)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return coerce_numbers(stream.select(*GROUP_KEYS, "amount"), ["amount"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_inlier = self.fence.contains("amount")
        batch_totals = batch.groupBy(*GROUP_KEYS).agg(
            F.sum(F.when(is_inlier, F.col("amount"))).alias("total"),
            F.count_if(is_inlier).alias("count"),
            F.count_if(~is_inlier).alias("outliers"),
            F.count_if(F.isnull("amount")).alias("null_amounts"),
        )
        self.totals.commit(batch_totals, batch_id)

    def result(self) -> DataFrame:
        mean = F.try_divide("total", "count").alias("mean")
        return self.totals.read().select(
            *GROUP_KEYS, "total", mean, "count", "outliers", "null_amounts"
        )


class ModelScoring(MicroBatchJob):
    """Scores incoming orders with a saved model, appends to ``predictions`` and tracks the error per load day.

    The error is measured only on amounts within ``fence``, because the model was fitted on that range.
    """

    feed = "sale_orders"

    def __init__(
        self, spark: SparkSession, folder: str, model_path: str, fence: IqrBounds
    ):
        super().__init__(spark, folder)
        self.model = _pin_model(spark, folder, model_path)
        self.fence = _pin_fence(spark, folder, fence)
        self.errors = RollingTable(
            spark, f"{folder}/daily_errors", _ERRORS_SCHEMA, merge_by_sum("load_day")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        load_day = utc_day(F.col("loaded_at")).alias("load_day")
        return coerce_numbers(
            stream.select("row_id", load_day, "amount", *self.model.preparation.inputs),
            ["amount"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        path = self.batch_path("predictions", batch_id)
        scored_df = self.model.predict(batch).drop(*self.model.preparation.inputs)
        write_parquet(scored_df, path)
        residual = F.when(
            self.fence.contains("amount"), F.col("amount") - F.col("prediction")
        )
        error_totals = (
            self.spark.read.schema(scored_df.schema)
            .parquet(path)
            .groupBy("load_day")
            .agg(
                F.count("*").alias("scored"),
                F.count(residual).alias("kept"),
                F.sum(F.abs(residual)).alias("absolute_error"),
                F.sum(residual * residual).alias("squared_error"),
            )
        )
        self.errors.commit(error_totals, batch_id)

    def result(self) -> DataFrame:
        mae = F.try_divide("absolute_error", "kept")
        mse = F.try_divide("squared_error", "kept")
        return self.errors.read().select(
            "load_day", "scored", "kept", mae.alias("mae"), F.sqrt(mse).alias("rmse")
        )


class CurrentOrders:
    """A table of the latest version of each order, maintained by incremental upserts.

    The latest version is kept regardless of load order, so late, out-of-order and duplicate loads are safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, pending_loads: int = MAX_PENDING_LOADS
    ):
        self.table = RollingTable(
            spark,
            path,
            SCHEMAS["sale_orders"],
            self._newest,
            pending_loads,
            order_dedup_keys(),
        )

    @staticmethod
    def _newest(orders: DataFrame) -> DataFrame:
        return latest_versions(orders, order_dedup_keys(), ORDER_VERSION_COLUMNS)

    def upsert(self, orders: DataFrame) -> None:
        """Merge one load of raw order rows into the table."""
        self.table.commit(orders)

    def backfill(self, history: DataFrame, num_loads: int) -> None:
        """Split historical raw orders into ``num_loads`` equal ``loaded_at`` intervals and upsert each one."""
        if num_loads < 1:
            raise ParameterError(f"a backfill needs at least one load, got {num_loads}")
        loaded_at = F.col("loaded_at")
        min_micros, max_micros = history.agg(
            F.unix_micros(F.min(loaded_at)), F.unix_micros(F.max(loaded_at))
        ).first()
        if min_micros is None:
            return
        interval_micros = (max_micros - min_micros) // num_loads + 1
        for start in range(min_micros, max_micros + 1, interval_micros):
            start_ts, end_ts = (
                F.timestamp_micros(F.lit(micros))
                for micros in (start, start + interval_micros)
            )
            self.upsert(history.filter((loaded_at >= start_ts) & (loaded_at < end_ts)))

    def read(self) -> DataFrame:
        """Return the current version of each order."""
        return self.table.read()

    def monthly_totals(self) -> DataFrame:
        """Count and sum the current orders that have a valid date and amount, per month and region."""
        current_df = self.table.read(
            ["order_id", *ORDER_VERSION_COLUMNS, "order_date", "region", "amount"]
        )
        totals = monthly_totals(
            coerce_numbers(current_df, ["amount"]), "order_date", "amount", ["region"]
        )
        return totals.select("month", "region", "n", "total")
