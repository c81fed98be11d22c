"""Join a lookup table with few rows per key onto a large DataFrame whose join keys may be heavily skewed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallyhouse.frames import checkpoint, checkpoint_with_metrics, quoted

BROADCAST_BYTES = 32 << 20

# Keys with more rows than this are salted into buckets of roughly this size.
ROWS_PER_SALT = 2_000_000

_BYTES_PER_FIELD = 16


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    row_bytes = sum(
        _value_bytes(F.col(quoted(field.name)), field.dataType) for field in df.schema
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _value_bytes(value: Column, data_type: DataType) -> Column:
    base_bytes = F.lit(_BYTES_PER_FIELD).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return base_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, StructType):
        return sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            base_bytes,
            lambda acc, x: acc + _value_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, base_bytes)
    return base_bytes


@dataclass(frozen=True)
class Lookup:
    """A lookup ``table`` and its measured size, used to choose a safe join strategy."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint ``df`` and measure its size."""
        table, metrics = checkpoint_with_metrics(df, size=size_in_bytes(df))
        return cls(table, metrics["size"])

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES

    def join_onto(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        null_safe: bool = False,
    ) -> DataFrame:
        """Join ``rows`` to the table on ``keys`` (inner, left, semi or anti). Null keys match if ``null_safe``.

        A small table is broadcast to avoid shuffling ``rows``. A large one uses a sort-merge join in which each hot
        key is salted: its rows are spread across several tasks, and its lookup rows are replicated to all of them.
        """
        join = join_null_safe if null_safe else type(rows).join
        if self.is_broadcast:
            return join(rows, F.broadcast(self.table), list(keys), how)

        key_hash = F.xxhash64(
            *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
        ).alias("_hash")
        salt_counts = rows.groupBy(key_hash).agg(
            F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
        )
        # Safe to broadcast: at most one hot key per ROWS_PER_SALT rows, or 8 MB for a trillion rows.
        hot_keys = F.broadcast(checkpoint(salt_counts.filter("_salts > 1")))

        def add_salt(df: DataFrame, salt: str) -> DataFrame:
            return (
                df.select("*", key_hash)
                .join(hot_keys, "_hash", "left")
                .select(*df.columns, F.expr(f"{salt} AS _salt"))
            )

        salted_rows = add_salt(rows, "spark_partition_id() % coalesce(_salts, 1)")
        replicated_lookup = add_salt(
            self.table, "explode(sequence(0, coalesce(_salts, 1) - 1))"
        )
        return join(
            salted_rows, replicated_lookup.hint("merge"), [*keys, "_salt"], how
        ).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality. Each join key appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.equal_null(key, alias) for key, alias in right_aliases.items()]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())
