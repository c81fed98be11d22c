"""Simple, unoptimized Python reference implementations used to verify Spark results."""

import csv
import io
import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from tallyhouse.functions.text import NULL_TOKENS

# Python treats the four ASCII separator control characters as whitespace; Unicode does not.
WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)

NOT_JSON = object()


def strip(text):
    return None if text is None else text.strip(WHITE_SPACE)


def filled(value):
    """Return the trimmed value if it is a non-blank string, otherwise None."""
    return (strip(value) or None) if isinstance(value, str) else None


def number(text):
    if text is None or not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", strip(text)
    ):
        return None
    value = float(strip(text))
    return value if math.isfinite(value) else None


def integer(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", strip(text)):
        return None
    value = int(strip(text))
    return value if -(2**63) <= value < 2**63 else None


def day(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


def unless_null_word(text):
    return None if text in NULL_TOKENS else text


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return NOT_JSON


def json_number(value):
    return float(value) if type(value) in (int, float) else None


def json_string(value):
    return value if isinstance(value, str) else None


def decode(content: bytes, *charsets: str):
    """Return (charset, text) for the first charset that decodes ``content``, or (None, None)."""
    for charset in charsets:
        try:
            return charset, content.decode(charset)
        except UnicodeDecodeError:
            continue
    return None, None


def parse_csv_records(text: str | None) -> list[list[str]]:
    csv.field_size_limit(1 << 30)
    return [
        record for record in csv.reader(io.StringIO(text or "", newline="")) if record
    ]


def iter_files_with_header(
    files: Iterable[dict], *charsets: str
) -> Iterator[tuple[int, list[str], list[list[str]]]]:
    """Yield (file ID, header, data records) for each landed file that can be decoded and has a header."""
    for file in files:
        if records := parse_csv_records(decode(file["content"], *charsets)[1]):
            yield file["file_id"], records[0], records[1:]


def iter_valid_records(
    files: Iterable[dict], required_columns: Iterable[str]
) -> Iterator[tuple[int, int, dict]]:
    """Yield (file ID, record number, row dict) from UTF-8 files with ``required_columns`` and no row wider than the header."""
    for file_id, header, records in iter_files_with_header(files, "utf-8-sig"):
        if set(required_columns) <= set(header) and all(
            len(record) <= len(header) for record in records
        ):
            for record_no, record in enumerate(records, start=2):
                yield file_id, record_no, dict(
                    zip(header, map(unless_null_word, record))
                )


def group_by(
    items: Iterable, key: Callable, value: Callable = lambda item: item
) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(value(item))
    return dict(groups)


def nulls_last(*keys):
    return [(key is None, key) for key in keys]


def fence(values) -> tuple[float, float, float, float]:
    q1, q3 = map(float, np.quantile(values, [0.25, 0.75]))
    return q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def remove_outliers(orders: list[dict]) -> list[dict]:
    priced_orders = [order for order in orders if order["amount"] is not None]
    _, _, lower, upper = fence([order["amount"] for order in priced_orders])
    return [order for order in priced_orders if lower <= order["amount"] <= upper]


def ranked_totals(orders: list[dict]) -> list[tuple]:
    """Return (region, category, total, mean, count, rank) rows, ranked by descending total."""
    rows = []
    for key, amounts in group_by(
        orders, lambda o: (o["region"], o["category"]), lambda o: o["amount"]
    ).items():
        non_null = [amount for amount in amounts if amount is not None]
        total = math.fsum(non_null) if non_null else None
        rows.append(
            (*key, total, total / len(non_null) if non_null else None, len(non_null))
        )
    rows.sort(key=lambda row: nulls_last(row[2] and -row[2], *row[:2]))
    return [(*row, rank) for rank, row in enumerate(rows, start=1)]


def is_fair_estimate(estimate: float, values, probability: float) -> bool:
    """Return whether the quantile ``estimate`` has a rank error of at most 0.1% of the values, plus one."""
    values, tolerance = np.asarray(values), 0.001 * len(values) + 1
    target_rank = probability * len(values)
    return (values < estimate).sum() <= target_rank + tolerance and (
        values <= estimate
    ).sum() >= target_rank - tolerance


class Feeds:
    """Load the tables in a data directory as lists of dictionaries."""

    def __init__(self, data_dir: str):
        self.rows = cache(
            lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        )

    @cached_property
    def orders(self) -> list[dict]:
        return [
            row | {"amount": number(row["amount"])} for row in self.rows("sale_orders")
        ]

    @cached_property
    def priced(self) -> list[dict]:
        return [order for order in self.orders if order["amount"] is not None]

    @cached_property
    def kept(self) -> list[dict]:
        return remove_outliers(self.orders)
