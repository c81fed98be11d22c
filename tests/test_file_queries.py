"""Test queries and jobs on landed files against Python's built-in CSV and JSON parsers and codecs."""

import math
import re
from collections import Counter

import pytest

from tallyhouse.queries import files, jobs, streams
from tallyhouse.sources.districts import AGE_BANDS, DISTRICT_HEADERS, MEASURES
from tallyhouse.sources.orders import AGGREGATE_COLUMNS, MODEL_COLUMNS, ORDER_COLUMNS
from tests import plain
from tests.support import assert_same_rows, collect_rows

SALE_COLUMNS = ("month", "region", "amount", "category")
TEXT_KEYS = ("region", "month", "category")


def read_document(content):
    """Parse a JSON sales file and return (error code, records)."""
    value = plain.parse_json(content)
    if value is plain.NOT_JSON:
        return "bad_json", None
    if isinstance(value, dict):
        wrapped = [value[key] for key in ("Sales", "sales") if key in value]
        if not wrapped:
            return "no_wrapper", None
        value = wrapped[0]
    return (None, value) if isinstance(value, list) else ("not_array", None)


def iter_record_faults(record):
    if not isinstance(record, dict):
        yield "not_object", None
    elif missing := [
        key for key in ("region", "amount", "month", "category") if key not in record
    ]:
        yield "missing_key", ",".join(missing)
    elif plain.json_number(record["amount"]) is None:
        yield "not_number", "amount"
    elif record["amount"] < 0:
        yield "negative", "amount"
    else:
        yield from (
            ("bad_text", key) for key in TEXT_KEYS if not plain.filled(record[key])
        )


@pytest.fixture(scope="module")
def documents(feeds):
    return sorted(
        (file["file_id"], *read_document(file["content"]))
        for file in feeds.rows("sale_json_files")
    )


def is_valid(fault, records):
    return not fault and not any(
        next(iter_record_faults(record), None) for record in records
    )


@pytest.fixture(scope="module")
def valid_sales(documents):
    return [
        record
        for _, fault, records in documents
        if is_valid(fault, records)
        for record in records
    ]


def test_scan_json_records(spark, data_dir, documents):
    expected = []
    for file_id, _, records in documents:
        for index, record in enumerate(records or []):
            fields = record if isinstance(record, dict) else {}
            text_values = [plain.json_string(fields.get(key)) for key in TEXT_KEYS]
            expected.append(
                (
                    file_id,
                    index,
                    fields is record,
                    *text_values,
                    plain.json_number(fields.get("amount")),
                )
            )
    assert_same_rows(files.scan_json_records(spark, data_dir), expected)


def test_validate_sales_strict(spark, data_dir, documents):
    expected = []
    for file_id, fault, records in documents:
        errors = (
            (code, index, names)
            for index, record in enumerate(records or [])
            for code, names in iter_record_faults(record)
        )
        expected.append(
            (
                file_id,
                *next(errors, (fault or "ok", None, None)),
                None if fault else len(records),
            )
        )
    assert_same_rows(files.validate_sales_strict(spark, data_dir), expected)


def group_amounts(sales, *keys):
    return plain.group_by(
        sales,
        lambda sale: tuple(sale[key] for key in keys),
        lambda sale: float(sale["amount"]),
    )


def test_job_sales_summary(spark, data_dir, valid_sales):
    high_value = group_amounts(
        [sale for sale in valid_sales if sale["amount"] >= 1000], "region"
    )
    by_count = sorted(
        group_amounts(valid_sales, "region").items(), key=lambda item: -len(item[1])
    )
    by_month_category = group_amounts(valid_sales, "month", "category")
    top_sales = sorted(valid_sales, key=lambda sale: -sale["amount"])[:3]
    expected = [
        *(
            ("region_total", *key, None, None, None, len(a), sum(a))
            for key, a in high_value.items()
        ),
        *(
            ("region_count", *key, None, None, rank, len(a), sum(a))
            for rank, (key, a) in enumerate(by_count, 1)
        ),
        *(
            ("month_category", None, *key, None, len(a), sum(a))
            for key, a in by_month_category.items()
        ),
        *(
            ("top3", *map(sale.get, TEXT_KEYS), rank, 1, float(sale["amount"]))
            for rank, sale in enumerate(top_sales, 1)
        ),
    ]
    assert_same_rows(jobs.job_sales_summary(spark, data_dir), expected)


def test_check_invariants(spark, data_dir, valid_sales):
    high_value_total = math.fsum(
        sale["amount"] for sale in valid_sales if sale["amount"] >= 1000
    )
    checks = {
        "region_totals_add_up": high_value_total,
        "region_counts_add_up": len(valid_sales),
        "top_amounts_never_rise": 0,
    }
    expected = [
        (check, float(value), float(value), True) for check, value in checks.items()
    ]
    assert_same_rows(files.check_invariants(spark, data_dir), expected)


def test_stream_sales_summary(spark, data_dir, valid_sales):
    expected = [
        (
            *key,
            len(amounts),
            sum(amounts),
            sum(a >= 1000 for a in amounts),
            math.fsum(a for a in amounts if a >= 1000),
        )
        for key, amounts in group_amounts(valid_sales, "month", "category").items()
    ]
    assert_same_rows(streams.stream_sales_summary(spark, data_dir), expected)


def utf8_records(file):
    return plain.parse_csv_records(plain.decode(file["content"], "utf-8-sig")[1])


def lossy_records(file):
    return plain.parse_csv_records(
        file["content"].decode("utf-8-sig", errors="replace")
    )


def iter_named_rows(records):
    """Yield (record number, fields keyed by header name, extra field count) for each data record."""
    for record_no, record in enumerate(records[1:], start=2):
        yield record_no, dict(zip(records[0], record)), max(
            len(record) - len(records[0]), 0
        )


def test_scan_csv_raw(spark, data_dir, feeds):
    expected = [
        (file["file_id"], record_no, *map(row.get, SALE_COLUMNS), extra_field_count)
        for file in feeds.rows("sale_csv_files")
        for record_no, row, extra_field_count in iter_named_rows(utf8_records(file))
    ]
    assert_same_rows(files.scan_csv_raw(spark, data_dir), expected)


def test_job_validation_etl(spark, data_dir, feeds):
    expected = []
    for file in feeds.rows("sale_csv_files"):
        charset, records = plain.decode(file["content"], "utf-8-sig")[0], utf8_records(
            file
        )
        rows = list(iter_named_rows(records))
        amounts = [
            plain.number(row["amount"])
            for _, row, extra_field_count in rows
            if re.fullmatch(
                "[0-9]{4}-(0[1-9]|1[0-2])", plain.strip(row.get("month", ""))
            )
            and plain.filled(row.get("region"))
            and (plain.number(row.get("amount")) or 0) > 0
            and not extra_field_count
            and set(records[0]) <= set(SALE_COLUMNS)
        ]
        status = "ok" if records else "no_header" if charset else "undecodable"
        counts = len(rows), len(amounts), len(rows) - len(amounts)
        expected.append((file["file_id"], status, *counts, math.fsum(amounts)))
    assert_same_rows(jobs.job_validation_etl(spark, data_dir), expected)


def iter_valid_order_files(feeds, read_records=utf8_records, required=()):
    for file in feeds.rows("order_csv_files"):
        records = read_records(file)
        if (
            records
            and max(map(len, records)) == len(records[0])
            and set(required) <= set(records[0])
        ):
            yield file["file_id"], records


def parse_order(row):
    int_converters = dict.fromkeys(
        ("order_id", "quantity", "unit_price", "customer_age"), plain.integer
    )
    converters = {"order_date": plain.day, "amount": plain.number, **int_converters}
    return {
        name: converters.get(name, plain.unless_null_word)(row.get(name))
        for name in ORDER_COLUMNS
    }


def test_scan_csv_typed(spark, data_dir, feeds):
    expected = [
        (file_id, record_no, *parse_order(row).values())
        for file_id, records in iter_valid_order_files(feeds)
        for record_no, row, _ in iter_named_rows(records)
    ]
    assert_same_rows(files.scan_csv_typed(spark, data_dir), expected)


def test_scan_csv_lossy(spark, data_dir, feeds):
    expected = []
    for file_id, records in iter_valid_order_files(
        feeds, lossy_records, AGGREGATE_COLUMNS
    ):
        for record_no, row, _ in iter_named_rows(records):
            keys = row.get("region") or None, row.get("category") or None
            has_replacement_char = any(
                "\N{REPLACEMENT CHARACTER}" in (key or "") for key in keys
            )
            expected.append(
                (
                    file_id,
                    record_no,
                    *keys,
                    plain.number(row.get("amount")),
                    has_replacement_char,
                )
            )
    assert_same_rows(files.scan_csv_lossy(spark, data_dir), expected)


def test_infer_csv_types(spark, data_dir, feeds):
    parsers = {"bigint": plain.integer, "double": plain.number, "string": str}
    expected = []
    for file_id, (header, *rows) in iter_valid_order_files(feeds):
        for index, name in enumerate(header):
            values = [
                row[index]
                for row in rows
                if index < len(row) and plain.unless_null_word(row[index])
            ]
            valid_types = [
                dtype
                for dtype, parse in parsers.items()
                if values and None not in map(parse, values)
            ]
            expected.append(
                (
                    file_id,
                    index + 1,
                    name,
                    len(rows),
                    len(values),
                    valid_types[0] if valid_types else None,
                )
            )
    assert_same_rows(files.infer_csv_types(spark, data_dir), expected)


def test_check_required_columns(spark, data_dir, feeds):
    expected = []
    for file in feeds.rows("order_csv_files"):
        header = next(iter(lossy_records(file)), [])
        for requirement, required_columns in {
            "aggregate": AGGREGATE_COLUMNS,
            "model": MODEL_COLUMNS,
        }.items():
            missing = sorted(set(required_columns) - set(header))
            expected.append(
                (
                    file["file_id"],
                    requirement,
                    len(header),
                    ", ".join(missing),
                    not missing,
                )
            )
    assert_same_rows(files.check_required_columns(spark, data_dir), expected)


def test_job_iqr_aggregate(spark, data_dir, feeds):
    valid_files = iter_valid_order_files(feeds, required=AGGREGATE_COLUMNS)
    orders = [
        parse_order(row)
        for _, records in valid_files
        for _, row, _ in iter_named_rows(records)
    ]
    assert_same_rows(
        jobs.job_iqr_aggregate(spark, data_dir),
        plain.ranked_totals(plain.remove_outliers(orders)),
    )


def test_detect_file_encodings(spark, data_dir, feeds):
    expected = []
    for file in feeds.rows("district_csv_files"):
        content = file["content"]
        charset, text = plain.decode(content, "utf-8-sig", "cp949")
        expected.append(
            (
                file["file_id"],
                charset,
                content[:3] == b"\xef\xbb\xbf",
                len(content),
                charset and len(text),
            )
        )
    assert_same_rows(files.detect_file_encodings(spark, data_dir), expected)


@pytest.fixture(scope="module")
def district_files(feeds):
    """Return (file, charset, cleaned rows) for each valid district file."""

    def clean_value(name, text):
        return (
            plain.number(text)
            if name in MEASURES
            else plain.strip(plain.unless_null_word(text))
        )

    valid_files = []
    for file in feeds.rows("district_csv_files"):
        charset, text = plain.decode(file["content"], "utf-8-sig", "cp949")
        records = plain.parse_csv_records(text)
        if len(records) > 1 and set(DISTRICT_HEADERS.values()) <= set(records[0]):
            rows = [
                {
                    name: clean_value(name, row.get(header))
                    for name, header in DISTRICT_HEADERS.items()
                }
                for _, row, _ in iter_named_rows(records)
            ]
            valid_files.append((file, charset, rows))
    return valid_files


def repeats(rows):
    return len(rows) - len({tuple(row.values()) for row in rows})


def test_scan_csv_legacy_charset(spark, data_dir, district_files):
    expected = [
        (file["file_id"], record_no, *row.values())
        for file, _, rows in district_files
        for record_no, row in enumerate(rows, start=2)
    ]
    assert_same_rows(files.scan_csv_legacy_charset(spark, data_dir), expected)


def test_data_quality_report(spark, data_dir, district_files):
    expected = []
    for file, charset, rows in district_files:
        for name in DISTRICT_HEADERS:
            values = [row[name] for row in rows if row[name] is not None]
            sign_counts = (
                (sum(value < 0 for value in values), values.count(0))
                if name in MEASURES
                else (None, None)
            )
            expected.append(
                (
                    file["file_id"],
                    name,
                    charset,
                    len(rows),
                    repeats(rows),
                    len(rows) - len(values),
                    *sign_counts,
                )
            )
    assert_same_rows(files.data_quality_report(spark, data_dir), expected)


def test_incremental_district_load(spark, data_dir, district_files):
    expected = {}
    for file, charset, rows in sorted(
        district_files, key=lambda entry: (entry[0]["landed_at"], entry[0]["file_id"])
    ):
        sales = [
            row["monthly_sales"] for row in rows if row["monthly_sales"] is not None
        ]
        path = file["file_path"]
        expected[path] = (
            path,
            file["file_id"],
            charset,
            len(rows),
            len(sales),
            sum(sales) if sales else None,
        )
    assert_same_rows(
        streams.incremental_district_load(spark, data_dir), expected.values()
    )


def test_job_district_sales(spark, data_dir, district_files):
    rows = [row for _, _, file_rows in district_files for row in file_rows]
    labelled = [row for row in rows if row["monthly_sales"] is not None]
    totals = Counter()
    for row in labelled:
        totals[row["service_name"]] += row["monthly_sales"]
    top = sorted((-total, name) for name, total in totals.items() if name is not None)[
        :10
    ]
    test_count = math.ceil(len(labelled) / 5)
    counts = {
        "rows": len(rows),
        "duplicate_rows": repeats(rows),
        "test_rows": test_count,
    }
    counts["train_rows"] = len(labelled) - test_count
    expected = [
        *(
            ("top10", name, rank, -total, None)
            for rank, (total, name) in enumerate(top, start=1)
        ),
        *(
            ("age_total", band, None, sum(row[band] or 0.0 for row in rows), None)
            for band in AGE_BANDS
        ),
        *(
            ("count", label, None, float(count), None)
            for label, count in counts.items()
        ),
    ]
    result = collect_rows(jobs.job_district_sales(spark, data_dir))
    assert_same_rows([row for row in result if row[0] != "model"], expected)
    scores = {
        label: score for section, label, _, _, score in result if section == "model"
    }
    assert 0 < scores["mae"] <= scores["rmse"]
    assert scores["r2"] > 0.4 or len(rows) <= 1000


def test_report_refused_files(spark, data_dir, feeds, documents, district_files):
    valid_ids_by_feed = {
        "sale_json_files": [
            file_id for file_id, fault, records in documents if is_valid(fault, records)
        ],
        "sale_csv_files": [
            file["file_id"]
            for file in feeds.rows("sale_csv_files")
            if utf8_records(file)
        ],
        "order_csv_files": [file_id for file_id, _ in iter_valid_order_files(feeds)],
        "district_csv_files": [file["file_id"] for file, _, _ in district_files],
    }
    expected = [
        (feed, file["file_id"], file["file_path"])
        for feed, file_ids in valid_ids_by_feed.items()
        for file in feeds.rows(feed)
        if file["file_id"] not in file_ids
    ]
    assert_same_rows(
        files.report_refused_files(spark, data_dir).drop("fault", "detail"), expected
    )
