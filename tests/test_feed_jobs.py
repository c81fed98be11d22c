"""Test CSV ingestion, profiling and rejection reports with plain Python references and small synthetic files."""

import math
import re
from collections import Counter, defaultdict
from datetime import date
from functools import partial
from statistics import fmean

import numpy as np
import pytest

from tallyhouse.errors import DataError, ParameterError
from tallyhouse.functions.dates import day_in_formats
from tallyhouse.plans import csv_profile, order_ingest, rejection_report
from tallyhouse.queries import jobs
from tallyhouse.sinks.parquet import write_partitioned
from tallyhouse.sinks.runs import is_finished
from tallyhouse.sources.orders import AGGREGATE_COLUMNS, NUMERIC_COLUMNS
from tallyhouse.sources.sale_files import SALE_COLUMNS
from tests import plain
from tests.support import (
    assert_same_rows,
    evaluate,
    read_json_output,
    make_landed_files,
    read_part_files,
    collect_rows,
)


def plain_day(text):
    time_pattern = "([ T]([01][0-9]|2[0-3])(:[0-5][0-9]){1,2})?"
    match = re.fullmatch(
        r"([0-9]{4})([-/]?)([0-9]{2})\2([0-9]{2})" + time_pattern,
        plain.strip(text) or "",
    )
    return plain.day("-".join(match.group(1, 3, 4))) if match else None


def reference_errors(header, record):
    row = dict(zip(header, record))
    month = plain.filled(row.get("month"))
    amount = plain.number(row.get("amount"))
    codes = {
        "month": (
            "blank"
            if not month
            else None if re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", month) else "format"
        ),
        "region": None if plain.filled(row.get("region")) else "blank",
        "amount": (
            "not_number" if amount is None else "not_positive" if amount <= 0 else None
        ),
    }
    codes = {
        name: code if name in header else "missing_column"
        for name, code in codes.items()
    }
    codes |= {name: "unknown_column" for name in header if name not in SALE_COLUMNS}
    yield from ((name, code, row.get(name)) for name, code in codes.items() if code)
    if len(record) > len(header):
        yield "extra", "surplus", ",".join(record[len(header) :])


def test_parses_dates_in_multiple_formats(spark):
    leap_day = [
        "2024-02-29",
        "　 2024/02/29 ",
        "20240229",
        "20240229T23:59:59",
        "2024-02-29 00:00",
    ]
    invalid = [
        "2025-02-29",
        "2024-02/29",
        "2024-2-9",
        "00000101",
        "2024-02-29 24:00",
        "2024-02-29T10",
        "",
        None,
    ]
    assert (
        evaluate(spark, day_in_formats, leap_day + invalid)
        == [date(2024, 2, 29)] * 5 + [None] * 8
    )
    custom_parser = partial(
        day_in_formats, formats=["MM.DD.YYYY", "dd.MM.yyyy", "YYYY년 MM월 DD일"]
    )
    actual = evaluate(
        spark,
        custom_parser,
        ["01.02.2025", "13.02.2025", "2025년 03월 04일", "01x02x2025"],
    )
    assert actual == [date(2025, 1, 2), date(2025, 2, 13), date(2025, 3, 4), None]
    for formats in ([], ["YYYY-MM"], ["YYYY-MM-DD HH"]):
        with pytest.raises(ParameterError):
            evaluate(spark, partial(day_in_formats, formats=formats), [""])


def test_ingest_totals_match_reference(spark, data_dir, feeds):
    parsers = {"order_date": plain_day, **dict.fromkeys(NUMERIC_COLUMNS, plain.number)}
    rows_by_month = defaultdict(list)
    for _, _, raw_row in plain.iter_valid_records(
        feeds.rows("order_csv_files"), AGGREGATE_COLUMNS
    ):
        row = {name: parse(raw_row.get(name)) for name, parse in parsers.items()}
        row["lost"] = sum(
            row[name] is None and raw_row.get(name) is not None for name in parsers
        )
        rows_by_month[row["order_date"] and row["order_date"].isoformat()[:7]].append(
            row
        )

    def aggregate(rows, name, agg_func):
        non_null = [row[name] for row in rows if row[name] is not None]
        return agg_func(non_null) if non_null else None

    aggregations = [
        ("quantity", math.fsum),
        ("amount", math.fsum),
        ("unit_price", fmean),
        ("customer_age", fmean),
    ]
    expected = [
        (
            month,
            len(rows),
            sum(row["lost"] for row in rows),
            *(aggregate(rows, *spec) for spec in aggregations),
        )
        for month, rows in rows_by_month.items()
    ]
    assert_same_rows(jobs.job_order_ingest(spark, data_dir), expected)


def test_ingest_partitions_by_month_reports_parse_failures_and_overwrites_output(
    spark, tmp_path
):
    ingest = partial(order_ingest.run, spark, output=str(tmp_path))
    header = "order_date,region,category,unit_price,amount\n"
    files = make_landed_files(
        spark,
        header + "2025/01/03,서울,A,19.99,900원\n20250201 10:00,,B,NA,5\nsoon,부산\n",
        "region\nx\n",
    )
    expected = [
        ("2025-01", 1, 1, None, None, 19.99, None),
        ("2025-02", 1, 0, None, 5.0, None, None),
        (None, 1, 1, None, None, None, None),
    ]
    assert_same_rows(ingest(files), expected)
    january_df = spark.read.parquet(str(tmp_path / "orders/month=2025-01"))
    assert collect_rows(january_df.select("file_path", "record_no", "order_date")) == [
        ("file-1", 2, date(2025, 1, 3))
    ]
    parse_failures = {
        (row["record_no"], row["column_name"], row["raw_text"])
        for row in read_json_output(tmp_path / "lost_values")
    }
    assert parse_failures == {(2, "amount", "900원"), (4, "order_date", "soon")}
    assert [row["detail"] for row in read_json_output(tmp_path / "refused")] == [
        "amount, category"
    ]

    with pytest.raises(DataError, match="missing_columns"):
        ingest(files, strict=True)
    assert not is_finished(spark, str(tmp_path))
    assert ingest(make_landed_files(spark, header)).isEmpty()
    assert is_finished(spark, str(tmp_path)) and not list(
        tmp_path.glob("orders/month=*")
    )


def test_partition_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "id=0").mkdir()
    (tmp_path / "id=0/notes.txt").write_text("mine")
    with pytest.raises(ParameterError, match="left alone"):
        write_partitioned(
            spark.range(1).selectExpr("id", "1 AS value"), str(tmp_path), "id"
        )
    assert (tmp_path / "id=0/notes.txt").exists()


def test_profile_matches_reference(spark, data_dir, feeds):
    file_counts, values = Counter(), defaultdict(list)
    for name in ("order_csv_files", "district_csv_files"):
        for _, header, records in plain.iter_files_with_header(
            feeds.rows(name), "utf-8-sig", "cp949"
        ):
            if all(len(record) <= len(header) for record in records):
                for index, column in enumerate(header):
                    file_counts[name, column] += 1
                    values[name, column] += [
                        record[index] if index < len(record) else ""
                        for record in records
                    ]

    def profile_column(raw_values):
        non_null = [
            text for text in raw_values if plain.unless_null_word(text) is not None
        ]
        numbers = [value for value in map(plain.number, non_null) if value is not None]
        is_integer = all(plain.integer(text) is not None for text in non_null)
        dtype = (
            None
            if not non_null
            else (
                "bigint"
                if is_integer
                else "double" if len(numbers) == len(non_null) else "string"
            )
        )
        stats = [None] * 7
        if numbers:
            stddev = float(np.std(numbers, ddof=1)) if len(numbers) > 1 else None
            stats = [
                fmean(numbers),
                stddev,
                *np.quantile(numbers, [0, 0.25, 0.5, 0.75, 1]).tolist(),
            ]
        return (
            len(raw_values),
            len(non_null),
            len(raw_values) - len(non_null),
            dtype,
            len(numbers),
            *stats,
        )

    expected = [
        (*key, count, *profile_column(values[key]))
        for key, count in file_counts.items()
    ]
    assert_same_rows(jobs.profile_csv_feeds(spark, data_dir), expected)


def test_profile_merges_files_with_different_encodings_and_column_orders(
    spark, tmp_path
):
    files = make_landed_files(
        spark,
        '금액,b\n1,x\n"3"\n',
        "b,금액\n7,NA\n".encode("cp949"),
        "b, b\n",
        "b\n1,2\n",
        b"\xff\xfe",
        "",
    )
    expected = [
        (
            "input",
            "금액",
            2,
            3,
            2,
            1,
            "bigint",
            2,
            2.0,
            2**0.5,
            1.0,
            1.5,
            2.0,
            2.5,
            3.0,
        ),
        ("input", "b", 3, 3, 2, 1, "string", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
        ("input", " b", 1, 0, 0, 0, None, 0, *[None] * 7),
    ]
    assert_same_rows(csv_profile.run(spark, files, str(tmp_path)), expected)
    rejected = {
        row["file_id"]: row["fault"] for row in read_json_output(tmp_path / "refused")
    }
    assert rejected == {4: "long_row", 5: "undecodable", 6: "no_header"}


def test_rejection_report_matches_reference(spark, data_dir, feeds):
    expected = [
        (file_id, record_no, *error)
        for file_id, header, records in plain.iter_files_with_header(
            feeds.rows("sale_csv_files"), "utf-8-sig"
        )
        for record_no, record in enumerate(records, start=2)
        for error in reference_errors(header, record)
    ]
    actual = collect_rows(jobs.explain_rejected_fields(spark, data_dir))
    assert_same_rows([row[:-1] for row in actual], expected)
    codes_by_message = plain.group_by(
        actual, lambda row: (row[2], row[5]), lambda row: row[3]
    )
    assert all(
        field in message and len(set(codes)) == 1
        for (field, message), codes in codes_by_message.items()
    )


def test_rejection_report_lists_missing_and_unknown_columns(spark, tmp_path):
    files = make_landed_files(
        spark,
        'region,amount,extra\n서울,"0",메모,,"a,b"\n \n',
        "month,region,amount\n2025-01,서울,1\n",
        b"\xff",
    )
    expected = [
        (1, 2, "month", "missing_column", None),
        (1, 2, "amount", "not_positive", "0"),
        (1, 2, "extra", "unknown_column", "메모"),
        (1, 2, "extra", "surplus", ",a,b"),
        (1, 3, "month", "missing_column", None),
        (1, 3, "region", "blank", " "),
        (1, 3, "amount", "not_number", None),
        (1, 3, "extra", "unknown_column", None),
    ]
    assert_same_rows(
        rejection_report.run(spark, files, str(tmp_path)).drop("message"), expected
    )
    assert (
        '"unknown":{"extra":"메모"}'
        in b"".join(read_part_files(tmp_path / "rejected")).decode()
    )
    assert [row["fault"] for row in read_json_output(tmp_path / "refused")] == [
        "undecodable"
    ]
