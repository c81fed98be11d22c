"""Test reading malformed files and writing special characters. All files and their corruption are synthetic."""

import json
import random

import pytest

from tallyhouse.errors import DataError, ParameterError
from tallyhouse.frames import create_local_dataframe
from tallyhouse.functions import json_values
from tallyhouse.functions.charsets import BOM
from tallyhouse.operators.ranking import rank_by_total
from tallyhouse.sinks.csv import read_csv, write_csv
from tallyhouse.sinks.json import write_json
from tallyhouse.sinks.parquet import read_parquet_columns, write_parquet
from tallyhouse.sources import csv_files, districts, orders, sale_files
from tallyhouse.sources.files import read_landed_files
from tallyhouse.sources.responses import classify_responses
from tallyhouse.sources.uniform_csv import read_uniform_csv
from tests import plain
from tests.support import (
    assert_same_rows,
    evaluate,
    feed,
    make_landed_files,
    read_part_files,
    get_physical_plan,
    collect_rows,
)

SALE = {"region": "서울", "amount": 0, "month": "any", "category": "A"}


def collect_refused(scan):
    return sorted(collect_rows(scan.refused.drop("file_path")))


def test_raw_csv_scan_preserves_all_fields(spark):
    content = f'{BOM}\r\nregion,month,note\r\n"a,""b""\r\nc", NA ,x\r\n\r\n""\nr,,,,\n'
    scan = sale_files.scan_sale_csv_files(
        spark, make_landed_files(spark, content, "", b"month\n\xff", "month\n")
    )
    assert sorted(
        collect_rows(
            scan.rows.select("record_no", "region", "month", "amount", "surplus")
        )
    ) == [
        (2, 'a,"b"\r\nc', " NA ", None, []),
        (3, "", None, None, []),
        (4, "r", "", None, ["", ""]),
    ]
    assert collect_refused(scan) == [(2, "no_header", None), (3, "undecodable", None)]


def test_recursive_scan_assigns_file_ids_by_path_and_reports_missing_files(
    spark, tmp_path
):
    (tmp_path / "in" / "b 폴더").mkdir(parents=True)
    (tmp_path / "in" / "b 폴더" / "x.csv").write_text("region\nsecond\n")
    (tmp_path / "in" / "a.csv").write_text("region\nfirst\n")
    (tmp_path / "in" / "c.csv").write_text("")
    scan = sale_files.scan_sale_csv_files(
        spark, [str(tmp_path / "in"), f"file:{tmp_path}/lost.csv"]
    )
    assert_same_rows(
        scan.rows.select("file_id", "region"), [(1, "first"), (2, "second")]
    )
    assert collect_refused(scan) == [(3, "no_header", None), (4, "missing", None)]


def test_rejects_order_file_when_row_has_extra_fields(spark):
    files = make_landed_files(
        spark, 'amount,region,quantity\n 5 ,"x,y",1.0\nn/a,null\n', "amount\n1\n2,\n"
    )
    scan = orders.scan_order_files(spark, files)
    actual = scan.rows.select("amount", "region", "quantity", "order_id")
    assert_same_rows(actual, [(5.0, "x,y", None, None), (None,) * 4])
    assert collect_refused(scan) == [(2, "long_row", None)]
    with pytest.raises(DataError, match="file-2.*long_row"):
        orders.scan_order_files(spark, files, strict=True)


def test_reading_utf8_files_needs_no_python_worker(spark):
    assert "Python" not in get_physical_plan(
        orders.order_rows(
            orders.parse_order_files(make_landed_files(spark, "amount\n1\n"))
        )
    )


def test_truncated_utf8_sequence_preserves_next_delimiter(spark):
    files = make_landed_files(
        spark, b"region,category,amount\na\xea\xb0,NA,3\n", "amount\n"
    )
    scan = orders.scan_damaged_order_files(spark, files)
    assert collect_rows(scan.rows) == [
        (1, 2, "a\N{REPLACEMENT CHARACTER}", "NA", 3, True)
    ]
    assert collect_refused(scan) == [(2, "missing_columns", "category, region")]


def test_types_are_inferred_from_every_value(spark):
    parsed = orders.parse_order_files(
        make_landed_files(spark, "i,d,s,none\n1,1,1,NA\n2,1e3,x\n", "only\n")
    )
    actual = sorted(collect_rows(csv_files.infer_column_types(parsed)))
    expected = [("i", 2, 2, "bigint"), ("d", 2, 2, "double"), ("s", 2, 2, "string")]
    expected += [("none", 2, 0, None), ("only", 0, 0, None)]
    assert [row[2:] for row in actual] == expected


def test_header_check_ignores_malformed_data_rows(spark):
    files = make_landed_files(spark, b"b,a\xff,c\n\xff,,,,\n", "")
    actual = csv_files.check_headers(files, {"needs": ["c", "b", "a"]})
    assert_same_rows(
        actual, [(1, "needs", 3, "a", False), (2, "needs", 0, "a, b, c", False)]
    )
    with pytest.raises(DataError, match="missing_columns=a, d"):
        csv_files.check_headers(files, {"needs": ["d", "a"]}, strict=True)
    with pytest.raises(DataError, match="amount, quantity"):
        csv_files.check_headers(
            files, {"aggregate": ["amount"], "model": ["quantity"]}, strict=True
        )


def test_district_files_parse_identically_in_utf8_and_cp949(spark):
    header = ",".join(districts.DISTRICT_HEADERS.values())
    content = f'{header}\n 똠길 ,NA, NA , ,-1,0,"1,000",1e2\n'
    cp949_bytes = content.encode("cp949")
    files = make_landed_files(
        spark,
        content,
        cp949_bytes,
        cp949_bytes + b"\x81",
        content.encode("utf-16"),
        header,
    )
    scan = districts.scan_district_files(spark, files)
    row = (2, "똠길", None, "NA", "", -1.0, 0.0, None, 100.0, None, None)
    assert_same_rows(scan.rows, [(1, *row), (2, *row)])
    assert collect_refused(scan) == [
        (3, "undecodable", None),
        (4, "undecodable", None),
        (5, "no_rows", None),
    ]
    with pytest.raises(DataError, match="2 file.*file_id=3"):
        csv_files.detect_encodings(files, strict=True)


def test_detects_encoding_of_each_file_in_directory(spark, tmp_path):
    for name, content in {
        "a": "똠".encode("cp949"),
        "b": f"{BOM}똠".encode(),
        "c": b"",
        "d": b"ok\xff",
    }.items():
        (tmp_path / name).write_bytes(content)
    assert sorted(
        collect_rows(
            csv_files.detect_encodings(read_landed_files(spark, str(tmp_path)))
        )
    ) == [
        (1, "cp949", False, 2, 1),
        (2, "utf-8-sig", True, 6, 1),
        (3, "utf-8-sig", False, 0, 0),
        (4, None, False, 3, None),
    ]


def test_scan_handles_empty_and_missing_directories(spark, tmp_path):
    empty_scan, missing_scan = (
        orders.scan_order_files(spark, str(path))
        for path in (tmp_path, tmp_path / "absent")
    )
    assert empty_scan.rows.isEmpty() and missing_scan.rows.isEmpty()
    assert (collect_refused(empty_scan), collect_refused(missing_scan)) == (
        [],
        [(1, "missing", None)],
    )


def test_json_scan_reports_first_validation_error_per_file(spark):
    documents = [
        {"Sales": [SALE], "sales": 1},
        {"Sales": None, "sales": [SALE]},
        {"SALES": []},
        [SALE, None, {}],
        [{"month": None, "Region": "x"}],
        [SALE | {"amount": "1", "region": ""}],
        [SALE | {"amount": True}],
        [SALE | {"amount": -1, "region": ""}],
        {"sales": [SALE | {"month": 202601, "category": " "}]},
        [],
    ]
    files = make_landed_files(
        spark, *map(json.dumps, documents), json.dumps([SALE])[:-1]
    )
    scan = sale_files.scan_sale_documents(spark, files, validate=True)
    assert collect_rows(scan.rows) == [(1, 0, True, "서울", "any", "A", 0)]
    assert collect_refused(scan) == [
        (2, "not_array", None),
        (3, "no_wrapper", None),
        (4, "not_object", "record 1"),
        (5, "missing_key", "record 0: region,amount,category"),
        (6, "not_number", "record 0: amount"),
        (7, "not_number", "record 0: amount"),
        (8, "negative", "record 0: amount"),
        (9, "bad_text", "record 0: month"),
        (11, "bad_json", None),
    ]
    with pytest.raises(DataError, match="file_id=2"):
        sale_files.scan_sale_documents(spark, files, validate=True, strict=True)


def test_oversized_string_in_unused_field_does_not_drop_rows(spark):
    oversized = {"note": 'a"b' + "x" * 21_000_000}
    scan = sale_files.scan_sale_documents(
        spark,
        make_landed_files(spark, json.dumps({"Sales": [oversized | SALE]})),
        validate=True,
    )
    assert collect_rows(scan.rows) == [(1, 0, True, "서울", "any", "A", 0)]
    response = {
        "api": "weather",
        "status": 200,
        "body": json.dumps(oversized | {"current_weather": {"temperature": 3}}),
    }
    assert collect_rows(
        classify_responses(feed(spark, "api_responses", [response]))
    ) == [(1, "weather", "ok", 3, None)]


@pytest.mark.parametrize(
    ("text", "limit"),
    [
        ("[" * 1100 + "]" * 1100, "nesting"),
        (f"[0.{'1' * 1100}]", "digits"),
        (json.dumps({"k" * 60_000: 1}), "key"),
    ],
    ids=["nesting", "digits", "key"],
)
def test_json_error_identifies_exceeded_parser_limit(spark, text, limit):
    for is_parseable in (
        json_values.is_json,
        lambda value: json_values.parse_json(value).isNotNull(),
    ):
        with pytest.raises(Exception, match=f"JSON with over .*{limit}"):
            evaluate(spark, is_parseable, [text])
        assert evaluate(spark, is_parseable, [text[:-1], json.dumps([text]) + "x"]) == [
            False,
            False,
        ]


def test_reading_oversized_string_raises_length_error(spark, monkeypatch):
    monkeypatch.setattr(json_values, "MAX_STRING", 100)
    with pytest.raises(Exception, match="string that is read has over"):
        collect_rows(
            sale_files.scan_sale_documents(
                spark,
                make_landed_files(spark, json.dumps([SALE | {"region": "x" * 101}])),
            ).rows
        )


def test_csv_special_characters_round_trip_with_spark_and_reference_parser(
    spark, tmp_path
):
    rng = random.Random(4)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "#",
        "NA",
        "null",
        "\0",
        "똠",
        "\N{GRINNING FACE}",
        BOM,
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(3000)] + [
        None,
        "x" * 200_000,
    ]
    rows = list(zip(range(len(texts)), texts, texts[::-1]))
    df = create_local_dataframe(spark, rows, "id int, a string, b string")
    for _ in range(2):
        write_csv(df, str(tmp_path), bom=True)
    assert_same_rows(
        read_csv(spark, str(tmp_path), df.schema),
        [(n, a or None, b or None) for n, a, b in rows],
    )
    parts = read_part_files(tmp_path)
    assert all(part.startswith(f"{BOM}id,a,b\n".encode()) for part in parts)
    records = [
        record
        for part in parts
        for record in plain.parse_csv_records(part.decode())[1:]
    ]
    assert_same_rows(records, [(str(n), a or "", b or "") for n, a, b in rows])


def test_write_csv_preserves_order_across_part_files(spark, tmp_path, like_a_cluster):
    totals_df = spark.range(300).selectExpr(
        "string(id) AS key", "nullif(id, 0) * 1e10 AS total"
    )
    write_csv(rank_by_total(totals_df, ["key"]), str(tmp_path), two_decimals=["total"])
    parts = [part.decode().splitlines() for part in read_part_files(tmp_path)]
    assert len(parts) > 1 and {part[0] for part in parts} == {"key,total,place"}
    expected = [f"{n},{n}0000000000.00,{300 - n}" for n in range(299, 0, -1)] + [
        "0,,300"
    ]
    assert [line for part in parts for line in part[1:]] == expected


def test_write_json_preserves_nulls_and_hangul(spark, tmp_path):
    write_json(
        create_local_dataframe(spark, [("서울", None)], "region string, month string"),
        str(tmp_path),
    )
    assert (
        b"".join(read_part_files(tmp_path)).decode()
        == '{"region":"서울","month":null}\n'
    )


@pytest.mark.parametrize("name", ["notes.txt", "partners.csv", "p"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(ParameterError):
            write_parquet(spark.range(1), str(path))
    assert (tmp_path / name).read_text() == "keep me"


def test_write_overwrites_incomplete_output(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-00000.parquet").write_text("cut off")
    assert read_parquet_columns(spark, str(tmp_path), ["id"]) is None
    write_parquet(spark.range(2).selectExpr("id", "id AS other"), str(tmp_path))
    reloaded = read_parquet_columns(spark, str(tmp_path), ["id"])
    assert sorted(collect_rows(reloaded)) == [
        (0,),
        (1,),
    ] and "ReadSchema: struct<id:bigint>" in get_physical_plan(reloaded)


@pytest.mark.parametrize("damaged", [0, 1])
def test_corrupt_part_file_is_logged_regardless_of_position(
    spark, tmp_path, caplog, damaged
):
    write_parquet(spark.range(0, 10, 1, 2), str(tmp_path))
    part_file = sorted(tmp_path.glob("part-*"))[damaged]
    part_file.write_bytes(part_file.read_bytes()[:-20])
    assert read_parquet_columns(spark, str(tmp_path), ["id"]) is None
    assert part_file.name in caplog.text


def test_missing_output_is_logged_without_raising(spark, tmp_path, caplog):
    assert read_parquet_columns(spark, str(tmp_path / "absent"), ["id"]) is None
    assert "cannot reload" in caplog.text


@pytest.mark.parametrize("multi_line", [True, False])
def test_read_uniform_csv_infers_schema(spark, tmp_path, multi_line):
    (tmp_path / "a.csv").write_text(
        f'{BOM}도시,기온,no.,empty\n"서울, ""중구""",25.0,1,\nNA,N/A, 2 ,\n'
    )
    df = read_uniform_csv(spark, str(tmp_path), multi_line=multi_line)
    assert df.dtypes == [
        ("도시", "string"),
        ("기온", "double"),
        ("no.", "bigint"),
        ("empty", "string"),
    ]
    assert collect_rows(df) == [('서울, "중구"', 25, 1, None), (None, None, 2, None)]


def test_missing_or_empty_csv(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    for name in ("empty.csv", "absent.csv"):
        assert read_uniform_csv(spark, str(tmp_path / name), missing_ok=True) is None
        with pytest.raises(DataError):
            read_uniform_csv(spark, str(tmp_path / name))
