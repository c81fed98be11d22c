"""Test that chunked CSV reads match whole-file reads. All files, including the malformed ones, are synthetic."""

import csv
import gzip
import io
import random

import pytest

from tallyhouse.functions.charsets import BOM
from tallyhouse.plans import csv_profile, order_ingest, rejection_report
from tallyhouse.sources import csv_files, csv_pieces
from tallyhouse.sources.csv_files import (
    CsvPolicy,
    check_headers,
    extract_csv_rows,
    infer_column_types,
    parse_csv_files,
)
from tallyhouse.sources.files import refused_files
from tallyhouse.sources.orders import scan_order_files
from tests.support import (
    assert_same_rows,
    make_landed_files,
    get_physical_plan,
    collect_rows,
)

POLICY = CsvPolicy(
    "korean", required=["가"], refuse_long_rows=True, refuse_no_rows=True
)
HEADER = '"가",b,"c\nd"\n'
ONE_LINE_HEADER = '"가",b,c\r\n'


def random_csv_records(seed, tokens):
    rng, buffer = random.Random(seed), io.StringIO()
    csv.writer(buffer).writerows(
        [["".join(rng.choices(tokens, k=2)) for _ in range(3)] for _ in range(150)]
    )
    return buffer.getvalue()


PLAIN = random_csv_records(1, ["x", "똠", "1"])
QUOTED = random_csv_records(2, ["x", "똠", ",", '"', "\n", "\r\n", "\n\n\n"])
CONTENTS = [
    HEADER + PLAIN.rstrip(),
    BOM + HEADER + QUOTED,
    (HEADER + QUOTED).encode("cp949"),
    "\n" * 40
    + HEADER
    + '27" screen,stray,quote\n'
    + PLAIN
    + '"'
    + "one long field\n" * 50
    + '",2,3\n'
    + PLAIN,
    HEADER + PLAIN + "1,2,3,4\n" + PLAIN,
    (HEADER + PLAIN).encode() + b"\xff",
    "other,names\n" + "1,2\n" * 100,
    HEADER + "\n" * 300,
    "\n" * 300,
    HEADER + "small,file\n",
    ("ascii,header\n" + "1,2\n" * 60 + "똠,3\n").encode("cp949"),
    HEADER + PLAIN + '1,2,"never closed\n' + PLAIN,
    BOM + HEADER + f"{BOM}1,2,3\n" * 40 + "no,line,end",
    "\r\n" * 900
    + ONE_LINE_HEADER
    + random_csv_records(3, ["x", ",", '"'])
    + '\n\n27" screen,stray\n',
    ONE_LINE_HEADER + PLAIN + "lone\rreturn\r\r\n",
    *(
        ONE_LINE_HEADER + body
        for body in (PLAIN.rstrip(), PLAIN + '1,"2,",3,4\n' + PLAIN, "\n" * 300)
    ),
    BOM + ONE_LINE_HEADER + PLAIN,
]


@pytest.fixture
def tiny_pieces(spark, monkeypatch):
    monkeypatch.setattr(csv_pieces, "LARGEST_WHOLE_BYTES", 100)
    monkeypatch.setattr(csv_pieces, "LINES_PER_PIECE", 7)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("origin", ["table", "folder"])
def test_chunked_reads_match_whole_file_reads(spark, tmp_path, tiny_pieces, origin):
    source = files_df = make_landed_files(spark, *CONTENTS)
    if origin == "folder":
        for file_id, content in collect_rows(files_df.select("file_id", "content")):
            (tmp_path / f"{file_id:02d} a+b%.csv").write_bytes(content)
        source = str(tmp_path)
    chunks = csv_pieces.read_landed_csv_files(spark, source)
    assert chunks.contents.count() > 10 * len(CONTENTS)
    if origin == "folder":
        line_delimited_ids_df = (
            chunks.plain.blocks.filter("is_plain").select("file_id").distinct()
        )
        assert_same_rows(line_delimited_ids_df, zip([7, 14, 16, 17, 18, 19]))
    requirements = {"both": ["가", "b"]}
    assert_same_rows(
        check_headers(chunks, requirements),
        collect_rows(check_headers(files_df, requirements)),
    )
    encodings_df = csv_files.detect_encodings(
        csv_pieces.read_landed_parts(spark, source)
    )
    assert_same_rows(encodings_df, collect_rows(csv_files.detect_encodings(files_df)))

    whole_file_df = parse_csv_files(files_df, POLICY)
    chunked_df = parse_csv_files(chunks, POLICY).coalesce(4).checkpoint()
    faults = ["long_row", "undecodable", "missing_columns", "no_rows", "no_header"]
    faults += ["missing_columns", "long_row", "no_rows"]
    assert [row[2] for row in sorted(collect_rows(refused_files(chunked_df)))] == faults
    for transform in (
        lambda df: extract_csv_rows(df, {"a": "가", "b": "b", "c": "c\nd"}),
        lambda df: df.select(
            "file_id", "encoding", "fault", "detail", "row_count"
        ).distinct(),
        infer_column_types,
    ):
        assert_same_rows(transform(chunked_df), collect_rows(transform(whole_file_df)))


def test_small_and_large_files_are_handled_consistently(spark, tmp_path, tiny_pieces):
    (tmp_path / "deeper").mkdir()
    (tmp_path / "_SUCCESS").touch()
    for num_records in (1, 500):
        content = "".join(
            ["a,b\n", *(f"{i},x\n" for i in range(num_records)), "똠,y\n"]
        ).encode("cp949")
        (tmp_path / f"{num_records}.csv").write_bytes(content)
        (tmp_path / f"{num_records}.csv.gz").write_bytes(gzip.compress(content))
        (tmp_path / "deeper" / f"_{num_records}.csv").write_bytes(content)
    parsed_df = parse_csv_files(
        csv_pieces.read_landed_csv_files(spark, str(tmp_path)), CsvPolicy("korean")
    ).checkpoint()
    assert [row[2] for row in sorted(collect_rows(refused_files(parsed_df)))] == [
        "compressed"
    ] * 2 + ["hidden_name"] * 2
    counts_df = (
        extract_csv_rows(parsed_df, {"a": "a"}, keep=["file_id", "encoding"])
        .groupBy("file_id", "encoding")
        .count()
    )
    assert_same_rows(counts_df, [(1, "cp949", 2), (3, "cp949", 501)])


def test_plain_file_is_read_in_place_without_shuffle(spark, tmp_path, tiny_pieces):
    (tmp_path / "orders.csv").write_text(
        "amount\n" + "".join(f"{i}\n" for i in range(2, 1000))
    )
    orders_df = scan_order_files(spark, str(tmp_path), ["amount"]).rows
    assert sorted(collect_rows(orders_df)) == [(1, i, i) for i in range(2, 1000)]
    assert not any(
        step in get_physical_plan(orders_df)
        for step in ("parquet", "Arrow", "hashpartitioning")
    )


@pytest.mark.parametrize("job", [csv_profile, order_ingest, rejection_report])
def test_job_results_match_for_whole_and_chunked_files(spark, tmp_path, request, job):
    header = "region,category,amount\n"
    input_dir = tmp_path / "in"
    contents = [
        header + PLAIN,
        BOM + header + QUOTED,
        header + "\n" * 300,
        header + "x,y,1\n",
        "\n" * 300,
    ]
    input_dir.mkdir()
    for i, content in enumerate(contents):
        (input_dir / f"{i}.csv").write_bytes(content.encode())
    expected = collect_rows(
        job.run(spark, make_landed_files(spark, *contents), str(tmp_path / "out"))
    )
    request.getfixturevalue("tiny_pieces")
    assert expected
    assert_same_rows(job.run(spark, str(input_dir), str(tmp_path / "out")), expected)
