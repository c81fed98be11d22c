"""Test batch job outputs, reruns and failure handling through the CLI."""

import json
import random

import pytest

from tallyhouse.cli import main
from tallyhouse.functions.charsets import BOM
from tallyhouse.operators.outliers import IqrBounds
from tallyhouse.sinks.runs import is_finished
from tallyhouse.sources.districts import DISTRICT_HEADERS
from tallyhouse.sources.orders import MODEL_COLUMNS
from tallyhouse.streaming.orders import CurrentOrders, InlierTotals
from tests.support import (
    read_csv_output,
    feed,
    read_json_output,
    read_part_files,
    collect_rows,
)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, tmp_path, out):
    """Return a helper that writes synthetic files to an input directory and runs a job on it."""

    def run_job(job, *options, **files):
        input_dir = tmp_path / "in"
        input_dir.mkdir(exist_ok=True)
        for name, content in files.items():
            (input_dir / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        return main([job, "--files", str(input_dir), "--output", str(out), *options])

    return run_job


def test_sales_summary(spark, run, out, caplog):
    sales = [
        {"region": "서울", "amount": amount, "month": "2026-01", "category": "A"}
        for amount in (1000, 2500, 500)
    ]
    files = {
        "a": json.dumps({"Sales": sales[:2]}),
        "b": json.dumps([{"region": "부산"}]),
        "c": json.dumps(sales[2:]),
    }
    assert run("sales-summary", **files) == 0
    amounts_df = spark.read.parquet(str(out / "category_amounts")).orderBy("list_index")
    assert collect_rows(amounts_df.select("list_index", "amount")) == [
        (0, 1000),
        (1, 2500),
        (2, 500),
    ]
    assert spark.read.parquet(str(out / "high_value")).count() == 2
    assert [file["fault"] for file in read_json_output(out / "refused")] == [
        "missing_key"
    ]
    assert [check["ok"] for check in read_csv_output(out / "controls")] == ["true"] * 3
    assert run("sales-summary", "--strict") == 1
    assert "amount,month,category" in caplog.text


def test_sales_summary_is_empty_without_valid_files(run, out):
    assert run("sales-summary", a="not json") == 0
    assert read_csv_output(out / "summary") == []


def test_missing_input_path_fails_before_writing_output(spark, tmp_path, out):
    assert (
        main(
            ["sales-summary", "--files", str(tmp_path / "absent"), "--output", str(out)]
        )
        == 1
    )
    assert not out.exists()


def test_validation_etl_is_idempotent(run, out):
    rows = ["2026-01, 서울 ,1,"] * 4 + [",서울,5,A", "2026-01,,5,A", "2026-01,부산,0,A"]
    content = "\n".join([f"{BOM}month,region,amount,category", *rows])
    files = {"a": content, "b": "month,region,amount,memo\n2026-01,r,1,x"}
    assert run("validation-etl", **files, c=b"\xff") == run("validation-etl") == 0
    assert (
        read_csv_output(out / "accepted")
        == [{"month": "2026-01", "region": "서울", "amount": "1.0", "category": ""}] * 4
    )
    assert all(
        part.startswith(f"{BOM}month,".encode())
        for part in read_part_files(out / "accepted")
    )
    fields = sorted(
        error["field"]
        for row in read_json_output(out / "rejected")
        for error in row["errors"]
    )
    assert fields == ["amount", "header", "month", "region"]
    assert b'"message":"amount must be a number above 0"' in b"".join(
        read_part_files(out / "rejected")
    )
    assert "부산".encode() in b"".join(read_part_files(out / "rejected"))
    assert [file["fault"] for file in read_json_output(out / "refused")] == [
        "undecodable"
    ]


def test_iqr_aggregate(spark, run, out):
    orders = (
        "region,category,amount\na,x,10\na,x,11\na,x,13\nNA,x,12\nb,x,9000\nb,x,n/a\n"
    )
    assert run("iqr-aggregate", "--preview-rows", "1", a=orders, b="amount\n1\n") == 0
    totals = [list(row.values()) for row in read_csv_output(out / "totals")]
    assert totals == [
        ["a", "x", "34.00", "11.33", "3", "1"],
        ["", "x", "12.00", "12.00", "1", "2"],
    ]
    assert [list(row.values()) for row in read_csv_output(out / "preview")] == [
        [*totals[0], "2"]
    ]
    assert list(read_csv_output(out / "fence")[0].values())[-4:] == ["6", "1", "1", "4"]
    assert {
        row["column_name"]: row["missing"] for row in read_csv_output(out / "profile")
    }["region"] == "1"
    assert {
        row["column_name"]: row["median"]
        for row in read_csv_output(out / "numeric_summary")
    }["amount"] == "12.0"
    assert len(read_part_files(out / "profile")) == 1
    assert [file["detail"] for file in read_json_output(out / "refused")] == [
        "category, region"
    ]
    assert is_finished(spark, str(out))
    assert run("iqr-aggregate", a="region,category,amount\na,x,5\n") == 1
    assert not is_finished(spark, str(out))
    assert run("iqr-aggregate", "--strict", a=orders) == 1


def test_iqr_aggregate_profiles_source_columns(run, out):
    first = "region,category,amount,weight\na,x,1,2\na,x,3,NA\n"
    second = "weight,amount,category,region\n0.5,9,x,\n"
    assert run("iqr-aggregate", "--own-columns", a=first, b=second) == 0
    profile = {
        row.pop("column_name"): " ".join(row.values())
        for row in read_csv_output(out / "profile")
    }
    assert (profile["weight"], profile["amount"], len(profile)) == (
        "2 double 3 2 1",
        "2 bigint 3 3 0",
        4,
    )


def test_weather_etl(spark, tmp_path, out):
    base_response = {
        "api": "weather",
        "poll_id": 1,
        "lat": 1.0,
        "lon": 2.0,
        "status": 200,
    }
    responses = [
        base_response | {"body": '{"current_weather": {"temperature": 25}}'},
        base_response | {"status": 404},
        base_response | {"lat": 9.0, "body": "{}"},
        {
            "api": "country",
            "poll_id": 1,
            "country_code": "KR",
            "status": 200,
            "body": '{"timezones": ["UTC+09:00"]}',
        },
    ]

    def run_etl(api_responses, *options):
        tables = {
            "api_responses": api_responses,
            "cities": [{"name": " 서울", "lat": 1.0, "lon": 2.0, "tz": "Asia/Seoul"}],
            "zone_countries": [{"tz": "Asia/Seoul", "code": "KR"}],
        }
        for name, rows in tables.items():
            feed(spark, name, rows).write.parquet(
                str(tmp_path / name), mode="overwrite"
            )
        inputs = [f"--{name.replace('_', '-')}={tmp_path / name}" for name in tables]
        return main(["weather-etl", *inputs, "--output", str(out), *options])

    assert run_etl(responses) == 0
    assert read_csv_output(out / "csv") == [
        {"도시": "서울", "기온": "25.0", "현지시각": "03/01/2025 09:01"}
    ]
    assert collect_rows(spark.read.parquet(str(out / "parquet"))) == [
        ("서울", 25.0, "03/01/2025 09:01")
    ]
    reasons = {
        row["response_id"]: row["reason"]
        for row in read_json_output(out / "quarantine")
    }
    assert reasons == {2: "http_error", 3: "no_city"}

    assert (
        run_etl(
            [
                *responses,
                base_response
                | {"body": '{"current_weather": {"temperature": " mild "}}'},
            ]
        )
        == 0
    )
    assert sorted(
        collect_rows(spark.read.parquet(str(out / "parquet")).select("기온"))
    ) == [("25.0",), ("mild",)]
    assert run_etl(responses, "--strict") == 1


@pytest.mark.parametrize(
    ("day", "decimals", "options"),
    [
        ("2025-0{}-01", 0, []),
        ("2025/0{}/01 09:30", 0.25, ["--date-format", "yyyy/MM/dd HH:mm"]),
    ],
    ids=["plain", "decimals_and_times"],
)
def test_sales_model_from_csv(run, out, day, decimals, options):
    rng = random.Random(7)
    lines = [",".join(MODEL_COLUMNS)]
    for i in range(200):
        quantity = rng.randint(10, 19) + decimals
        price = rng.randint(1000, 2000) + decimals
        text_values = (
            ["서울", "부산"][i % 2],
            "AB"[i % 3 > 0],
            ["card", "cash"][i % 2],
            "MF"[i % 2],
        )
        numeric_values = quantity, price, rng.randint(18, 69), 1000 * quantity + price
        lines.append(
            ",".join([day.format(i % 3 + 1), *text_values, *map(str, numeric_values)])
        )
    assert run("sales-model", *options, a="\n".join(lines)) == 0
    (metrics,) = read_csv_output(out / "metrics")
    assert (metrics["train_rows"], metrics["test_rows"], metrics["reload_match"]) == (
        "160",
        "40",
        "true",
    )
    assert float(metrics["r2"]) > 0.99
    (tests,) = read_json_output(out / "tests")
    assert (
        tests["t_test"]["n_a"],
        tests["chi_square"]["dof"],
        tests["chi_square"]["significant"],
    ) == (100, 1, False)
    row_counts = {
        chart.name: len(read_csv_output(chart)) for chart in (out / "charts").iterdir()
    }
    assert row_counts == dict(
        histogram=50,
        density=200,
        box_plots=2,
        monthly_totals=3,
        correlations=16,
        group_totals=4,
    )


def test_sales_model_reports_missing_columns(run, caplog):
    assert (
        run(
            "sales-model",
            a="region,category,amount,quantity,unit_price,order_date,customer_age\n",
        )
        == 1
    )
    assert "customer_gender, payment_method" in caplog.records[-1].getMessage()
    assert run("sales-model", "--test-fraction", "0.9") == 1


def test_district_sales(run, out):
    rng = random.Random(8)
    lines = [",".join(DISTRICT_HEADERS.values())]
    for i in range(240):
        age_band_sales = [rng.randint(0, 100_000) for _ in range(3)]
        text_values = (
            f"상권{i % 10}",
            ["골목", "발달", "NA"][i % 3],
            f"CS{i % 12}",
            f"똠업종{i % 12}",
        )
        lines.append(
            ",".join(
                map(str, [*text_values, sum(age_band_sales), 0, -1, *age_band_sales])
            )
        )
    assert run("district-sales", a="\n".join(lines).encode("cp949")) == 0
    totals = [float(row["total"]) for row in read_csv_output(out / "top10")]
    assert len(totals) == 10 and totals == sorted(totals, reverse=True)
    assert read_part_files(out / "top10")[0].startswith(BOM.encode())
    (quality,) = read_json_output(out / "quality")
    assert (
        quality["encoding"],
        quality["rows"],
        quality["missing_values"]["district_type"],
    ) == ("cp949", 240, 80)
    (metrics,) = read_csv_output(out / "metrics")
    assert (metrics["train_rows"], metrics["test_rows"], metrics["reload_match"]) == (
        "192",
        "48",
        "true",
    )
    assert run("district-sales", a="\n".join(lines[:30])) == 1


def test_streaming_jobs_resume_from_cli(spark, tmp_path, out):
    orders_path = str(tmp_path / "sale_orders.parquet")
    for amounts in (["10", "20", "30"], ["25", "900"]):
        feed(
            spark, "sale_orders", [{"amount": amount} for amount in amounts]
        ).write.parquet(orders_path, mode="append")
        assert (
            main(["follow-orders", "--data-dir", str(tmp_path), "--output", str(out)])
            == 0
        )
    job = InlierTotals(spark, str(out), IqrBounds(0.0, 1.0))
    assert collect_rows(job.result()) == [(None, None, 85, 21.25, 4, 1, 0)]

    assert (
        main(["merge-orders", "--load", orders_path, "--output", str(out / "current")])
        == 0
    )
    assert CurrentOrders(spark, str(out / "current")).read().count() == 3
    assert (
        main(["follow-weather", "--data-dir", str(tmp_path), "--output", str(out)]) == 1
    )


@pytest.mark.parametrize(
    ("job", "option"), [("sales-model", "--table"), ("merge-orders", "--load")]
)
def test_rejects_table_missing_required_columns(
    spark, tmp_path, out, caplog, job, option
):
    feed(spark, "sale_orders", [{}]).drop("order_date", "quantity").write.parquet(
        str(tmp_path / "orders")
    )
    assert main([job, option, str(tmp_path / "orders"), "--output", str(out)]) == 1
    assert "order_date, quantity" in caplog.text and not out.exists()
