"""The district job's intermediate storage scales with row count, not row count times tree count."""

from tallyhouse.models.forest import ForestSettings
from tallyhouse.plans import district_sales
from tallyhouse.sources.districts import DISTRICT_HEADERS
from tests.support import measure_stored_bytes, read_csv_output, make_landed_files


def test_job_does_not_materialize_rows_per_tree(spark, tmp_path):
    # Synthetic sales data: twelve business sizes, with all amounts distinct.
    lines = [
        f"place,type,code,service,{n % 12 * 10**7 + n},1,1,{n % 12},1,1"
        for n in range(60_000)
    ]
    files_df = make_landed_files(
        spark,
        *(
            "\n".join([",".join(DISTRICT_HEADERS.values()), *lines[part::8]])
            for part in range(8)
        ),
    )
    stored_bytes = measure_stored_bytes(
        spark, lambda: district_sales.run(spark, files_df, str(tmp_path))
    )
    assert stored_bytes < len(lines) * ForestSettings().trees
    (metrics,) = read_csv_output(tmp_path / "metrics")
    assert (metrics["train_rows"], metrics["test_rows"], metrics["reload_match"]) == (
        "48000",
        "12000",
        "true",
    )
    assert float(metrics["r2"]) > 0.999
