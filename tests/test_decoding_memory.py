"""CP949 files are decoded in Python in batches of a few megabytes, regardless of how many files a task reads."""

import pytest

from tallyhouse.functions import charsets
from tallyhouse.queries import files
from tallyhouse.sources.districts import DISTRICT_HEADERS
from tallyhouse.sources.tables import table_path
from tests.support import assert_same_rows, feed

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# A synthetic input file. Its copies total 16 MB.
NAME = "똠" * 20_000
TEXT = f"{','.join(DISTRICT_HEADERS.values())}\n{NAME},type,code,service,1,2,3,4,5,6\n"
CONTENT = TEXT.encode("cp949")
SOUND_FILES, DAMAGED_FILE = range(1, 401), 401


@pytest.fixture
def archive(spark, tmp_path, monkeypatch) -> str:
    """Yield a data directory whose district files are read by one task, with the decoder patched to fail on large batches."""
    original_decode = charsets._decode_cp949

    def decode_with_size_limit(contents):
        if contents.nbytes > 8 << 20:
            raise MemoryError(f"a batch of {contents.nbytes} bytes")
        return original_decode(contents)

    # The last file is intentionally corrupt.
    rows = [{"content": CONTENT} for _ in SOUND_FILES] + [
        {"content": CONTENT + b"\xff"}
    ]
    files_df = feed(spark, "district_csv_files", rows)
    files_df.coalesce(1).write.parquet(table_path(str(tmp_path), "district_csv_files"))
    monkeypatch.setattr(charsets, "_decode_cp949", decode_with_size_limit)
    monkeypatch.setattr("tallyhouse.sources.files.SPLITS_PER_CORE", 0)
    spark.conf.unset(BATCH_SETTING)
    yield str(tmp_path)
    spark.conf.unset(BATCH_SETTING)


def test_encodings_are_detected_in_small_batches(spark, archive):
    expected = [
        (file_id, "cp949", False, len(CONTENT), len(TEXT)) for file_id in SOUND_FILES
    ]
    expected.append((DAMAGED_FILE, None, False, len(CONTENT) + 1, None))
    assert_same_rows(files.detect_file_encodings(spark, archive), expected)


def test_existing_session_batch_limit_is_preserved(spark, archive):
    spark.conf.set(BATCH_SETTING, "1m")
    assert files.detect_file_encodings(spark, archive).filter(
        "encoding = 'cp949'"
    ).count() == len(SOUND_FILES)
    assert spark.conf.get(BATCH_SETTING) == "1m"


def test_rejected_files_are_detected_in_small_batches(spark, archive):
    for name in ("sale_json_files", "sale_csv_files", "order_csv_files"):
        feed(spark, name, []).write.parquet(table_path(archive, name))
    rejected_df = files.report_refused_files(spark, archive).select(
        "feed", "file_id", "fault"
    )
    assert_same_rows(rejected_df, [("district_csv_files", DAMAGED_FILE, "undecodable")])


def test_rows_are_decoded_in_small_batches(spark, archive):
    decoded_df = files.scan_csv_legacy_charset(spark, archive).select(
        "file_id", "record_no", "district_name", "age30_sales"
    )
    assert_same_rows(decoded_df, [(file_id, 2, NAME, 6.0) for file_id in SOUND_FILES])
