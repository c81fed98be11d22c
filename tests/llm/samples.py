"""Small synthetic corpora for the tests."""

import hashlib
import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import create_local_dataframe

# Input column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "text_hash",
    "_hash",
    "_salt",
    "lines",
    "dropped",
    "bucket",
    "node",
    "bytes",
    "words",
    "id",
    "a.b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghilmnoprstu") -> str:
    """Generate a text of random words with no repeated passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return (ID, text) rows with nulls, blanks, unusual characters, duplicate rows and IDs, and a very long text and word."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\v\f\n"),
        (1004, "Één"),
        (1005, "no break line\x00nul İ ΑΣ 😀 한글\r\n"),
        (1006, random_text(1, 60)),
        (1006, random_text(1, 60)),
        (1007, random_text(2, 40)),
        (1007, random_text(3, 40)),
        (None, random_text(4, 40)),
        (None, None),
        (-1008, random_text(5, 30_000)),
        (1009, "x" * 50_000),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id, text, lang, source`` and ``CONFLICTING_COLUMNS`` from rows of two or more values."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_local_dataframe(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
