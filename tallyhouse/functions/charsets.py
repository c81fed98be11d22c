"""Charset detection and decoding for file contents. A single invalid byte anywhere rules out a charset."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.text import first_label

# Reported names of the two charsets used in Korean public data. CP949 is a superset of EUC-KR.
UTF8 = "utf-8-sig"
CP949 = "cp949"

BOM = "\N{BYTE ORDER MARK}"


def has_bom(content: Column) -> Column:
    """Return whether ``content`` starts with the UTF-8 byte order mark (BOM)."""
    return F.substring(content, 1, 3) == F.lit(BOM.encode())


def is_utf8(content: Column) -> Column:
    """Return whether all of ``content`` is valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def decode_utf8(content: Column) -> Column:
    """Decode ``content`` as UTF-8, stripping any leading BOM. Return null if any byte is invalid."""
    return F.try_validate_utf8(_strip_bom(content).cast("string"))


def decode_utf8_lossy(content: Column) -> Column:
    """Decode like ``decode_utf8``, but replace each invalid byte or truncated sequence with U+FFFD."""
    return F.make_valid_utf8(_strip_bom(content).cast("string"))


def _strip_bom(content: Column) -> Column:
    return F.when(has_bom(content), F.substr(content, F.lit(4))).otherwise(content)


def bytes_as_text(content: Column) -> Column:
    """Strip any BOM and decode as ISO-8859-1 (one character per byte), so regexes can split the raw content."""
    return F.decode(_strip_bom(content), "ISO-8859-1")


def text_as_bytes(text: Column) -> Column:
    """Encode the output of ``bytes_as_text`` back to bytes."""
    return F.encode(text, "ISO-8859-1")


def decode_korean(content: Column, in_utf8: Column) -> Column:
    """Decode ``content`` as UTF-8 if its file is ``in_utf8``, otherwise as CP949. Return null if decoding fails.

    Spark only decodes CP949 with a session-wide legacy config, and even then cannot detect an invalid byte without
    failing the job. Non-UTF-8 files, and only those, are therefore decoded in a Python UDF.
    """
    decode_cp949 = F.arrow_udf(_decode_cp949, StringType())
    return F.coalesce(
        F.when(in_utf8, decode_utf8(content)), decode_cp949(F.when(~in_utf8, content))
    )


def _decode_cp949(contents: pa.Array) -> pa.Array:
    def decode(content: bytes | None) -> str | None:
        try:
            return None if content is None else content.decode(CP949)
        except UnicodeDecodeError:
            return None

    return pa.array((decode(content.as_py()) for content in contents), pa.string())


def detect_korean_charset(in_utf8: Column, text: Column) -> Column:
    """Return the charset that ``decode_korean`` used to produce ``text``, or null if neither is valid."""
    return first_label([(UTF8, in_utf8), (CP949, text.isNotNull())])
