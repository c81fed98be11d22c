"""Parse JSON into Spark variants, which distinguish numbers, strings, nulls and missing keys."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import first_label

# By default from_json accepts single quotes and NaN, which are not valid JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# One oversized string makes Spark's parser reject the whole document, so these are masked with a placeholder first.
MAX_STRING = 10_000_000
_LONG_STRING_PLACEHOLDER = (
    f"a JSON string that is read has over {MAX_STRING} characters"
)

# Other parser limits. A rejected document that exceeds one may be valid JSON, so the job fails and reports the limit.
MAX_DEPTH = 999
MAX_DIGITS = 1000
MAX_KEY_LENGTH = 50_000
MAX_VALUE_BYTES = 128 << 20

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'


def parse_json(text: Column) -> Column:
    """Parse ``text`` into a variant to be read with ``Json.document``; null unless the entire text is valid JSON.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is wrapped
    as ``[text, checksum]`` and only accepted if the second parsed element matches the checksum.
    """
    text = _mask_long_strings(text)
    checksum = _checksum(text)
    pair = F.try_parse_json(_wrap_with_checksum(text))
    parsed = F.get(
        F.filter(
            F.array(pair), lambda x: F.try_variant_get(x, "$[1]", "string") == checksum
        ),
        0,
    )
    size_error = F.raise_error(F.lit(f"a JSON value has over {MAX_VALUE_BYTES} bytes"))
    return F.coalesce(
        parsed,
        _check_parser_limits(text),
        F.when(F.octet_length(text) > MAX_VALUE_BYTES, size_error),
    )


def is_json(text: Column) -> Column:
    """Return whether ``text`` is valid JSON; never null.

    Uses the same check as ``parse_json`` without building a variant, so ``MAX_VALUE_BYTES`` does not apply.
    """
    text = _mask_long_strings(text)
    pair = F.from_json(_wrap_with_checksum(text), "array<string>", _STRICT_JSON_OPTIONS)
    return F.coalesce(
        F.when(F.get(pair, 1) == _checksum(text), True),
        _check_parser_limits(text),
        F.lit(False),
    )


def _mask_long_strings(text: Column) -> Column:
    return F.when(
        F.octet_length(text) > MAX_STRING, _replace_strings_over(text, MAX_STRING)
    ).otherwise(text)


def _replace_strings_over(text: Column, characters: int) -> Column:
    short_string = rf'"(?:[^"\\]|\\.){{0,{characters}}}+"'
    return F.regexp_replace(
        text,
        rf'\G((?:[^"]++|{short_string})*+){_STRING}',
        f'$1"{_LONG_STRING_PLACEHOLDER}"',
    )


def _check_parser_limits(text: Column) -> Column:
    """Fail the job if ``text`` has balanced brackets and exceeds a parser limit; otherwise return null."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("[", "{"), 1).when(
            bracket != "", -1
        ).otherwise(0)
        return F.array(depth, F.greatest(depth, acc[1]))

    def check_limits(depths: Column) -> Column:
        limits = {
            f"{MAX_DEPTH} levels of nesting": depths[1] > MAX_DEPTH,
            f"{MAX_DIGITS} digits in a number": without_strings.rlike(
                rf"(?<![0-9.eE+-])[0-9.eE+-]{{{MAX_DIGITS + 1}}}"
            ),
            f"{MAX_KEY_LENGTH} characters in a key": _replace_strings_over(
                text, MAX_KEY_LENGTH
            ).rlike(rf'"{_LONG_STRING_PLACEHOLDER}"\s*:'),
        }
        limit = first_label(limits.items())
        return F.when(
            (depths[0] == 0) & limit.isNotNull(),
            F.raise_error(F.concat(F.lit("JSON with over "), limit)),
        )

    without_strings = F.regexp_replace(text, _STRING, "")
    brackets = F.split(F.regexp_replace(without_strings, r"[^\[\]{}]++", ""), "")
    return F.when(
        F.octet_length(text) > MAX_DIGITS,
        F.aggregate(brackets, F.lit([0, 0]), update_depth, check_limits),
    )


def _checksum(text: Column) -> Column:
    return F.crc32(text.cast("binary")).cast("string")


def _wrap_with_checksum(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(","), _checksum(text), F.lit("]"))


def array_elements(text: Column, key: str | None = None) -> Column:
    """Parse a JSON array, at the top level or under ``key``, into an array of variants; null if there is none.

    This way the variant size limit applies to each element instead of the whole document.
    """
    text = _mask_long_strings(text)
    if key is None:
        key = "value"
        text = F.concat(F.lit('{"value":'), text, F.lit("}"))
    return F.from_json(text, f"`{key}` array<variant>", _STRICT_JSON_OPTIONS)[key]


@dataclass(frozen=True)
class Json:
    """A JSON path into a variant column. Accessing a nested key only extends the path, so no data is copied."""

    variant: Column
    path: str = "$"

    @classmethod
    def document(cls, parsed: Column) -> "Json":
        """Return the root value of a column produced by ``parse_json``."""
        return cls(parsed, "$[0]")

    def __getitem__(self, key: str) -> "Json":
        return Json(self.variant, f'{self.path}["{key}"]')

    def first_of(self, *keys: str) -> Column:
        """Return the variant for the first of ``keys`` present in the object, even if its value is a JSON null."""
        return F.coalesce(*(self[key]._as("variant") for key in keys))

    def exists(self) -> Column:
        """Return whether a value exists at this path. A JSON null counts as a value."""
        return F.isnotnull(self._as("variant"))

    def is_object(self) -> Column:
        """Return whether the value is a JSON object; never null."""
        return F.isnotnull(self._as("struct<>"))

    def array(self, element_type: str = "struct<>") -> Column:
        """Cast a JSON array's elements to ``element_type``, with null for failed casts. Return null for non-arrays."""
        return self._as(f"array<{element_type}>")

    def string(self) -> Column:
        """Return the value of a JSON string, or null for other types, which cannot be cast to binary."""
        text = self._as("binary").cast("string")
        return F.when(
            text == _LONG_STRING_PLACEHOLDER,
            F.raise_error(F.lit(_LONG_STRING_PLACEHOLDER)),
        ).otherwise(text)

    def number(self) -> Column:
        """Return a JSON number as a double. Strings and booleans are not coerced and return null."""
        is_string_or_boolean = F.isnotnull(self._as("binary")) | self._as(
            "string"
        ).isin("true", "false")
        return F.when(is_string_or_boolean, None).otherwise(self._as("double"))

    def _as(self, data_type: str) -> Column:
        return F.try_variant_get(self.variant, self.path, data_type)
