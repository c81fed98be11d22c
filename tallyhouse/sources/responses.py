"""Parse and classify the collector's log of HTTP responses from the weather and country APIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import with_columns_once, repartition_if_needed
from tallyhouse.functions.json_values import Json, parse_json
from tallyhouse.functions.text import first_label
from tallyhouse.operators.validation import fail_on_errors

# Error codes for invalid responses, in the order they are checked.
RESPONSE_FAULTS = ("no_response", "http_error", "bad_json", "not_object")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Extract the required fields and drop the response body to keep it out of joins and aggregations.

    ``fault`` is one of ``RESPONSE_FAULTS``, or null for a successful call that returned a JSON object.
    Only those calls populate ``has_temperature``, the current temperature as ``temperature`` (a JSON number) or
    ``temperature_text`` (a JSON string), and ``timezone_count``. Duplicate rows are preserved.
    """
    status = F.col("status")
    body = Json.document(F.col("body"))
    is_success = status.between(200, 299)
    temperature = body["current_weather"]["temperature"]
    fault_conditions = (
        F.isnull(status),
        ~is_success,
        F.isnull("body"),
        ~body.is_object(),
    )
    parsed = with_columns_once(
        repartition_if_needed(responses),
        {"body": F.when(is_success, parse_json(F.col("body")))},
    )
    return parsed.withColumns(
        {
            "fault": first_label(zip(RESPONSE_FAULTS, fault_conditions, strict=True)),
            "has_temperature": temperature.exists(),
            "temperature": temperature.number(),
            "temperature_text": temperature.string(),
            "timezone_count": F.array_size(body["timezones"].array()),
        }
    ).drop("body")


def classify_responses(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Return deduplicated responses with an ``outcome`` (``ok`` or an error code) and the temperature for weather calls."""
    is_weather = F.col("api") == "weather"
    outcome = F.when(
        is_weather & ~F.col("has_temperature"), "no_temperature"
    ).otherwise("ok")
    classified = parse_responses(responses).select(
        "response_id",
        "api",
        F.coalesce("fault", outcome).alias("outcome"),
        *(
            F.when(is_weather, F.col(name)).alias(name)
            for name in ("temperature", "temperature_text")
        ),
    )
    deduplicated = classified.distinct()
    if strict:
        invalid_responses = deduplicated.filter(F.col("outcome") != "ok").select(
            "response_id", "api", "outcome"
        )
        fail_on_errors(invalid_responses, "unusable response(s)")
    return deduplicated
