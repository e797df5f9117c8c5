"""Parse saved responses from the publisher's JSON feed: incidents and month catalogues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    explode,
    when,
)
from pyspark.sql.types import StructType

from streetledger.functions.dates import month_start
from streetledger.functions.documents import parse_json_object_array
from streetledger.functions.numbers import finite_decimal
from streetledger.functions.text import blank_to_null, has_content, humanise, trimmed
from streetledger.operators.frames import repartition_for_parsing, with_computed
from streetledger.runtime.reporting import report_problems
from streetledger.runtime.scratch import materialise_if_large
from streetledger.schemas import with_storage_defaults

# The JSON fields in use. IDs are read as strings so one quoted ID cannot invalidate a response.
_STREET_SCHEMA = StructType().add("id", "string").add("name", "string")
_LOCATION_SCHEMA = (
    StructType()
    .add("latitude", "string")
    .add("longitude", "string")
    .add("street", _STREET_SCHEMA)
)
INCIDENT_SCHEMA = (
    StructType()
    .add("category", "string")
    .add("persistent_id", "string")
    .add("id", "string")
    .add("month", "string")
    .add("location_type", "string")
    .add("location", _LOCATION_SCHEMA)
    .add("outcome_status", StructType().add("category", "string").add("date", "string"))
)
CATALOGUE_ENTRY_SCHEMA = StructType().add("date", "string")


def _parse_response_body(element_schema: StructType) -> Column:
    """Parse `body` as an array of JSON objects, or null for a non-200 or malformed response."""
    return parse_json_object_array(
        when(col("http_status") == 200, col("body")), element_schema
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each `body` with its `elements` and a `verdict`: ok, no_data, failed or malformed."""
    status = col("http_status")
    body = col("body")
    elements = col("elements")
    is_blank_or_null = ~has_content(body) | body.rlike(r"^[ \t\r\n]*+null[ \t\r\n]*+\z")
    verdict = (
        when(status == 404, "no_data")
        .when(~status.eqNullSafe(200), "failed")
        .when(array_size(elements) > 0, "ok")
        .when(elements.isNotNull() | is_blank_or_null, "no_data")
        .otherwise("malformed")
    )
    parsed_df = with_computed(
        repartition_for_parsing(responses_df, "response_id"),
        elements=_parse_response_body(INCIDENT_SCHEMA),
    )
    return parsed_df.withColumn("verdict", verdict).drop("body")


def extract_feed_crimes(responses_df: DataFrame) -> DataFrame:
    """Return one crime row per incident, with its `response_id`.

    Failed and malformed responses are reported so that the requests can be retried.
    """
    parsed_df = materialise_if_large(parse_responses(responses_df))
    verdict = col("verdict")
    failure_reason = when(verdict.isin("failed", "malformed"), verdict)
    report_problems(parsed_df, "Feed replies", failure_reason, "response_id")

    incident = col("incident")
    location = incident["location"]
    outcome = incident["outcome_status"]
    crimes_df = parsed_df.withColumn("incident", explode("elements")).select(
        blank_to_null(incident["persistent_id"]).alias("persistent_id"),
        incident["id"].try_cast("long").alias("api_id"),
        incident["category"].alias("category"),
        humanise(incident["category"]).alias("category_name"),
        incident["month"].alias("crime_month"),
        month_start(incident["month"]).alias("crime_date"),
        "postcode_district",
        location["street"]["name"].alias("street_name"),
        location["street"]["id"].try_cast("long").alias("street_id"),
        finite_decimal(trimmed(location["latitude"])).alias("latitude"),
        finite_decimal(trimmed(location["longitude"])).alias("longitude"),
        incident["location_type"].alias("location_type"),
        outcome["category"].alias("outcome_category"),
        outcome["date"].alias("outcome_date"),
        col("fetched_at").alias("scraped_at"),
        "source_endpoint",
        "response_id",
    )
    return with_storage_defaults(crimes_df)


def parse_catalogue_months(catalogues_df: DataFrame) -> DataFrame:
    """Replace each `body` with its distinct `months`, or null for an invalid catalogue."""
    months = array_distinct(
        array_compact(_parse_response_body(CATALOGUE_ENTRY_SCHEMA)["date"])
    )
    return with_computed(catalogues_df, months=months).drop("body")
