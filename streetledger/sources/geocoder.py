"""Parse saved responses from the postcode geocoder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, when
from pyspark.sql.types import StructType

from streetledger.functions.documents import parse_json_strict
from streetledger.functions.geo import POINT_COLUMNS, has_valid_coordinates
from streetledger.functions.text import postcode_key
from streetledger.operators.frames import with_computed
from streetledger.runtime.reporting import report_problems
from streetledger.runtime.scratch import materialise_if_large

_RESULT_SCHEMA = StructType().add("latitude", "double").add("longitude", "double")
RESPONSE_SCHEMA = StructType().add("result", _RESULT_SCHEMA)

LOCATED = "located"
UNKNOWN = "unknown"


def parse_lookups(lookups_df: DataFrame) -> DataFrame:
    """Return each lookup's `postcode_key`, coordinates and `verdict`, reporting unresolved ones."""
    status = col("http_status")
    parsed_df = with_computed(
        lookups_df,
        postcode_key=postcode_key(col("postcode")),
        reply=parse_json_strict(when(status == 200, col("body")), RESPONSE_SCHEMA),
    ).select("*", "reply.result.*")
    verdict = (
        when(col("postcode_key") == "", "no_postcode")
        .when(status == 404, UNKNOWN)
        .when(~status.eqNullSafe(200), "failed")
        .when(col("reply").isNull(), "malformed")
        .when(has_valid_coordinates(), LOCATED)
        .otherwise("bad_coordinates")
    )
    validated_df = materialise_if_large(
        parsed_df.select(
            "postcode_key",
            *POINT_COLUMNS,
            "fetched_at",
            "lookup_id",
            verdict.alias("verdict")
        )
    )
    report_problems(
        validated_df, "Postcode lookups", nullif("verdict", lit(LOCATED)), "lookup_id"
    )
    return validated_df
