"""Unit tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from streetledger.functions import dates, geo, numbers, text
from streetledger.functions.documents import parse_json_object_array
from streetledger.sources.street_files import line_fields
from tests.builders import utc_datetime, make_df
from tests.by_hand import great_circle_distance_m
from tests.compare import collect_rows


def json_ids(body):
    return parse_json_object_array(body, StructType().add("id", "string"))["id"]


# The malformed inputs are synthetic.
CASES = {
    text.trimmed: {"\x00\t a b\n": "a b", "\xa0a": "\xa0a", " ": "", None: None},
    text.has_content: {
        " a": True,
        "\xa0": True,
        "\x00 \t": False,
        "": False,
        None: False,
    },
    text.postcode_key: {" qx1\t1aa ": "QX11AA", "qx1-1aa": "QX1-1AA", None: None},
    text.postcode_echo: {" qx1  1aa\t": "QX1  1AA", None: None},
    text.slugify: {
        "Theft & Co!": "theft-co",
        "(Dégât)": "d-g-t",
        "": "",
        None: "other-crime",
    },
    text.humanise: {
        "-misuse--of-CCTV": "Misuse Of CCTV",
        "a b-é": "A b É",
        "": "",
        None: None,
    },
    line_fields: {
        "1,,": ("1", "", ""),
        ' "a,""b""" ,c': ("a,b", "c"),
        'a"b,c"d,\\",e': ("ab,cd", "\\,e"),
        '"' + 'x""' * 50_000 + '",y': ("x" * 50_000, "y"),
    },
    numbers.finite_decimal: {"+.5e1": 5.0, "5.": 5.0}
    | dict.fromkeys(
        ["", ".", "1\n", " 1", "5f", "0x10", "NaN", "inf", "-1e999", "١", None]
    ),
    numbers.whole_number: {"-07": -7}
    | dict.fromkeys(["", "1.0", "1 ", str(2**63), None]),
    dates.month_start: {"2024-02": date(2024, 2, 1), "0001-01": date(1, 1, 1)}
    | dict.fromkeys(
        ["2024-13", "2024-00", "2024-1", "2024-01\n", "2024-01-01", "0000-01", None]
    ),
    dates.iso_date: {"2024-02-29": date(2024, 2, 29)}
    | dict.fromkeys(["2023-02-29", "2024-02"]),
    dates.iso_instant: {
        "2024-03-15T02:00": utc_datetime("2024-03-15T02:00"),
        "2024-03-15T02:00:07.123456789": utc_datetime("2024-03-15T02:00:07.123456"),
    }
    | dict.fromkeys(
        ["2024-03-15 02:00", "2024-03-15T02:00Z", "2024-03-15T25:00", "2024-03-15T02"]
    ),
    json_ids: {' [{"id": 1, "x": [2]},\n{}] ': ("1", None), "[]": ()}
    | dict.fromkeys(
        ['{"id": 1}', "[{}] x", "[{}]]}", "[{}, null]", "[{},]", '[{"x": NaN}]']
    ),
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_inputs_are_parsed_as_documented(spark, function):
    df = make_df(spark, "value string", [(value,) for value in CASES[function]])
    assert (
        dict(collect_rows(df.select("value", function(col("value")))))
        == CASES[function]
    )


def test_trend_label_uses_rounded_percent_change(spark):
    counts = [(110, 100), (11_004, 10_000), (111, 100), (1, 16), (3, 0), (9999, 10_000)]
    change = numbers.percent_change(col("now"), col("prior"))
    df = make_df(spark, "now long, prior long", counts)
    assert collect_rows(
        df.select(change.cast("string"), numbers.trend_label(change))
    ) == [
        ("10.0", "STABLE"),
        ("10.0", "STABLE"),
        ("11.0", "INCREASING"),
        ("-93.8", "DECREASING"),
        (None, "STABLE"),
        ("0.0", "STABLE"),
    ]


def test_dates_are_extracted_in_utc(spark):
    timestamps = [
        (utc_datetime("2024-03-31T23:59:59"),),
        (utc_datetime("1969-12-31T23:59:59.5"),),
    ]
    dates_df = make_df(spark, "time timestamp", timestamps).select(
        dates.utc_date(col("time"))
    )
    assert collect_rows(dates_df) == [(date(2024, 3, 31),), (date(1969, 12, 31),)]


def test_distance_is_accurate_globally_and_null_for_missing_coordinates(spark):
    pairs = [
        (54.6, -5.93, 54.604, -5.93),
        (10.0, 179.9, 10.0, -179.9),
        (90.0, 0.0, -90.0, 50.0),
    ]
    df = make_df(
        spark, "a double, b double, c double, d double", [*pairs, (1.0, None, 1.0, 1.0)]
    )
    *distances, (null_distance,) = collect_rows(
        df.select(geo.distance_m("a", "b", "c", "d"))
    )
    assert [value for (value,) in distances] == pytest.approx(
        [great_circle_distance_m(p[:2], p[2:]) for p in pairs]
    )
    assert null_distance is None


def test_sql_string_literal_escapes_quotes_and_backslashes(spark):
    value = "it's a \\' \\n path"
    assert spark.sql(f"SELECT {text.sql_string_literal(value)}").first()[0] == value
