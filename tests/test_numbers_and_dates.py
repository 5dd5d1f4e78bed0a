import math
from datetime import date, datetime

from pyspark.sql.functions import col

from sprintloom.functions.dates import parse_timestamp
from sprintloom.functions.numbers import (
    finite_or_null,
    is_not_zero,
    is_positive,
    tagged_number,
    to_integer,
    to_number,
)
from sprintloom.sources.tables import create_literal_df
from tests.support import evaluate_column_function


def test_numeric_checks_handle_null_and_non_finite_values(spark):
    values = [2.5, 0.0, -1.0, math.nan, math.inf, -math.inf, None]
    df = create_literal_df(spark, [(value,) for value in values], "x double")
    x = col("x")
    finite, positive, not_zero = zip(
        *df.select(finite_or_null(x), is_positive(x), is_not_zero(x)).collect()
    )
    assert finite == (2.5, 0.0, -1.0, None, None, None, None)
    assert positive == (True, False, False, False, False, False, None)
    assert not_zero == (True, False, True, True, True, True, True)


def test_to_number_parses_only_finite_decimals(spark):
    expected = {" 24 ": 24.0, "024": 24.0, "+2.4E1": 24.0, "-.5": -0.5, "8.": 8.0}
    expected |= dict.fromkeys(
        [
            None,
            "",
            ".",
            "24d",
            "8h",
            "1,024",
            "NaN",
            "Infinity",
            "1e999",
            "0x1p3",
            "2 4",
            "2\n",
        ]
    )
    assert evaluate_column_function(spark, to_number, expected) == expected


def test_to_integer_parses_only_integers_in_bigint_range(spark):
    expected = {" 7 ": 7, "+007": 7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys([None, "", "-", "7.0", "7L", "1e3", str(2**63), "٧"])
    assert evaluate_column_function(spark, to_integer, expected) == expected


def test_tagged_number(spark):
    expected = {
        "12 sprint 1": 1.0,
        "sprint 12 13.4": 12.0,
        "R3 sprint 13.3 t": 13.3,
        "SPRINT 4.": 4.0,
    }
    expected |= {
        "sprint .5": 0.5,
        "sprint 1.10": 1.1,
        "presprint 2": 2.0,
        "sprint7": 0.0,
        "backlog": 0.0,
    }
    expected |= dict.fromkeys(
        [None, "Sprint planning", "sprint .", "sprint x sprint 2", "sprint  3"]
    )
    assert evaluate_column_function(spark, tagged_number, expected) == expected


def test_parse_timestamp_preserves_time_in_session_timezone_dst_gap(spark):
    expected = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    expected |= dict.fromkeys(
        [None, "2024-03-10", "2024-02-30 10:00:00", "2024-03-10 02:30:00Z"]
    )
    assert evaluate_column_function(spark, parse_timestamp, expected) == expected
