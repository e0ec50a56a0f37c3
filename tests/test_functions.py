from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from playmart.functions import times
from playmart.functions.numbers import floor_div, parse_number, ratio, truncating_div
from playmart.functions.text import device_of, fold
from playmart.schemas import BIGINT, DOUBLE, INT, WHOLE_DECIMAL
from tests.helpers import settings


def apply_to_values(spark, data_type, values, func):
    """Return a dict mapping each value to the result of the column function ``func``."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", func(F.col("value"))).collect())


NUMBERS = {
    INT: {
        **dict.fromkeys(["7", "7.0", "7.", "+7", "007", " 7 ", "0.7e1", "70E-1"], 7),
        **dict.fromkeys(["0", "-0", "0.000", "0e5"], 0),
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ["2147483648", "2.5", "7.0000000000000000000001", "1e-30", "0.1"]
        ),
        **dict.fromkeys(
            ["", "seven", "7 7", "0x7", "7L", "1e", ".", "٧", "1e-999999999"]
        ),
    },
    BIGINT: {
        "9223372036854775807": 2**63 - 1,
        "9.223372036854775807e18": 2**63 - 1,
        "9007199254740993.0": 2**53 + 1,
        **dict.fromkeys(["9223372036854775808", "1e400", "9" * 60]),
    },
    WHOLE_DECIMAL: {
        "1.500000000123E12": Decimal(1500000000123),
        "9" * 18: Decimal("9" * 18),
        **dict.fromkeys(["1e18", "0.5"]),
    },
    DOUBLE: {
        "152.92036": 152.92036,
        "-.5e1": -5.0,
        **dict.fromkeys(["NaN", "Infinity", "inf", "1e999", "1d", "3:41"]),
    },
    DecimalType(5, 2): {"1.25": Decimal("1.25"), "1000": None},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", NUMBERS, ids=lambda kind: kind.simpleString())
def test_parse_number_returns_exact_value_or_null(spark, kind, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = apply_to_values(
            spark, "string", NUMBERS[kind], lambda text: parse_number(text, kind)
        )
    assert actual == NUMBERS[kind]


def test_floor_div_rounds_down_across_bigint_range(spark):
    values = [-(2**63), -11, -10, -1, 0, 9, 10, 2**63 - 1]
    actual = apply_to_values(
        spark, "bigint", values, lambda value: floor_div(value, 10)
    )
    assert actual == {value: value // 10 for value in values}


def test_division_by_zero_returns_null(spark):
    assert apply_to_values(
        spark, "int", [0, 10], lambda v: truncating_div(F.lit(29), v)
    ) == {0: None, 10: 2}
    assert apply_to_values(spark, "int", [0, 4], lambda v: ratio(F.lit(1), v)) == {
        0: None,
        4: 0.25,
    }


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_time_conversions_ignore_session_time_zone(spark, zone):
    # In Los Angeles, the second timestamp falls in a DST gap and the third in a DST overlap.
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999000),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30, 0, 1000),
    ]
    expected = {
        times.datetime_to_ms(t): (t, times.datetime_to_ms(t), t.date(), t.hour)
        for t in timestamps
    }

    def convert_epoch_ms(ms):
        timestamp = times.to_time(ms)
        hour = times.calendar_fields(timestamp)["hour"]
        return F.struct(timestamp, times.to_ms(timestamp), times.to_day(ms), hour)

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert apply_to_values(spark, "bigint", expected, convert_epoch_ms) == expected


def test_out_of_range_timestamp_becomes_null(spark):
    assert apply_to_values(spark, "bigint", [2**62], times.to_time) == {2**62: None}
    assert apply_to_values(spark, "bigint", [-(2**63)], times.to_day) == {
        -(2**63): None
    }


def test_calendar_fields_at_year_boundary(spark):
    def extract_fields(timestamp):
        return F.struct(
            *times.calendar_fields(timestamp).values(), times.week_start(timestamp)
        )

    expected = {
        datetime(2024, 12, 29, 23, 59): (23, 29, 52, 12, 2024, 0, date(2024, 12, 23)),
        datetime(2024, 12, 30): (0, 30, 1, 12, 2024, 1, date(2024, 12, 30)),
        datetime(2021, 1, 2, 5): (5, 2, 53, 1, 2021, 6, date(2020, 12, 28)),
    }
    assert apply_to_values(spark, "timestamp_ntz", expected, extract_fields) == expected


def test_datetime_to_ms_applies_utc_offset():
    assert (
        times.datetime_to_ms(
            datetime(1970, 1, 1, 1, tzinfo=timezone(timedelta(hours=1)))
        )
        == 0
    )


def test_fold_trims_only_ascii_spaces_and_does_not_normalize_unicode(spark):
    expected = {"  ÄB c ": "äb c", "\tA ": "\ta ", "É": "é"}
    assert apply_to_values(spark, "string", expected, fold) == expected


def test_device_is_first_field_in_first_parentheses(spark):
    expected = {
        '"App/1.2 (Phone; System 9) Engine/3 (audio)"': "Phone",
        "App ( Smart TV )": "Smart TV",
        "App (a (b); c)": "a (b",
        **dict.fromkeys(
            [None, "", "App", "App (open", "App () (Phone)", "App ( ; x)"], "unknown"
        ),
    }
    assert apply_to_values(spark, "string", expected, device_of) == expected
