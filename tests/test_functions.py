from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import parse_timestamp, make_df, settings
from tillhouse.functions import identifiers, money, payloads, times


def evaluate(spark, data_type, inputs, expression):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression).collect()]


def assert_cases(spark, data_type, cases, expression):
    assert dict(zip(cases, evaluate(spark, data_type, cases, expression))) == cases


def test_round_to_second_rounds_half_up_regardless_of_time_zone(spark):
    cases = {
        "2025-10-03 23:59:59.5": parse_timestamp("2025-10-04 00:00:00"),
        "2025-10-03 23:59:59.499999": parse_timestamp("2025-10-03 23:59:59"),
        "2025-03-09 02:30:00.75": parse_timestamp("2025-03-09 02:30:01"),
        "1969-12-31 23:59:58.5": parse_timestamp("1969-12-31 23:59:59"),
        None: None,
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_cases(
            spark, "timestamp_ntz", cases, F.expr(times.round_to_second_sql("x"))
        )


def test_parse_time_accepts_only_valid_timestamps_in_expected_format(spark):
    invalid = [
        "",
        "soon",
        "2025-11-31 10:00:00",
        "2026-01-04 24:00:00",
        "2026-01-04 23:59:60",
        "2026-01-04",
    ]
    invalid += [
        "2026-01-04T10:00:00",
        "2026-01-04 10:00:00\n",
        "2026-01-04 10:00:00Z",
        "0000-01-01 00:00:00",
    ]
    cases = dict.fromkeys(invalid) | {
        "2024-02-29 10:00:00.25": parse_timestamp("2024-02-29 10:00:00.25")
    }
    assert_cases(spark, "string", cases, times.parse_time("x"))


def test_elapsed_time_ignores_dst_transitions(spark):
    start = times.time_literal(parse_timestamp("2025-11-01 12:00:00"))
    ends = ["2025-11-02 11:59:59.999999", "2025-11-02 12:00:00"]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        seconds = evaluate(
            spark, "timestamp_ntz", ends, times.seconds_between(start, "x")
        )
        days = evaluate(
            spark,
            "timestamp_ntz",
            ends,
            times.whole_periods_between(start, "x", timedelta(days=1)),
        )
    assert seconds == [Decimal("86399.999999"), 86400]
    assert days == [0, 1]


def test_ceil_to_date_rounds_up_except_at_midnight(spark):
    cases = {
        "2025-10-03 00:00:00": date(2025, 10, 3),
        "2025-10-03 00:00:00.000001": date(2025, 10, 4),
    }
    assert_cases(spark, "timestamp_ntz", cases, times.ceil_to_date("x"))


def test_as_money_rounds_half_away_from_zero_and_overflows_to_null(spark):
    cases = {
        "0.125": Decimal("0.13"),
        "-0.125": Decimal("-0.13"),
        "99999999.995": None,
        "n/a": None,
    }
    assert_cases(spark, "string", cases, money.as_money(F.col("x")))


def test_parse_decimal_handles_extreme_exponents(spark):
    invalid = [
        "1e2147483647",
        "-1E+999999999",
        "1e99999999999999999999",
        "1e２１４７４８３６４７",
        "xe-2147483647",
        "e",
    ]
    cases = dict.fromkeys(invalid) | dict.fromkeys(
        ["1e-2147483647", " -9E-999999999 ", "0.0e2147483647"], 0
    )
    cases |= {
        "1.5e2": 150,
        "5e-3": Decimal("0.01"),
        f"0.{'0' * 99}25e100": Decimal("2.50"),
    }
    assert_cases(spark, "string", cases, money.parse_decimal(F.col("x")))


def test_user_id_pattern_requires_exactly_twelve_ascii_digits(spark):
    cases = {
        "123456789012": True,
        "123456789012\n": False,
        "12345678901": False,
        "１２３４５６７８９０１２": False,
    }
    assert_cases(
        spark,
        "string",
        cases,
        identifiers.matches_pattern(F.col("x"), identifiers.USER_ID_PATTERN),
    )


# Synthetic examples of malformed JSON.
INVALID_JSON = [
    "",
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1}]',
    "{'a': 1}",
]
INVALID_JSON += ['{"a": NaN}', '{"a": "raw\ttab"}', None, "{1.50: 1}", '{"a": 01.50}']
INVALID_JSON += [
    '{"a": 1},{"__end_of_payload":""}] junk',
    '1,""] junk',
    '1,"__end_of_payload"] junk',
]
NON_OBJECT_JSON = ["null", "17", '"text"', "[]", '[{"a": 1}]']


def test_json_validation_requires_a_single_complete_value(spark):
    objects = dict.fromkeys(["{}", ' {"a": {"b": "}"}}\n'], True)
    invalid = dict.fromkeys(INVALID_JSON, False)
    assert_cases(
        spark,
        "string",
        objects | invalid | dict.fromkeys(NON_OBJECT_JSON, False),
        payloads.is_json_object("x"),
    )
    assert_cases(
        spark,
        "string",
        objects | invalid | dict.fromkeys(NON_OBJECT_JSON, True),
        payloads.is_json_value("x"),
    )


def test_payload_fields_are_parsed_independently(spark):
    cases = dict.fromkeys(INVALID_JSON + NON_OBJECT_JSON, (None, None, None)) | {
        '{"a": 3, "n": 2, "m": 59.96999999999999}': ("3", 2, Decimal("59.97")),
        '{"a": "it\'s \\u00e9", "n": "n/a", "m": 2.675}': (
            "it's é",
            None,
            Decimal("2.68"),
        ),
        '{"a": "", "n": 2.5, "m": 1e12}': ("", None, None),
        '{"a": "null", "n": null, "m": 1e-2}': ("null", None, Decimal("0.01")),
        '{"a": 2.10, "n": 1e2, "m": 1.00499999999999999999}': (
            "2.10",
            None,
            Decimal("1.00"),
        ),
        '{"a": "~#, 2.10, \\" 1.50]", "n": -0, "m": -1.50}': (
            '~#, 2.10, " 1.50]',
            0,
            Decimal("-1.50"),
        ),
        '{"a": [1.50, "1.50", {"b": 1e400}], "m": 1e-2147483647}': (
            '[1.50,"1.50",{"b":1e400}]',
            None,
            0,
        ),
        '{"A": "other case", "nested": {"a": "deeper", "n": 1}, "n": 3000000000}': (
            None,
            None,
            None,
        ),
    }
    df = make_df(spark, "x string", [(text,) for text in cases])
    actual = payloads.with_payload(
        df, {"a": "string", "n": "int", "m": money.MONEY}, "x"
    ).collect()
    assert {text: tuple(fields) for text, *fields in actual} == cases


def test_parse_json_array_keeps_invalid_elements_as_null(spark):
    cases = {
        '[{"n": 1}, 5, null, {"n": "x"}, {"n": 2}]': [1, None, None, None, 2],
        "[]": [],
        '{"n": 1}': None,
    }
    cases |= dict.fromkeys(
        ['[{"n": 1}] junk', '[{"n": 1}],[""]] junk', '"[]"', '""', "null", None]
    )
    cases |= {'["{\\"n\\": 1}", {"n": 2}]': [None, 2]}
    assert_cases(
        spark, "string", cases, payloads.parse_json_array("x", {"n": "int"})["n"]
    )
