"""Table-driven tests for the column expressions. The malformed strings are synthetic."""

import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.fingerprints import portable_fingerprint, row_fingerprint
from tallyhouse.functions.geo import great_circle_km
from tallyhouse.functions.json_exact import may_have_fraction
from tallyhouse.functions.json_text import is_json_object
from tallyhouse.functions.lists import (
    format_array,
    joined_equals_ignore_case,
    first_element,
    joined,
    array_contains_ignore_case,
)
from tallyhouse.functions.schedules import (
    covered_minutes,
    to_weekly_intervals,
    weekday_code,
)
from tallyhouse.functions.text import (
    split_csv_fields,
    csv_value,
    fold_name,
    parse_strict_integer,
)
from tallyhouse.functions.times import (
    hour_start,
    format_year_month,
    utc_second,
    wall_clock_time,
)


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases, data_type="string"):
        pairs = list(cases.items()) if isinstance(cases, dict) else cases
        df = spark.createDataFrame(
            [(value,) for value, _ in pairs], f"given {data_type}"
        )
        results = [row[0] for row in df.select(column_fn(F.col("given"))).collect()]
        assert [(value, result) for (value, _), result in zip(pairs, results)] == pairs

    return assert_cases


def test_wall_clock_time(check):
    valid = {
        "7/4/2024 9:05": datetime(2024, 7, 4, 9, 5),
        "07/04/2024 09:05": datetime(2024, 7, 4, 9, 5),
        "2/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2/29/2023 1:00",
        "13/1/2024 1:00",
        "0/1/2024 1:00",
        "1/1/2024 24:00",
        "",
        None,
    ]
    invalid += [
        "1/1/2024 1:60",
        "1/1/2024 1:5",
        "1/1/24 1:05",
        "1/1/2024",
        "1/1/2024 1:05:00",
    ]
    invalid += [
        " 1/1/2024 1:05",
        "1/1/2024 1:05\n",
        "١/1/2024 1:05",
        "2024-01-01 01:05",
    ]
    check(wall_clock_time, valid | dict.fromkeys(invalid))


def test_hour_and_month_ignore_dst_gap(check):
    dst_gap_time = "3/10/2024 2:30"
    check(
        lambda text: hour_start(wall_clock_time(text)),
        {dst_gap_time: datetime(2024, 3, 10, 2)},
    )
    check(
        lambda text: format_year_month(wall_clock_time(text)),
        {dst_gap_time: "2024-03", "": None},
    )


def test_utc_second(check):
    invalid = [
        "2024-03-09T17:05:60Z",
        "2024-02-30T00:00:00Z",
        "2024-03-09T17:05:00",
        "",
        None,
    ]
    valid = {"2024-03-09T17:05:00Z": datetime(2024, 3, 9, 17, 5)}
    check(utc_second, valid | dict.fromkeys(invalid))


def test_weekday_code(check):
    valid = {
        "Monday,Friday": "MtwrFsu",
        "Thursday/Sunday": "mtwRfsU",
        "Sunday,Sunday": "mtwrfsU",
    }
    check(weekday_code, valid | dict.fromkeys(["monday", "Mon", "", None], "mtwrfsu"))


def test_covered_minutes(check):
    cases = [
        ([("Monday", "08:00", "10:00"), ("Monday", "09:00", "11:00")], 180),
        ([("Sunday", "23:00", "01:00"), ("Monday", "00:30", "02:00")], 180),
        ([("Friday", "00:00", "24:00"), ("Friday", "12:00", "12:00")], 1440),
        ([("friday", "08:00", "10:00"), ("Friday", "8:00", "10:00"), None], 0),
        (None, 0),
    ]
    schedule_type = "array<struct<day:string,from_time:string,to_time:string>>"
    check(
        lambda schedule: covered_minutes(to_weekly_intervals(schedule)),
        cases,
        schedule_type,
    )


def test_array_to_string_conversions(check):
    def build_strings(values):
        return F.struct(joined(values), format_array(values), first_element(values))

    cases = [(["a", None, "b"], ("a,b", "[a,null,b]", "a")), ([], ("", "[]", None))]
    check(build_strings, [*cases, (None, ("", "", None))], "array<string>")


def test_case_insensitive_joined_equality_and_membership(check):
    def build_flags(values):
        return F.struct(
            joined_equals_ignore_case(values, "open"),
            array_contains_ignore_case(values, "open"),
        )

    cases = [(["OPEN", None], (True, True)), (["Open", "Closed"], (False, True))]
    cases += [
        (values, (False, False))
        for values in (["open\n"], ["reopen"], [None], [], None)
    ]
    check(build_flags, cases, "array<string>")


def test_is_json_object(check):
    valid = ["{}", ' \n{"a":[1,{"b":null}]}', '{"a":1} trailing', '{"a":1,"a":2}']
    invalid = [
        "",
        " ",
        None,
        "null",
        "5",
        "[{}]",
        "{'a':1}",
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\\x"}',
    ]
    check(is_json_object, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))


def test_fold_name(check):
    check(
        fold_name, {" Old \t MILL ": "old mill", "Café": "café", " ": None, None: None}
    )


def test_parse_strict_integer(check):
    invalid = ["2147483648", "+5", " 5", "5\n", "1.0", "٣", "-", "", None]
    valid = {"007": 7, "-2147483648": -(2**31)}
    check(
        lambda text: parse_strict_integer(text, "int"), valid | dict.fromkeys(invalid)
    )


def test_csv_record_parsing(check):
    valid = {
        "a, b ,": ["a", " b ", None],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', None],
        '"""",,' + "x" * 100_000: ['"', None, "x" * 100_000],
    }
    invalid = ["a,b", "a,b,c,d", 'a,b,"open', 'a,in"side,c', '"closed"then,b,c']
    check(
        lambda line: F.transform(split_csv_fields(line, 3), csv_value),
        valid | dict.fromkeys(invalid),
    )


def test_great_circle_km(check):
    origin = F.struct(F.lit(0.0).alias("latitude"), F.lit(0.0).alias("longitude"))
    cases = {
        (90.0, 0.0): 10_008,
        (0.0, 1.0): 111,
        (float("inf"), 0.0): None,
        (None, 0.0): None,
    }
    position_type = "struct<latitude:double,longitude:double>"
    check(lambda target: F.round(great_circle_km(origin, target)), cases, position_type)


def test_fingerprints_distinguish_nulls_empty_strings_and_column_positions(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a|1:b", "c"),
        ("a", "b|1:c"),
    ]
    df = spark.createDataFrame(
        [*rows, (None, None), ("N", "N")], "`one.x` string, two string"
    )
    fingerprints_df = df.select(
        row_fingerprint(df.columns), portable_fingerprint(df.columns)
    )
    row_hashes, portable_hashes = zip(*fingerprints_df.collect())
    assert len(set(row_hashes)) == len(set(portable_hashes)) == df.count()


def test_portable_fingerprint_is_md5_of_documented_serialization(spark):
    df = spark.createDataFrame(
        [(7, None, -300, "é")], "a bigint, b string, c int, d string"
    )
    [fingerprint] = df.select(portable_fingerprint(df.columns)).first()
    assert fingerprint == hashlib.md5("1:7|N|4:-300|2:é".encode()).hexdigest()


def test_only_json_float_literals_require_exact_parsing(spark):
    with_floats = [
        '{"a":1.5}',
        '{"a": -1e+2 ,"b":1}',
        '{"a":[1,\n2.0E-3\n]}',
        '{"a":[0.1,2]}',
    ]
    without_floats = [
        '{"at":"2024-03-09T17:05:00.123Z"}',
        '{"mac":"0a:1e:3E"}',
        '{"a":15,"b":"1.5"}',
    ]
    df = spark.createDataFrame(
        [(text,) for text in with_floats + without_floats], "text string"
    )
    matched_rows = df.filter(may_have_fraction(df.text)).collect()
    assert [row.text for row in matched_rows] == with_floats
