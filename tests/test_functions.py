"""Tests for column expressions on synthetic edge-case strings."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from hireforge.feeds import HIRES
from hireforge.functions.casts import hired_in, to_date, to_id, cast_to_type
from hireforge.functions.csv_lines import field_count, parse_csv_lines
from hireforge.functions.names import normalize_name
from hireforge.functions.times import timestamp_literal, seconds_between
from hireforge.warehouse import BIGINT, INT
from tests.support.awkward import MALFORMED_LINES, INVALID_IDS
from tests.support.frames import JANUARY, to_multiset, create_df, settings


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    ):
        yield


def results(spark, inputs, expression, column="text"):
    return dict(
        create_df(spark, [(text,) for text in inputs], f"{column} STRING")
        .select(column, expression)
        .collect()
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_to_id_parses_integers_and_returns_null_for_invalid_input(spark):
    expected = {
        "7": 7,
        "007": 7,
        " 7 ": 7,
        "+7": 7,
        "7\t": 7,
        "-7": -7,
        "9999999999": 9999999999,
    }
    expected |= dict.fromkeys(INVALID_IDS)
    assert results(spark, expected, to_id("text")) == expected


@pytest.mark.usefixtures("either_ansi_mode")
@pytest.mark.parametrize("data_type", [INT, BIGINT], ids=["int", "bigint"])
def test_cast_fast_paths_match_try_cast(spark, data_type):
    chars = [*map(chr, range(256)), "\uff17"]
    inputs = [
        template.format(char)
        for char in chars
        for template in ("{}", "{}7", "7{}", "7{}7")
    ]
    inputs += [
        str(sign * 2**bits + offset)
        for sign in (1, -1)
        for bits in (31, 63)
        for offset in (-1, 0, 1)
    ]
    assert results(spark, inputs, cast_to_type("text", data_type)) == results(
        spark, inputs, col("text").try_cast(data_type)
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_to_date_parses_date_prefix_without_time_zone_conversion(spark):
    expected = {
        "2021-12-31T23:59:59Z": date(2021, 12, 31),
        "2021-01-01 00:00:00+09:00": date(2021, 1, 1),
        "\t2021-3-5 ": date(2021, 3, 5),
        "2021-07": date(2021, 7, 1),
        "2021": date(2021, 1, 1),
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "pending",
            "05/03/2021",
            "2021-02-29",
            "44197",
            "+2021-01-01",
            "21-3-5",
        ]
    )
    assert results(spark, expected, to_date("text")) == expected


def test_hired_in_matches_only_leading_year(spark):
    actual = results(
        spark,
        ["2021-05-01", " 2021", "2019-01-01 2021", "05/03/2021"],
        hired_in(2021),
        "datetime",
    )
    assert {text for text, is_match in actual.items() if is_match} == {
        "2021-05-01",
        " 2021",
    }


def test_count_fields_ignores_quoted_delimiters(spark):
    expected = {
        "": 1,
        ",,,,": 5,
        '1,"a,b",3': 3,
        '1,"a\\",b",3': 3,
        '1,"open,to the end': 2,
        '1,5" nail,"x': 3,
    }
    assert results(spark, expected, field_count(col("text"))) == expected


def test_parse_csv_lines_matches_spark_csv_reader(spark, landing):
    # Strip DEL: Spark's CSV reader treats it as content, while our parser treats it as a blank control character.
    path = landing.land(
        JANUARY, *(line.replace("\x7f", "") for line in MALFORMED_LINES)
    )
    expected_df = spark.read.csv(path, HIRES.file_schema)
    lines_df = create_df(spark, [(line,) for line in MALFORMED_LINES], "line STRING")
    assert to_multiset(
        parse_csv_lines(lines_df, HIRES.file_schema).drop("line")
    ) == to_multiset(expected_df)


def test_normalize_name_changes_only_ascii_letters_and_spaces(spark):
    expected = {
        " ANA   Paz ": "ana paz",
        "ÉVA  Paz": "Éva paz",
        "A\tB": "a\tb",
        "  ": "",
        None: None,
    }
    assert results(spark, expected, normalize_name("text")) == expected


@pytest.mark.usefixtures("unfriendly")
def test_timestamps_are_unaffected_by_dst_transition(spark):
    start = datetime(2021, 3, 14, 2, 30)
    end = datetime(2021, 3, 14, 5, 30, 0, 250000, tzinfo=timezone(timedelta(hours=2)))
    timestamps_df = spark.range(1).select(
        timestamp_literal(start).alias("start"), timestamp_literal(end).alias("end")
    )
    assert tuple(
        timestamps_df.select("start", seconds_between("start", "end")).first()
    ) == (start, 3600.25)
