"""Tests for parsing timestamps and numbers from strings. The malformed values are synthetic."""

import math
import random
import re
from datetime import datetime

import pytest

from meterlab.operators import conform, first_number, parse_timestamps, strict_number
from meterlab.operators.parsing import MONTHS
from tests.helpers import make_df

FALLBACK_TIMESTAMP = datetime(2024, 2, 1)


def collect_parsed_timestamps(spark, pairs, **options):
    df = make_df(
        spark,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "n INT, date_raw STRING, time_raw STRING",
    )
    return [
        (row.ts, row.ts_source)
        for row in sorted(parse_timestamps(df, FALLBACK_TIMESTAMP, **options).collect())
    ]


def collect_parsed_numbers(spark, texts, parse_expr):
    return [
        row[1]
        for row in sorted(
            make_df(spark, list(enumerate(texts)), "n INT, text STRING")
            .select("n", parse_expr)
            .collect()
        )
    ]


def reference_parse_timestamp(date, time):
    date_match = re.fullmatch(
        r"(\d+)([-/. ])(\d{1,2}|[a-z]+)\2(\d+)", date.strip(" ").lower(), re.ASCII
    )
    try:
        first, _, middle, last = date_match.groups()
        if len(first) == 4 and len(last) <= 2:
            year, day, month = int(first), int(middle), int(last)
        elif len(first) <= 2 and len(last) in (2, 4):
            matching_months = [
                number
                for number, name in enumerate(MONTHS, 1)
                if middle in (name, name[:3])
            ]
            year, day, month = (
                int(last) + 2000 * (len(last) == 2),
                int(first),
                matching_months[0] if matching_months else int(middle),
            )
        else:
            return FALLBACK_TIMESTAMP, "fallback"
        midnight = datetime(year, *((day, month) if month > 12 else (month, day)))
    except (AttributeError, ValueError):
        return FALLBACK_TIMESTAMP, "fallback"
    time_match = re.fullmatch(
        r"(\d\d?):([0-5]\d)(?::([0-5]\d))?(?: ?([ap])m)?",
        time.strip(" ").lower() or "0:00",
        re.ASCII,
    )
    if not time_match or int(time_match[1]) not in (
        range(1, 13) if time_match[4] else range(24)
    ):
        return midnight, "date"
    hour = (
        int(time_match[1]) % 12 + 12 * (time_match[4] == "p")
        if time_match[4]
        else int(time_match[1])
    )
    return (
        midnight.replace(
            hour=hour, minute=int(time_match[2]), second=int(time_match[3] or 0)
        ),
        "full",
    )


def test_dates_parse_day_first_with_month_first_fallback(spark):
    cases = {
        ("03/04/2024", "2:30 PM"): (datetime(2024, 4, 3, 14, 30), "full"),
        ("01/13/2024", "12:00:05am"): (datetime(2024, 1, 13, 0, 0, 5), "full"),
        ("2024-03-04", ""): (datetime(2024, 4, 3), "full"),
        ("2024-03-14", " 9:30 "): (datetime(2024, 3, 14, 9, 30), "full"),
        (" 3 APRIL 23 ", None): (datetime(2023, 4, 3), "date"),
        ("12.03.2023", "02:30"): (datetime(2023, 3, 12, 2, 30), "full"),
        ("31/02/2024", "10:00"): (FALLBACK_TIMESTAMP, "fallback"),
        ("03/04/2024\n", "10:00"): (FALLBACK_TIMESTAMP, "fallback"),
        (None, None): (FALLBACK_TIMESTAMP, "fallback"),
    }
    assert collect_parsed_timestamps(spark, cases) == list(cases.values())


def test_options_enforce_iso_order_and_disable_date_only_fallback(spark):
    pairs = [
        ("2024-03-04", "1:00"),
        ("2024-14-03", "1:00"),
        ("01/13/2024", "1:00"),
        ("03/04/2024", "25:00"),
    ]
    assert [
        ts
        for ts, _ in collect_parsed_timestamps(
            spark, pairs, iso_dates=True, date_only=False
        )
    ] == [
        datetime(2024, 3, 4, 1),
        FALLBACK_TIMESTAMP,
        datetime(2024, 1, 13, 1),
        FALLBACK_TIMESTAMP,
    ]


def test_random_timestamps_match_reference_parser(spark):
    rng = random.Random(1)
    date_tokens = [
        "1",
        "02",
        "12",
        "13",
        "29",
        "31",
        "0",
        "2024",
        "2023",
        "0000",
        "123",
        "Feb",
        "mAy",
        "sept",
        "June",
        "",
        "１",
    ]
    pairs = []
    for _ in range(4000):
        separator = rng.choice("//--.. _")
        date = (
            rng.choice(date_tokens[:9])
            + separator
            + rng.choice(date_tokens)
            + rng.choice([separator] * 9 + ["/"])
            + rng.choice(date_tokens[:11])
        )
        time_parts = [
            rng.choice(["0", "7", "09", "12", "13", "23", "24"]),
            *rng.choices(["00", "07", "59", "60", "5"], k=rng.randrange(4)),
        ]
        pairs.append(
            (
                rng.choice(["", " "]) + date,
                ":".join(time_parts)
                + rng.choice(["", "", " ", "am", " PM", "  pm", "p"]),
            )
        )
    assert collect_parsed_timestamps(spark, pairs) == [
        reference_parse_timestamp(*pair) for pair in pairs
    ]


def test_first_number_and_strict_number_handle_edge_cases(spark):
    texts = [
        "12.5 kWh",
        "-5.2",
        "1,234.5",
        ".5",
        "1e3",
        "N/A",
        "25f",
        " 7. ",
        "0x1p3",
        "\t4",
        "NaN",
        "1e999",
        "9" * 400,
        None,
    ]
    assert collect_parsed_numbers(spark, texts, first_number("text")) == [
        12.5,
        5.2,
        1,
        5,
        1,
        None,
        25,
        7,
        0,
        4,
        None,
        1,
        None,
        None,
    ]
    assert collect_parsed_numbers(spark, texts, strict_number("text")) == [
        None,
        -5.2,
        None,
        0.5,
        1000,
        None,
        None,
        7,
        *[None] * 6,
    ]
    assert collect_parsed_numbers(
        spark, ["-5.2 C", "- 5", "a-3-4", "−3"], first_number("text", signed=True)
    ) == [-5.2, 5, -3, 3]


def test_random_numbers_match_regex_reference(spark):
    rng = random.Random(2)
    tokens = [
        "1",
        "25",
        "0",
        "7",
        ".",
        ".",
        "-",
        "+",
        "e",
        "E",
        " ",
        "\t",
        "\n",
        "f",
        "d",
        "x",
        "p",
        ",",
        "５",
        "\x7f",
        "Infinity",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(6000)]

    def parse_finite_float(match):
        return float(match[0]) if match and math.isfinite(float(match[0])) else None

    expected_strict = [
        parse_finite_float(
            re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII)
        )
        for text in texts
    ]
    assert (
        collect_parsed_numbers(spark, texts, strict_number("text")) == expected_strict
    )
    assert collect_parsed_numbers(spark, texts, first_number("text")) == [
        parse_finite_float(re.search(r"[0-9]+(\.[0-9]+)?", text)) for text in texts
    ]


def test_conform_renames_source_columns_and_adds_optional_columns(spark):
    df = make_df(
        spark,
        [("H1", "1/2/23", "9:00", 5)],
        "`Home Number` STRING, Date STRING, Time STRING, Reading INT",
    )
    row = conform(df).first()
    assert (row.home_id, row.reading_raw, row.temperature_raw, row.status) == (
        "H1",
        "5",
        None,
        None,
    )
    with pytest.raises(ValueError, match="reading_raw"):
        conform(df.drop("Reading"))
