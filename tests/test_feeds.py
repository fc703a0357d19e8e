"""Tests for feed response parsing, the connector and the feed jobs. All bodies, URLs and credentials are fake."""

import base64
import io
import json
import urllib.error
import urllib.request
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from meterlab.jobs.feeds import (
    fetch_snapshot,
    land_responses,
    merge_responses,
    refresh_profile,
)
from meterlab.sources.feeds import (
    Credentials,
    FeedError,
    explode_feed_records,
    http_transport,
    parse_envelopes,
    read_envelope,
    read_feed,
    read_response_files,
    validate_responses,
)
from tests.helpers import START, assert_same_rows, make_df, stored

EXPECTED_VERDICTS = {
    '{"data": []}': "ok",
    ' {"n": 1,\n "data": [{"Date": 1, "Date": 2}, {}], "_seal": 5} ': "ok",
    '{"data": [1, null, "", []]}': "ok",
    "": "bad_json",
    " ": "bad_json",
    None: "bad_json",
    "<html></html>": "bad_json",
    '{"data": [{"Date": "1': "bad_json",
    '{"data": []} x': "bad_json",
    '{"data": []}]': "bad_json",
    '{"data": []}, {"data": []}': "bad_json",
    '{"data": []}{"data": []}': "bad_json",
    '{"data": [{},]}': "bad_json",
    '{"data": [{1: 2}]}': "bad_json",
    '{"data": [1., -, +1]}': "bad_json",
    "{'data': []}": "bad_json",
    '{"data": [{"Reading": NaN}]}': "bad_json",
    '{"data": [{"Reading": 012}]}': "bad_json",
    '{"data": [], "other": tru}': "bad_json",
    '[{"data": []}]': "no_data",
    '{"Data": []}': "no_data",
    '{"data": null}': "no_data",
    '{"data": "[]"}': "no_data",
    '{"data": ""}': "no_data",
    '{"data": {"Date": "1"}}': "no_data",
    '"{\\"data\\": []}"': "no_data",
    "null": "no_data",
    "7": "no_data",
}


def make_responses(spark, *bodies, status=200, days=None):
    rows = [
        (
            index,
            "https://site.invalid",
            START + timedelta(days=days[index] if days else index),
            status,
            body,
        )
        for index, body in enumerate(bodies)
    ]
    return make_df(spark, rows, "feed_responses")


def make_envelope(*readings):
    fields = ("Home Number", "Time", "Reading")
    return json.dumps(
        {
            "data": [
                dict(zip(fields, reading), Date="06/03/2023") for reading in readings
            ]
        }
    )


def test_parse_envelopes_assigns_expected_verdicts(spark):
    parsed = parse_envelopes(make_responses(spark, *EXPECTED_VERDICTS)).collect()
    assert {row.body: row.verdict for row in parsed} == EXPECTED_VERDICTS
    assert [row.n_records for row in parsed] == [0, 2, 4] + [None] * (
        len(EXPECTED_VERDICTS) - 3
    )
    for status in (None, 503):
        assert (
            parse_envelopes(make_responses(spark, make_envelope(), status=status))
            .first()
            .verdict
            == "bad_status"
        )


@pytest.mark.parametrize(
    "strays", [[], ["3", "null", '"{\\"Reading\\": 1}"', '[{"Reading": 1}]']]
)
def test_values_preserve_raw_json_text(spark, strays):
    record = """{"Status": " a\\u00e9\\"Reading\\": 1} ", "Reading": 12345678.50, "Temperature" : -1e-3 ,
                 "Humidity": true, "Date": {"d": [1]}, "Time": null, "home number": "wrong case"}"""
    body = '{"data": [' + ", ".join([record, *strays]) + "]}"
    first, *others = explode_feed_records(
        parse_envelopes(make_responses(spark, body)), ["response_id"]
    ).collect()
    assert first[1:] == (
        0,
        None,
        '{"d":[1]}',
        None,
        "12345678.50",
        "-1e-3",
        "true",
        ' aé"Reading": 1} ',
    )
    assert [row[1:] for row in others] == [
        (record_no, *[None] * 7) for record_no in range(1, len(strays) + 1)
    ]


def test_numbers_preserve_raw_text_when_nested_or_under_escaped_keys(spark):
    expected_by_body = {
        '{"data": [{"Reading": {"Reading": 5}}]}': ['{"Reading":5}'],
        '{"data": [{"Reading": [12345678.5, "2.50", -0.0]}]}': [
            '[12345678.5,"2.50",-0.0]'
        ],
        '{"data": [{"Re\\u0061ding": 12345678.5}]}': ["12345678.5"],
        '{"a":1,"a":2,"data":["{\\"Reading\\":\\"7\\"}",1]}': [None, None],
        '{"note": "'
        + "\\\\ 1, " * 100_000
        + '", "data": [{"Reading": 1E+2}]}': ["1E+2"],
    }
    records = sorted(
        explode_feed_records(
            parse_envelopes(make_responses(spark, *expected_by_body))
        ).collect()
    )
    assert [row.reading_raw for row in records] == sum(expected_by_body.values(), [])


def test_read_envelope_reads_in_path_order_and_raises_on_invalid_file(spark, tmp_path):
    (tmp_path / "b.json").write_text(make_envelope(("B", "1:00", 3)))
    (tmp_path / "a.json").write_text(
        make_envelope(("A", "2:00", 1), ("A", "1:00", 2)).replace(",", ",\n")
    )
    assert [
        row.reading_raw for row in sorted(read_envelope(spark, str(tmp_path)).collect())
    ] == ["1", "2", "3"]
    (tmp_path / "c.json").write_text(
        make_envelope(("C", "1:00", 4)).replace("data", "rows")
    )
    with pytest.raises(FeedError, match="c.json was rejected: no_data"):
        read_envelope(spark, str(tmp_path))
    assert (
        read_envelope(spark, [str(tmp_path / "c.json")], key="rows").first().home_raw
        == "C"
    )


def test_connector_uses_configured_credentials_and_timeout(spark, monkeypatch):
    monkeypatch.setenv("METERLAB_FEED_USER", "meter")
    monkeypatch.setenv("METERLAB_FEED_PASSWORD", "not-a-secret")

    def echo_transport(feed, headers, timeout):
        return 200, json.dumps(
            {
                "data": [
                    {
                        "Home Number": feed["feed_url"],
                        "Status": headers["Authorization"],
                        "Time": timeout,
                    }
                ]
            }
        )

    records = sorted(
        read_feed(
            spark,
            ["https://b.invalid", "https://a.invalid", "https://b.invalid"],
            transport=echo_transport,
        ).collect()
    )
    auth_header = "Basic " + base64.b64encode(b"meter:not-a-secret").decode()
    assert [(row.home_raw, row.status, row.time_raw) for row in records] == [
        (f"https://{site}.invalid", auth_header, "30") for site in "ab"
    ]
    assert "not-a-secret" not in repr(Credentials.configured(spark))
    with pytest.raises(FeedError, match="bad_status. Status 401: .*Key expired"):
        read_feed(
            spark,
            ["https://a.invalid"],
            transport=lambda *_: (401, '{"data": [], "error": "Key expired"}'),
        )


def test_http_error_preserves_response_body(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 503, "busy", {}, io.BytesIO(" Später, bitte\n".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_transport({"feed_url": "https://a.invalid"}, {}, 1) == (
        503,
        " Später, bitte\n",
    )


def test_failing_feed_does_not_affect_other_feeds(spark, tmp_path):
    (tmp_path / "good.json").write_text(make_envelope(("A", "1:00", 1)))
    (tmp_path / "broken.json").write_text("<html>")
    urls = [
        (tmp_path / name).as_uri()
        for name in ("good.json", "broken.json", "missing.json")
    ]
    snapshot, _ = fetch_snapshot(
        make_df(spark, [(url,) for url in urls], "feed_url STRING"), f"{tmp_path}/out"
    )
    assert [(row.feed_url, row.home_raw) for row in snapshot.collect()] == [
        (urls[0], "A")
    ]
    assert stored(tmp_path / "out/failed_feeds", "feed_url", "verdict") == [
        (urls[1], "bad_json"),
        (urls[2], "bad_status"),
    ]


def test_reingesting_directory_adds_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "1.json").write_text(make_envelope(("A", "1:00", 1), ("A", "1:00", 1)))
    (input_dir / "2.json").write_text("cut sho")
    land_responses(
        validate_responses(read_response_files(spark, str(input_dir))), str(output_dir)
    )
    (input_dir / "3.json").write_text(make_envelope(("A", "2:00", 2)))
    landing_df = land_responses(
        validate_responses(read_response_files(spark, str(input_dir))), str(output_dir)
    )
    assert sorted(row.reading_raw for row in landing_df.collect()) == ["1", "1", "2"]
    assert stored(output_dir / "quarantine", "body", "verdict") == [
        ("cut sho", "bad_json")
    ]


def test_merge_keeps_latest_correction_regardless_of_load_order(spark, tmp_path):
    responses = make_responses(
        spark,
        make_envelope(
            ("A", "1:00", 1), ("A", "2:00", 2), (None, "1:00", 9), ("A", "late", 9)
        ),
        make_envelope(("A", "2:00", 7), ("A", "2:00", None)),
        make_envelope(("A", "2:00", 5), ("A", "3:00", 3)),
        days=[0, 2, 1],
    )
    full_load_df = merge_responses(responses, f"{tmp_path}/once")
    for response_id in (1, 0, 2, 0):
        incremental_df = merge_responses(
            responses.where(col("response_id") == response_id), f"{tmp_path}/pieces"
        )
    assert_same_rows(incremental_df, full_load_df)
    assert [
        (row.ts.hour, row.reading, row.first_fetched_at.day, row.last_fetched_at.day)
        for row in sorted(full_load_df.collect())
    ] == [
        (1, 1, 6, 6),
        (2, None, 6, 8),
        (3, 3, 7, 7),
    ]
    assert stored(tmp_path / "once/quarantine", "record_no", "reason") == [
        (2, "no_home"),
        (3, "bad_timestamp"),
    ]


def test_profile_uses_latest_valid_response_and_reports_failed_feeds(spark, tmp_path):
    responses = make_responses(
        spark,
        make_envelope(("A", "1:00", 1), ("A", "2:00", 9)),
        make_envelope(("A", "1:00", 1), ("A", "2:00", 3)),
        "",
    )
    failed_responses = make_df(
        spark, [(9, "https://dead.invalid", START, 500, None)], "feed_responses"
    )
    profile = refresh_profile(
        responses.union(failed_responses), str(tmp_path), datetime(2024, 1, 1)
    )
    assert [row.daily_consumption for row in profile.collect()] == [2]
    assert stored(tmp_path / "failed_feeds", "feed_url", "verdict") == [
        ("https://dead.invalid", "bad_status")
    ]
