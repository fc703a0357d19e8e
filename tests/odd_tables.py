"""Synthetic test tables for a small meter fleet, with deliberately corrupt values and heavy skew towards one home."""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from meterlab.operators.features import LINEAR_FEATURES
from meterlab.schemas import FEED_FIELD_TO_COLUMN, TABLE_SCHEMAS
from tests.helpers import START, make_arrow_table

HOME_SIZES = {
    "HALL": 420,
    "a/b=1%": 130,
    "Unknown": 60,
    None: 70,
    "": 90,
    " a/b=1%": 30,
    "Åby's": 80,
    "one": 1,
    "dead": 80,
}
EDGE_CASE_NUMBERS = (
    None,
    "",
    "N/A",
    "NaN",
    "inf",
    "25f",
    "1e999",
    "12 kWh",
    "-3",
    "999999",
    "１２",
    " 7. ",
    "1,234.5",
)
BAD_DATES = (
    None,
    "",
    "31/02/2023",
    "17/05",
    "2023-03-04",
    "03/14/2023",
    " 9-MAR-23 ",
    "2023-14-03",
)
BAD_TIMES = (None, "", "24:00", "noon", "12:00 am", "0:30 PM")
STATUSES = (None, "Error", "Disconnected", "Power Failure", "error", "Error ")


def write_tables(output_dir, empty=False):
    """Write every input table to ``output_dir`` as Parquet. If ``empty`` is set, write the schemas with no rows."""
    rng = random.Random(7)
    readings = _generate_readings(rng)
    raw_readings = [_to_raw_reading(rng, reading) for reading in readings]
    home_ids = [home_id for home_id in HOME_SIZES if home_id is not None]
    rows_by_table = {
        "meter_readings": [*readings, (-1, "HALL", None, 1.0, 1.0, 1.0, "OK")],
        "raw_readings": raw_readings,
        "feed_responses": _make_responses(raw_readings),
        "home_regions": [
            ("HALL", "Hills"),
            ("a/b=1%", "Plains"),
            ("", None),
            ("dead", "Plains"),
            ("absent", "Coast"),
        ],
        "home_requests": [
            (home_id, name)
            for home_id in [*home_ids[:-3], "HALL", None, "hall", "dead"]
            for name in ("daily", "forest", "x")
        ],
        "forest_settings": [
            ("HALL", 100, None, 5, 2, "sqrt", None),
            ("absent", 300, 10, 10, 4, "log2", 0.7),
        ],
        "deployed_linear": [
            _generate_linear_model(rng, home_id) for home_id in home_ids[:-2]
        ]
        + [("dead", [], [], 0.5)],
        "deployed_trees": [
            _generate_tree(rng, home_id, tree_id)
            for home_id in home_ids[:4]
            for tree_id in range(3)
        ]
        + [_generate_tree(rng, "dead", 0)],
    }
    for table in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table([] if empty else rows_by_table[table], table),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def _maybe_inject_edge_case(rng, probability, edge_cases, value):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _generate_readings(rng):
    rows = []
    for home_id, n_readings in HOME_SIZES.items():
        ts, cumulative_kwh = START, rng.uniform(100, 5000)
        for index in range(n_readings):
            ts += timedelta(minutes=rng.choice((0, 45, 60, 60, 180)))
            is_idle = index < 14 or 200 <= index < 300
            cumulative_kwh += 0 if is_idle else rng.random()
            values = [
                round(cumulative_kwh, 3),
                round(rng.gauss(8, 9), 1),
                float(rng.randrange(30, 90)),
            ]
            values = [
                _maybe_inject_edge_case(
                    rng, 0.06, (None, float("nan"), float("inf"), 0.0), value
                )
                for value in values
            ]
            if (
                home_id == "dead"
                or 60 <= index < 190
                and home_id == "HALL"
                or index < 3
            ):
                values[1] = values[2] = None
            values[0] = (
                None
                if home_id == "dead"
                else round(cumulative_kwh, 3) if is_idle else values[0]
            )
            arrival_ts = ts + timedelta(
                hours=_maybe_inject_edge_case(rng, 0.05, (5, 300), 0)
            )
            rows.append(
                (
                    arrival_ts,
                    home_id,
                    ts,
                    *values,
                    _maybe_inject_edge_case(rng, 0.1, STATUSES, "OK"),
                )
            )
    rows.sort(key=lambda row: row[0])
    return [(1000 * index, *row[1:]) for index, row in enumerate(rows)]


def _to_raw_reading(rng, reading):
    row_id, home_id, ts, *values, status = reading
    date = _maybe_inject_edge_case(rng, 0.04, BAD_DATES, f"{ts:%d/%m/%Y}")
    time = _maybe_inject_edge_case(rng, 0.04, BAD_TIMES, f"{ts:%H:%M:%S}")
    raw_values = [
        (
            None
            if value is None
            else _maybe_inject_edge_case(rng, 0.05, EDGE_CASE_NUMBERS, str(value))
        )
        for value in values
    ]
    return (row_id, home_id, date, time, *raw_values, status)


def _make_responses(records):
    bodies = [
        json.dumps(
            {
                "data": [
                    dict(zip(FEED_FIELD_TO_COLUMN, record[1:]))
                    for record in records[feed_id:size:2]
                ]
            }
        )
        for size in (200, 500)
        for feed_id in (0, 1)
    ]
    bodies += [
        '{"data": [1, null, {"Reading": 2.5}]}',
        "<html>",
        None,
        '{"data": []}',
        '{"Data": []}',
        bodies[0][:-9],
    ]
    feed_ids = [0, 1, 0, 1, 2, 1, 3, 4, 3, 2]
    return [
        (
            index,
            f"https://feed-{feed_id}.invalid",
            START + timedelta(days=index // 3),
            None if body is None else 200,
            body,
        )
        for index, (feed_id, body) in enumerate(zip(feed_ids, bodies))
    ]


def _generate_linear_model(rng, home_id):
    feature_names = rng.sample([*LINEAR_FEATURES, "unheard_of", "past_diff_1"], 12)
    return (
        home_id,
        feature_names,
        [rng.uniform(-0.1, 0.1) for _ in feature_names],
        rng.random(),
    )


def _generate_tree(rng, home_id, tree_id):
    nodes = []

    def add_subtree(depth):
        node_index = len(nodes)
        nodes.append({"value": rng.random()})
        if depth:
            split = {
                "feature": rng.randrange(4),
                "threshold": rng.uniform(-0.2, 1),
                "gain": rng.choice((0, rng.random())),
            }
            nodes[node_index] |= split | {
                "left": add_subtree(depth - 1),
                "right": add_subtree(depth - 1),
            }
        return node_index

    add_subtree(2 * tree_id)
    return (
        home_id,
        tree_id,
        ["rolling_mean_7", "unheard_of", "lag_1", "is_weekday", "month"],
        nodes,
    )
