"""Small test tables with many edge cases. All data is synthetic, including the malformed text.

Timestamps are on a half-hour grid or one second off it, so that readings often fall exactly on a
boundary: midnight, a two-hour hold, a 90-minute gap, 24 hours, seven days.
"""

import math
from datetime import datetime, timedelta
from random import Random

from tests.builders import feed_line, march, make_reading

_LOTS = ["A", "a", "A ", "", "É", "Ｚ", "😀", "B", "C", "D", "E", "F", "unlisted", None]
_HEADER = (
    "SystemCodeNumber,LastUpdatedDate,LastUpdatedTime,Occupancy,Capacity,QueueLength,"
    "TrafficConditionNearby,IsSpecialDay,VehicleType"
)
# Batch numbers don't have to start at 1 or be consecutive.
_BATCH_NUMBERS = [-1, 2, 10]
_FIRST_DAY, _DAYS = march(4), 14
_CLOCK_RESET_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23),
    datetime(1500, 3, 1, 8),
]
_EDGE_CASE_STRINGS = {
    "last_updated_date": [None, "30-02-2024", "9-3-2024"],
    "last_updated_time": ["8:0:0", "8:00:60", "8:0:0\n"],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    readings = _generate_readings(rng)
    return {
        "lot_readings": readings,
        "reading_files": _generate_reading_files(rng, readings),
        "feature_lines": _generate_feature_lines(rng),
        "lots": _generate_lots(rng),
        "posted_rates": _generate_rates(rng),
        "price_settings": [
            (1, "default", 2, 10, 5, 50, 1, 0.5, -0.3, 2, 0.1, 10),
            (-2, "falling from outside", -0.25, 60, 5, 50, 4, 0.5, -3, 0, 2, 10),
            (3, "crossed bounds", 1, 10, 20, 8, 1, 1, 1, 1, 1, -4),
            (4, "never at a bound", 0.001, 10, -1e6, 1e6, 0, 0, 0, 0, 0, 0),
            (5, "not a number", 2, 10, 5, 50, 1, 0.5, math.nan, 2, 0.1, 10),
            (6, "infinite", 2, 10, 5, math.inf, 1, 0.5, -0.3, 2, 0.1, 10),
        ],
        "timed_lines": _generate_timed_lines(rng),
        "price_trials": _generate_trials(rng),
    }


def _generate_timestamp(rng: Random) -> datetime:
    seconds = rng.randrange(_DAYS * 48) * 1800 + rng.choice([0, 0, 0, 0, -1, 1])
    return _FIRST_DAY + timedelta(seconds=seconds)


def _generate_arrival(rng: Random, ts: datetime) -> dict:
    received_at = ts + timedelta(hours=rng.choice([0] * 12 + [-1, 1, 6, 30, 200, 300]))
    batch_index = min(
        max((received_at - _FIRST_DAY).days // 5, 0), len(_BATCH_NUMBERS) - 1
    )
    return {"received_at": received_at, "batch_no": _BATCH_NUMBERS[batch_index]}


def _generate_readings(rng: Random) -> list[dict]:
    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.04 else value

    def generate_reading(lot: str | None, ts: datetime) -> dict:
        is_stuck = lot in ("C", "D") and ts.day % 5
        occupancy = 95 if is_stuck else rng.choice([0, 29, 30, 90, 100, 120])
        row = make_reading(
            lot,
            maybe_corrupt(ts, *_CLOCK_RESET_TIMESTAMPS),
            maybe_corrupt(occupancy, None, -900, 65535),
            capacity=maybe_corrupt(100, None, 0, -1, 120),
            queue_length=maybe_corrupt(rng.randrange(3, 9), None, -1),
            traffic_condition_nearby=maybe_corrupt(
                rng.choice(["low", "average", "high"]), None, ""
            ),
            is_special_day=maybe_corrupt(int(ts.day % 4 == 0), None, 2),
            vehicle_type=maybe_corrupt(
                rng.choice(["cycle", "bike", "car", "truck"]), None, "Car"
            ),
            **_generate_arrival(rng, ts),
        )
        for column, edge_cases in _EDGE_CASE_STRINGS.items():
            row[column] = maybe_corrupt(row[column], *edge_cases)
        return row

    rows = [
        generate_reading(rng.choice(_LOTS), _generate_timestamp(rng))
        for _ in range(1100)
    ]
    rows += [generate_reading("HUB", _generate_timestamp(rng)) for _ in range(700)]
    rows += [
        generate_reading("daily", march(day, "02:30"))
        for day in (4, 5, 6, 8, 9, 10, 11, 16)
    ]
    for obs_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows):
        row["obs_id"] = obs_id
    duplicate_row = make_reading(
        "HUB", march(9, "12:00"), 1, obs_id=9000, batch_no=_BATCH_NUMBERS[1]
    )
    rows += rng.choices(rows, k=60) + [duplicate_row] * 500
    rng.shuffle(rows)
    return rows


def _generate_reading_files(rng: Random, readings: list[dict]) -> list[tuple]:
    def to_csv_line(row: dict) -> str:
        return ",".join("" if v is None else f'"{v}"' for v in list(row.values())[1:10])

    valid_csv = "\n".join([_HEADER, *map(to_csv_line, rng.sample(readings, 150))])
    contents = [
        valid_csv,
        valid_csv,
        "\r\n\r\n".join(
            ["\N{BYTE ORDER MARK}", _HEADER, *map(to_csv_line, readings[:20]), ""]
        ),
        'Remark,Occupancy,Occupancy,,"Capacity"\n'
        '"a,""b""\r\n\nc",3.0,x,1,007\nshort\n,-4,,2.5,1e3\n',
        f'Occupancy,occupancy, Capacity\n{"9" * 19},"",+1\n{"9" * 18},1., 2\n1,2,3,4\n',
        'VehicleType\n""\n car \n""""\n',
        _HEADER,
        "\n\n",
        "",
        None,
    ]
    return [
        (file_id, "upload.csv", content) for file_id, content in enumerate(contents)
    ]


def _generate_feature_lines(rng: Random) -> list[tuple]:
    def generate_line(ts: datetime) -> str:
        fields = [
            ts,
            rng.randrange(-5, 200),
            0 if ts.day == 6 else 150,
            3,
            "2.0",
            0,
            0.25,
        ]
        if rng.random() < 0.2:
            bad_values = [
                "",
                "nan",
                "1.5",
                " 1",
                "1,2",
                "9" * 19,
                "٣",
                "1\n",
                "2024-02-30 08:00:00",
            ]
            fields[rng.randrange(len(fields))] = rng.choice(bad_values)
        return ",".join(map(str, fields))

    timestamps = [_generate_timestamp(rng) for _ in range(300)]
    lines = [
        (_generate_arrival(rng, ts)["batch_no"], generate_line(ts))
        for ts in timestamps
        if ts.day != 7
    ]
    first_batch, _, last_batch = _BATCH_NUMBERS
    lines += [
        (first_batch, "1900-01-01 08:00:00,1,2,3,1,0,1"),
        (last_batch, "2024-03-07 08:00:00,1,2,3,1,0,1"),
        (last_batch, "\N{BYTE ORDER MARK}2024-03-30 08:00:00,1,2,3,1,0,1"),
        (last_batch, "2024-03-30 08:00:00,1,2,3,1,0,1\r"),
        (
            last_batch,
            "Timestamp,Occupancy,Capacity,QueueLength,Traffic,IsSpecialDay,VehicleWeight",
        ),
        (last_batch, ""),
        (last_batch, None),
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines + lines[:5])]


def _generate_lots(rng: Random) -> list[tuple]:
    locations = {
        "A": (10, 20),
        "a": (10, 20),
        "A ": (10, 20),
        "HUB": (10.003, 20),
        "": (10.006, 20),
    }
    locations |= {
        "É": (10.003, 20.002),
        "Ｚ": (-52, 180),
        "😀": (-52, -180),
        "B": (-52, -179.999),
    }
    locations |= {
        "C": (90, 0),
        "D": (89.999, 135),
        "E": (math.nan, 0),
        "F": (999, 0),
        "G": (None, 5),
    }
    locations |= {"daily": (-10, -160), "zero": (0.0, 0.0), "minus zero": (-0.0, -0.0)}
    locations |= {f"stack {index}": (10, 20) for index in range(40)}
    locations |= {f"kerb {index}": (5 + rng.random() * 1e-6, 5) for index in range(20)}
    locations |= {
        f"road {index * 7 % 30}": (40 + index * 0.004, 3) for index in range(30)
    }
    locations |= {
        f"far {i}": (rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(10)
    }
    return [
        (
            lot,
            rng.choice(["North", "North", "north", "South", None]),
            rng.choice(["centre", "west", None]),
            *coordinates,
            rng.choice([120, 100, None]),
        )
        for lot, coordinates in locations.items()
    ]


def _generate_rates(rng: Random) -> list[tuple]:
    lots = [*_LOTS, "HUB", "stack 1", "stack 2"]
    rates = [4, 6, 6, 7.5, 9, 1200, 0, -1, None, math.nan, math.inf]

    def generate_observed_at() -> datetime | None:
        return rng.choice([_generate_timestamp(rng), march(rng.randrange(1, 12)), None])

    rows = [
        (rate_id, rng.choice(lots), generate_observed_at(), rng.choice(rates))
        for rate_id in range(300)
    ]
    return rows + rows[:10]


def _generate_timed_lines(rng: Random) -> list[tuple]:
    def generate_line(line_id: int, ts: datetime) -> tuple:
        text = rng.choice([feed_line(ts)] * 9 + [None])
        return line_id, _generate_arrival(rng, ts)["received_at"], text

    return [generate_line(line_id, _generate_timestamp(rng)) for line_id in range(400)]


def _generate_trials(rng: Random) -> list[tuple]:
    def generate_trial(trial_id: int) -> tuple:
        hour = rng.choice([_generate_timestamp(rng)] * 9 + [None])
        rate = rng.choice([5, 7, 10, 14, 20] * 3 + [0, 1000, math.nan, None])
        counts = rng.choice([0, 29, 30, 90, 120, -1, None]), rng.choice([100] * 9 + [0])
        return trial_id, rng.choice([*_LOTS, "HUB", "HUB"]), hour, 0, rate, *counts

    rows = [generate_trial(trial_id) for trial_id in range(600)]
    return rows + rows[:20]
