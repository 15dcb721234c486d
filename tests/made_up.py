"""Small test tables. All rows, including the malformed lines, are synthetic.

The data is deliberately dense in edge cases: one hot sensor has a third of the rows, many rows share a timestamp,
times and levels fall exactly on the jobs' thresholds, and feeds have idle periods.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 9, 5, 28, tzinfo=UTC)
START_S = int(START.timestamp())

_ARRIVAL_FIELD = ("arrived_at", pa.timestamp("us", tz="UTC"))
_SENSOR_FIELDS = [("id", pa.string()), ("ts", pa.int64()), ("vc", pa.float64())]
LINES_SCHEMA = pa.schema([("seq", pa.int64()), _ARRIVAL_FIELD, ("line", pa.string())])
READINGS_SCHEMA = pa.schema([("seq", pa.int64()), _ARRIVAL_FIELD, *_SENSOR_FIELDS])
SENSORS_SCHEMA = pa.schema(_SENSOR_FIELDS)
SENSOR_EDITS_SCHEMA = READINGS_SCHEMA.append(pa.field("deleted", pa.bool_()))
PEOPLE_SCHEMA = pa.schema(
    [("id", pa.string()), ("name", pa.string()), ("age", pa.int64()), _ARRIVAL_FIELD]
)
SCORES_SCHEMA = pa.schema(
    [("id", pa.string()), ("cout", pa.string()), ("score", pa.int64()), _ARRIVAL_FIELD]
)

_IDS = ["hot"] * 5 + ["a", "A", " a", "", "b_1", "straße", "澄屿", "c", "d", "e"]
_LEVELS = [
    -2.5,
    -0.0,
    0.0,
    9.75,
    10.0,
    10.0,
    12.5,
    20.0,
    25.0,
    29.75,
    30.0,
    30.0,
    35.25,
    999.0,
]
_ARRIVAL_GAPS_MS = (
    [0] * 30 + [1, 250, 500, 1000] * 12 + [2000, 3000, 3001, 5000, 30_000]
)
_DELAYS_MS = [0] * 16 + [
    1000,
    2000,
    3000,
    4000,
    5000,
    6000,
    9000,
    12_000,
    45_000,
    -1000,
]


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def naive(seconds: float) -> datetime:
    """Return :func:`at` as a naive UTC datetime, matching query results."""
    return at(seconds).replace(tzinfo=None)


def table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def lines(texts: Iterable[str | None], first: int = 1) -> pa.Table:
    """Build a line feed with ``seq`` starting at ``first``. Each line arrives ``seq`` seconds after ``START``."""
    return table(
        LINES_SCHEMA, ((seq, at(seq), text) for seq, text in enumerate(texts, first))
    )


def make_readings(rows: Iterable[tuple[str, float, float]], first: int = 1) -> pa.Table:
    """Build a readings feed from ``(id, seconds, level)`` tuples, with event time equal to arrival time."""
    numbered_rows = enumerate(rows, first)
    return table(
        READINGS_SCHEMA,
        (
            (seq, at(s), sensor, int((START_S + s) * 1000), vc)
            for seq, (sensor, s, vc) in numbered_rows
        ),
    )


def deliver(rows: pa.Table, directory: Path) -> str:
    """Atomically add a Parquet file to ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(directory.iterdir())):04}.parquet"
    pq.write_table(rows, directory / f".{filename}")
    (directory / f".{filename}").rename(directory / filename)
    return str(directory)


def make_out_of_order_table(name: str) -> pa.Table:
    """Return the table in ``seq`` order, with every tenth arrival time taken from a random row."""
    rows = tables()[name]
    if "arrived_at" not in rows.schema.names:
        return rows
    indices = [
        shuffled_index if index % 10 == 0 else index
        for index, shuffled_index in enumerate(_shuffled_order(name))
    ]
    return rows.set_column(
        rows.schema.get_field_index("arrived_at"),
        "arrived_at",
        rows["arrived_at"].take(indices),
    )


def write_shuffled(directory: Path) -> None:
    """Write every table with shuffled rows and out-of-order arrival times."""
    for name in tables():
        indices = _shuffled_order(name)
        for file_indices in (indices[0::2], indices[1::2]):
            deliver(
                make_out_of_order_table(name).take(file_indices),
                directory / f"{name}.parquet",
            )


def _shuffled_order(name: str) -> list[int]:
    count = len(tables()[name])
    return random.Random(name).sample(range(count), count)


@cache
def tables() -> dict[str, pa.Table]:
    gen = _DataGenerator()
    initial_sensors = [
        ("hot", 1, 2000.0),
        ("a", None, 1.5),
        ("", 2, None),
        ("c", 3, math.nan),
        ("idle", 4, math.nan),
    ]
    updated_sensors = [
        ("hot", 1, 2000.0000000000002),
        ("A", None, 1.5),
        ("", 2, 0.0),
        ("c", 3, math.nan),
        ("bare", None, None),
    ]
    edge_case_readings = [
        "a,1",
        "a,x,1",
        "a,1,NaN",
        "a,-1,5",
        f"a,{START_S}000,5",
        '"a,b",7,1',
        "a, 7,+1e1 ",
        "a,7,1,more",
    ]
    return {
        "readings": table(
            READINGS_SCHEMA,
            (
                (seq, arrived_at, *gen.reading(event_ms))
                for seq, arrived_at, event_ms in gen.feed(900)
            ),
        ),
        "reading_lines": gen.line_feed(600, gen.reading_line, edge_case_readings),
        "tag_lines": gen.line_feed(300, gen.tag_line, ["a,1,", "a,-1,x", "a,,x"]),
        "sensor_rule_lines": gen.line_feed(
            120, gen.rule_line, ["a", "a,high", "a, 5 ,note"]
        ),
        "global_rule_lines": gen.line_feed(
            40, lambda _: str(gen.pick(_LEVELS)), ["27,5", "off", " 2e1 "]
        ),
        "rule_changes": gen.line_feed(
            200, gen.change, ['{"op":"d","before":{"id":"a"', '{"ts_ms":1}', "[]"]
        ),
        "json_lines": gen.line_feed(
            200, gen.message, ["17", "null", "{}", '{"id":"a"', '{"id":"a"} x', "[{}]"]
        ),
        "text_lines": gen.line_feed(200, gen.note, ["   ", " flood"]),
        "warehouse_lines": gen.line_feed(
            100, gen.warehouse_line, ["1\t2\tx", "1\t2\tx\t2147483648"]
        ),
        "sensor_dim": table(SENSORS_SCHEMA, initial_sensors),
        "sensor_dim_later": table(
            SENSORS_SCHEMA, [*updated_sensors, ("idle", 4, -math.inf)]
        ),
        "people": table(
            PEOPLE_SCHEMA,
            (
                (gen.sensor(), gen.pick(["kim", None]), 30, arrived_at)
                for _, arrived_at, _ in gen.feed(24)
            ),
        ),
        "scores": table(
            SCORES_SCHEMA,
            (
                (gen.sensor(), "dams", gen.pick([1, None]), arrived_at)
                for _, arrived_at, _ in gen.feed(120)
            ),
        ),
        "documents": pa.table(
            {
                "text": [
                    None,
                    *(gen.note(0) + gen.pick("\n\r") + gen.note(0) for _ in range(99)),
                ]
            }
        ),
        "sensor_dim_edits": table(
            SENSOR_EDITS_SCHEMA,
            (
                (seq, arrived_at, *gen.edit(event_ms))
                for seq, arrived_at, event_ms in gen.feed(60)
            ),
        ),
    }


class _DataGenerator:
    """Seeded random row generator. Methods that build a row or line take its event time in milliseconds."""

    def __init__(self) -> None:
        self._chance = random.Random(7)
        self._instants = list(accumulate(self._chance.choices(_ARRIVAL_GAPS_MS, k=400)))

    def pick(self, values: Sequence, edge_cases: Sequence = ()) -> object:
        return self._chance.choice(
            edge_cases if edge_cases and self._chance.random() < 0.06 else values
        )

    def feed(self, count: int) -> list[tuple[int, datetime, int]]:
        """Return ``(seq, arrival time, event time)`` tuples, sampling arrival times from a pool shared by all feeds."""
        arrival_offsets = sorted(self._chance.choices(self._instants, k=count))
        sequence_numbers = sorted(self._chance.sample(range(-(10**12), 10**13), count))
        return [
            (
                seq,
                at(offset_ms / 1000),
                START_S * 1000 + offset_ms - self.pick(_DELAYS_MS),
            )
            for seq, offset_ms in zip(sequence_numbers, arrival_offsets, strict=True)
        ]

    def line_feed(
        self, count: int, make_line: Callable[[int], str], edge_cases: Sequence[str]
    ) -> pa.Table:
        rows = (
            (seq, arrived_at, self.pick([make_line(event_ms)], [None, "", *edge_cases]))
            for seq, arrived_at, event_ms in self.feed(count)
        )
        return table(LINES_SCHEMA, rows)

    def sensor(self) -> str | None:
        return self.pick(_IDS, [None])

    def reading(self, event_ms: int) -> tuple:
        level = self.pick(_LEVELS, [None, math.nan, math.inf, -math.inf])
        return (
            self.sensor(),
            self.pick([event_ms], [None, -1, 0, event_ms * 1000]),
            level,
        )

    def edit(self, event_ms: int) -> tuple:
        return *self.reading(event_ms), self.pick([False, False, True], [None])

    def reading_line(self, event_ms: int) -> str:
        return f"{self.pick(_IDS)},{event_ms // 1000},{self.pick(_LEVELS)}"

    def tag_line(self, event_ms: int) -> str:
        tag = self.pick(
            ["gate_open", "gate_open-pump_2", "a_b_c--d-", "-_x", "--", "plain"]
        )
        return f"{self.pick(_IDS)},{event_ms // 1000},{tag}"

    def rule_line(self, _: int) -> str:
        return f"{self.pick(_IDS)},{self.pick(_LEVELS)}"

    def warehouse_line(self, event_ms: int) -> str:
        return "\t".join(
            [str(event_ms % 7), self.pick(["-3", "+4"], [r"\N"]), self.pick(_IDS), "5"]
        )

    def change(self, _: int) -> str:
        op = self.pick(["r", "c", "u", "u", "d"], [None, 1])
        before, after = (
            {"id": self.pick(_IDS, [None, 7]), "vc": self.pick(_LEVELS, [None, "12"])}
            for _ in range(2)
        )
        return json.dumps(
            {
                "before": before if op in ("u", "d") else None,
                "after": op != "d" and after,
                "op": op,
            }
        )

    def message(self, event_ms: int) -> str:
        fields = {
            "id": self.pick(_IDS, [3]),
            "ts": self.pick([event_ms], [1.5, "1"]),
            "vc": self.pick(_LEVELS, ["dry"]),
        }
        status = self.pick(
            [{"battery": 80}, None], ["asleep", {"battery": 1.5}, {"battery": "9"}]
        )
        return json.dumps({**fields, "status": status})

    def note(self, _: int) -> str:
        words = ["flood", "flood", "all", "clear", "Flood", "", "a\tb", "é"]
        return " ".join(self._chance.choices(words, k=self._chance.randint(1, 5)))
