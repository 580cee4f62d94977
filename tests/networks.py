"""Synthetic transit networks used as test data."""

import random
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import groupby, product
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from railclock.functions.casts import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from railclock.sources.schemas import (
    CAPTURES_SCHEMA,
    STOP_UPDATE_COLUMNS,
    TIMETABLE_COLUMNS,
    VARIANT_TABLES,
)
from tests.support import utc
from tests.wire import encode_feed_message

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Start time of the small network's trips: 08:00 in New York on Monday 2 November 2026.
BASE_TIME = utc("2026-11-02 13:00")
STOPS = ("S1", "S2", "S3")


@dataclass
class Network:
    """Test data for a source directory. Timetable rows are tuples in file column order."""

    timetable: dict[str, list[tuple]]
    regular: dict[str, list[tuple]] = field(default_factory=dict)
    scope: list[str | None] = field(default_factory=lambda: ["A"])
    updates: list[dict] = field(default_factory=list)
    captures: list[tuple] = field(default_factory=list)
    files: list[tuple] = field(default_factory=list)
    release: list[tuple] = field(default_factory=list)

    def write(self, folder: Path) -> str:
        """Write all tables as Parquet, applying ``regular`` overrides to the regular timetable."""
        folder.mkdir(exist_ok=True)

        def write_table(name: str, columns: dict[str, str], rows: list) -> None:
            schema = pa.schema(
                {
                    column: ARROW_TYPES.get(dtype, pa.binary())
                    for column, dtype in columns.items()
                }
            )
            row_dicts = [dict(zip(columns, row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(row_dicts, schema), folder / f"{name}.parquet"
            )

        for table, column_names in TIMETABLE_COLUMNS.items():
            rows = self.timetable[table]
            if table in VARIANT_TABLES:
                column_names = (*column_names, "schedule_source")
                regular_rows = [
                    (*row, "regular") for row in self.regular.get(table, rows)
                ]
                rows = regular_rows + [(*row, "supplemented") for row in rows]
            timestamped_rows = [("2026-10-27T09:00:00+00:00", *row) for row in rows]
            write_table(
                f"gtfs_{table}",
                dict.fromkeys(("loaded_at_utc", *column_names), "string"),
                timestamped_rows,
            )
        write_table(
            "route_scope", {"route_id": "string"}, [(route,) for route in self.scope]
        )
        write_table(
            "rt_stop_updates",
            STOP_UPDATE_COLUMNS,
            [row.values() for row in self.updates],
        )
        capture_columns = {
            "capture_id": "bigint",
            "feed_id": "bigint",
            "ingested_at_utc": "timestamp",
        }
        write_table(
            "rt_snapshots", {**capture_columns, "content": "binary"}, self.captures
        )
        file_columns = {
            "file_path": "string",
            "folder_id": "bigint",
            "file_name": "string",
        }
        write_table(
            "timetable_files", {**file_columns, "content": "binary"}, self.files
        )
        write_table(
            "timetable_release", {**file_columns, "content": "binary"}, self.release
        )
        return str(folder)

    def delivery(self, folder_id: int, **overrides: bytes | None) -> list[tuple]:
        """Return the timetable as CSV files. Overrides replace a file, or omit it if ``None``."""
        files = []
        for table, columns in TIMETABLE_COLUMNS.items():
            csv_text = "".join(
                ",".join(row) + "\n" for row in [columns, *self.timetable[table]]
            )
            if (content := overrides.get(table, csv_text.encode())) is not None:
                files.append(
                    (f"{folder_id}/{table}.txt", folder_id, f"{table}.txt", content)
                )
        return files


def make_small_network(**kwargs) -> Network:
    """Build routes A and B, each with one daily trip stopping at 08:00, 08:10 and 08:20."""
    timetable = {
        "routes": [(r, "X", r, f"Line {r}", "", "1", "", "", "", "1") for r in "AB"],
        "stops": [(stop, f"Stop {stop}", "40.5", "-73.5", "0", "") for stop in STOPS],
        "trips": [
            (route, f"DAILY_0800_{route}", "daily", "End", "0", "") for route in "AB"
        ],
        "stop_times": [
            (f"DAILY_0800_{route}", stop, f"08:{n}0:00", f"08:{n}0:30", str(n))
            for route in "AB"
            for n, stop in enumerate(STOPS)
        ],
        "calendar": [("daily", *"1111111", "20261001", "20261130")],
        "calendar_dates": [("daily", "20261126", "2")],
    }
    return Network(timetable, **kwargs)


def update(
    offset_minutes: float = -10, delay: int | None = 0, stop: str = "S1", **overrides
) -> dict:
    """Build a stop update for the small network's trip A, captured ``offset_minutes`` after 08:00."""
    captured_at = BASE_TIME + timedelta(minutes=offset_minutes)
    arrival = (
        None
        if delay is None
        else int(BASE_TIME.timestamp()) + 600 * STOPS.index(stop) + delay
    )
    return {
        "ingested_at_utc": captured_at,
        "feed_generated_at_epoch": int(captured_at.timestamp()) - 5,
        "entity_id": "1",
        "trip_id": "0800_A",
        "route_id": "A",
        "start_date": "20261102",
        "start_time": "08:00:00",
        "trip_update_timestamp_epoch": None,
        "stop_id": stop,
        "stop_sequence": None,
        "arrival_time_epoch": arrival,
        "departure_time_epoch": arrival,
        "feed_id": 1,
    } | overrides


def build_captures(updates: list[dict], first_id: int = 1) -> list[tuple]:
    """Group consecutive stop updates into captures by feed, ingestion time and feed timestamp."""
    groups = groupby(
        updates,
        lambda u: (u["feed_id"], u["ingested_at_utc"], u["feed_generated_at_epoch"]),
    )
    return [
        (
            capture_id,
            feed_id,
            captured_at,
            encode_feed_message(epoch or None, list(rows)),
        )
        for capture_id, ((feed_id, captured_at, epoch), rows) in enumerate(
            groups, first_id
        )
    ]


def write_captures(folder: Path, updates: list[dict]) -> list[Path]:
    """Write stop updates as capture files in the poller's layout and return their paths."""
    paths = []
    for _, feed_id, captured_at, content in build_captures(updates):
        paths.append(folder / str(feed_id) / f"{captured_at.timestamp() * 1000:.0f}.pb")
        paths[-1].parent.mkdir(parents=True, exist_ok=True)
        paths[-1].write_bytes(content)
    return paths


def make_dirty_network(seed: int) -> Network:
    """Build a random network with corrupted values, spanning the end of daylight saving time.

    IDs are drawn from small value sets to force collisions, suffix matches and duplicates.
    """
    rng = random.Random(seed)
    routes = ["K", "P", "8", "08"]
    stops = ["aN", "aS", "bN", "c", "d", "e", "é", "Z", "", "𝄞"]

    def maybe_corrupt(value, *bad_values, rate=0.05):
        return rng.choice(bad_values) if rng.random() < rate else value

    def format_dirty_time(seconds: int) -> str | None:
        text = f"{seconds // 3600}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"
        return maybe_corrupt(
            text, "", "08:15", f" {text}", f"0{text}:9", "--:--:--", None
        )

    trips, stop_times, trip_schedules = [], [], []
    for trip_index in range(60):
        route = rng.choice(routes)
        short_id = f"{trip_index % 45}_{route}"
        service = rng.choice(["all", "all", "all", "week", "sun", "extra", "old"])
        trip_id = maybe_corrupt(f"{service}-{short_id}", short_id, None)
        direction = maybe_corrupt(rng.choice("01"), "2", "", "1.0", None, rate=0.2)
        trips.append(
            (
                maybe_corrupt(route, None, "?"),
                trip_id,
                maybe_corrupt(service, None),
                "",
                direction,
                "",
            )
        )
        start_seconds = rng.choice([1, 8, 8, 8, 17, 25]) * 3600 + rng.randrange(
            0, 3600, 120
        )
        trip_stops = [
            (rng.choice(stops), start_seconds + 240 * (n - n // 4))
            for n in range(rng.randint(1, 6))
        ]
        for n, (stop, seconds) in enumerate(trip_stops):
            sequence = maybe_corrupt(str(n), "1", "2a", " 3 ", None)
            stop_times.append(
                (
                    trip_id,
                    maybe_corrupt(stop, None),
                    format_dirty_time(seconds),
                    format_dirty_time(seconds),
                    sequence,
                )
            )
        trip_schedules.append((short_id, route, trip_stops))

    updates = []
    for day in ("20261031", "20261101", "20261102", "20261103", "20261104"):
        midnight = datetime.strptime(day, "%Y%m%d").replace(
            tzinfo=ZoneInfo("America/New_York")
        )
        for short_id, route, trip_stops in rng.sample(trip_schedules, 40):
            trip_id = maybe_corrupt(
                short_id, "", short_id[1:], short_id.lower(), f"{short_id} ", rate=0.1
            )
            scheduled_epochs = [
                int((midnight + timedelta(seconds=seconds)).timestamp())
                for _, seconds in trip_stops
            ]
            delay = rng.choice([-61, 0, 59, 60, 91, 240])
            for poll_offset in rng.sample(range(-14, 2), rng.randint(1, 7)):
                epoch = (scheduled_epochs[0] // 300 + poll_offset) * 300
                trip_fields = {
                    "ingested_at_utc": utc("1970-01-01")
                    + timedelta(seconds=epoch + 0.75),
                    "feed_generated_at_epoch": maybe_corrupt(epoch, 0),
                    "feed_id": 1 + routes.index(route) % 2,
                    "trip_id": trip_id,
                    "route_id": maybe_corrupt(route, *routes, ""),
                    "start_date": maybe_corrupt(
                        day, "", "20261131", "2026-11-01", "20261101"
                    ),
                    "start_time": maybe_corrupt("08:00:00", "", "07:59:30"),
                }
                for (stop, _), scheduled_epoch in zip(
                    trip_stops, scheduled_epochs, strict=True
                ):
                    arrival = maybe_corrupt(
                        scheduled_epoch + delay + rng.choice([0, 0, 0, 1, 30]),
                        None,
                        0,
                        2**40,
                    )
                    row = update(
                        stop_id=maybe_corrupt(stop, "ghost"),
                        arrival_time_epoch=arrival,
                        **trip_fields,
                    )
                    updates += [row] * maybe_corrupt(1, 2)
    updates.append(update(ingested_at_utc=utc("2026-11-04 21:45:00.5")))
    rng.shuffle(updates)

    timetable = {
        "routes": [
            (
                route,
                "X",
                route,
                f"Line {route}",
                "",
                route_type,
                "",
                "",
                "",
                "99999999999",
            )
            for route, route_type in (
                ("K", "1"),
                ("K", " 1 "),
                ("P", "x"),
                ("8", ""),
                (None, None),
            )
        ],
        "stops": [
            ("a", "Alder", "40.0000005", "-73.9999995", "1", ""),
            ("aN", "Alder", " 40.1 ", "1000", "0", "a"),
            ("aS", "alder", "40,1", "", "", "a"),
            ("aS", "Alder", "999.9999995", None, "0", "b"),
            ("bN", None, "unknown", "-73", "x", "b"),
            (None, "Alder", "", "", "", "a"),
            *((stop, "", "1", "1", "0", None) for stop in stops[3:-1]),
        ],
        "trips": trips + trips[:2],
        "stop_times": stop_times + stop_times[:3],
        "calendar": [
            ("all", *"1111111", "20261031", "20261104"),
            ("week", "1", "1", "2", "Y", "", "0", "0", "20261001", "20261231"),
            ("sun", *"0000001", "20261001", "20261231"),
            ("old", *"1111111", "20261231", "20261001"),
            ("old", *"1111111", "20261001", "20261131"),
            (None, *"1111111", "20261102", "20261103"),
        ],
        "calendar_dates": [
            ("extra", "20261101", "1"),
            ("extra", "20261101", "1"),
            ("extra", "20261102", "1"),
            ("extra", "20261102", "2"),
            ("sun", "20261101", "1"),
            ("week", "20261103", "2"),
            ("old", "20261103", "3"),
            ("old", "2026-11-04", "1"),
            (None, "20261102", "2"),
        ],
    }
    regular_stop_times = [
        (*row[:2], maybe_corrupt(row[2], "8:30:00", rate=0.2), *row[3:])
        for row in stop_times
    ]
    regular = {
        "trips": [*trips[15:], ("K", "retired", "all", "", "0", "")],
        "stop_times": regular_stop_times,
    }
    return Network(timetable, regular, ["K", "K", "P", "08", "T", None], updates)


def make_extreme_network() -> Network:
    """Build the small network with boundary and out-of-range values for each data type."""
    network = make_small_network()
    network.timetable["calendar"] = [("daily", *"1111111", "00010101", "99991231")]
    times = "2147483647:2147483647:2147483647", "-5:-1:+7", "23:59:59", "2:30:00"
    sequences = "2147483647", "-2147483648", "9999", "10000"
    network.timetable["stop_times"] = [
        ("DAILY_0800_A", f"S{stop_index}", time, time, sequence)
        for stop_index, (time, sequence) in enumerate(
            zip(times, sequences, strict=True)
        )
    ]
    days = "00000101", "00010102", "15821010", "18831118", "20260308", "99991231"
    realistic_epochs = range(1_772_953_200, 1_772_953_204)
    epochs = (
        -(2**63),
        MIN_EPOCH_SECONDS + 90_000,
        -1,
        *realistic_epochs,
        MAX_EPOCH_SECONDS - 90_000,
        2**63 - 1,
    )
    network.updates = [
        update(
            60 * hour,
            start_date=day,
            stop_id=f"S{stop_index}",
            arrival_time_epoch=epoch,
            feed_generated_at_epoch=epoch,
        )
        for day, stop_index, (hour, epoch) in product(
            days, range(len(times)), enumerate(epochs)
        )
    ]
    return network
