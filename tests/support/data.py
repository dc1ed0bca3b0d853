"""Helpers for reading folders of Parquet tables and writing small synthetic edge-case datasets."""

from datetime import datetime, timedelta, timezone
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
MAX_LONG = 2**63 - 1
START_TIME = datetime(2025, 3, 29, tzinfo=timezone.utc)

_ID = pa.int64()
_VECTOR = pa.list_(pa.float64())
_TIME = pa.timestamp("us", "UTC")
_RATING_TYPES = {"user_id": _ID, "item_id": _ID, "rating": pa.float64(), "ts": _ID}
TABLE_TYPES = {
    "ratings": _RATING_TYPES,
    "rating_lines": {"file_name": pa.string(), "line_no": _ID, "raw_line": pa.string()},
    "rating_feed": {"event_id": _ID, **_RATING_TYPES, "arrived_at": _TIME},
    "score_requests": {
        "request_id": _ID,
        "user_id": _ID,
        "item_id": _ID,
        "asked_at": _TIME,
    },
    "target_users": {"user_id": _ID},
    "user_factors": {"user_id": _ID, "features": _VECTOR},
    "item_factors": {"item_id": _ID, "features": _VECTOR},
    "user_factor_updates": {"user_id": _ID, "run_no": pa.int32(), "features": _VECTOR},
}

# Synthetic, deliberately malformed lines, keyed by expected rejection reason.
BAD_LINES = {
    "blank": ["", "   "],
    "too_few_fields": ["1,2,3.0", "1::2::3::4", "1;2;3.0;4", "\t", ",,"],
    "bad_user": [
        ",,,",
        "1.0,2,3.0,4",
        '"1","2","3.0","4"',
        "\t1,2,3.0,4",
        "+,2,3.0,4",
        "\u0661,2,3.0,4",
        "9223372036854775808,2,3.0,4",
        "userid,movieid,rating,timestamp",
        "userId,movieId,rating,timestamp ",
        "\ufeffuserId,movieId,rating,timestamp",
        "\ufeff1,2,3.0,4",
    ],
    "bad_item": ["1,,3.0,4", "1,m2,3.0,4", "1,2 2,3.0,4", "1,\u00a02,3.0,4"],
    "bad_rating": [
        f"1,2,{x},4" for x in ("", "NaN", "Infinity", "1e999", ".", "3d", "0x1p2")
    ],
    "bad_ts": [
        "1,2,3.0,",
        "1,2,3.0,4.5",
        "1,2,3.0,4\u0085",
        "1,2,3.0,-9223372036854775809",
    ],
}
EDGE_CASE_RATING_LINES = {
    "1,2,3.0,4,extra," + "ü," * 2000: (1, 2, 3.0, 4),
    " +7 , 007 , 4. , -13 ": (7, 7, 4.0, -13),
    "3,4,.5,3000000000,": (3, 4, 0.5, 3_000_000_000),
    "-3,-4,35e-1,9223372036854775807": (-3, -4, 3.5, MAX_LONG),
    "5,000000000000000000000006,-1E+0,-9223372036854775808": (
        5,
        6,
        -1.0,
        -MAX_LONG - 1,
    ),
    "8,9,0.00001234567890123,17": (8, 9, 0.00001234567890123, 17),
}
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 8,
    [1.0] * 11,
    *([1.0] * 9 + [x] for x in (NAN, -INF, None)),
]


class DataFolder:
    """A folder of Parquet tables, accessible through DuckDB and pandas."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for name in TABLE_TYPES:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def query(self, sql: str) -> pa.Table:
        return self._database.cursor().sql(sql).to_arrow_table()

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def _valid(self, name: str) -> pd.DataFrame:
        df = pq.read_table(f"{self.folder}/{name}.parquet").drop_null().to_pandas()
        return df[np.isfinite(df.rating)]

    @cached_property
    def ratings(self) -> pd.DataFrame:
        return self._valid("ratings")

    @cached_property
    def events(self) -> pd.DataFrame:
        return self._valid("rating_feed").drop_duplicates("event_id")

    def vectors(self, name: str) -> dict[int, np.ndarray]:
        """Return a table's valid vectors by ID, keeping the latest valid one across runs."""
        rows = sorted(self.rows(name), key=lambda row: row.get("run_no", 0))
        pairs = (
            (next(iter(r.values())), np.array(r["features"] or [], dtype=float))
            for r in rows
        )
        return {key: v for key, v in pairs if len(v) == 10 and np.isfinite(v).all()}

    @cached_property
    def users(self) -> dict[int, np.ndarray]:
        return self.vectors("user_factors")

    @cached_property
    def items(self) -> dict[int, np.ndarray]:
        return self.vectors("item_factors")


def to_arrow_table(name: str, rows) -> pa.Table:
    """Convert tuples to an Arrow table with the named table's schema."""
    records = [dict(zip(TABLE_TYPES[name], row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(TABLE_TYPES[name]))


def write_tables(folder: Path, **rows_by_table) -> DataFolder:
    """Write every table as Parquet, leaving those without supplied rows empty."""
    for name in TABLE_TYPES:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return DataFolder(folder)


def write_empty_tables(folder: Path) -> DataFolder:
    """Write tables that contain no valid ratings or vectors."""
    return write_tables(
        folder,
        ratings=[(None, 1, 3.0, 1), (1, 1, NAN, 1)],
        rating_lines=[("only.csv", 1, "userId,movieId,rating,timestamp")],
        score_requests=[(1, 1, 1, START_TIME)],
        target_users=[(1,)],
        user_factors=[(1, None)],
    )


def write_edge_case_tables(folder: Path) -> DataFolder:
    """Write tables with hot keys, duplicates, ties, extreme IDs and invalid records."""
    rng = np.random.default_rng(7)
    users = [-MAX_LONG - 1, -5, 0, *range(1, 160, 3), 2**53 + 1, MAX_LONG]
    items = [-9, 0, *range(1, 80, 2), 2**40]

    def random_choice(values):
        return values[rng.integers(len(values))]

    def make_rating(user=None, item=None):
        user = random_choice(users) if user is None else user
        item = random_choice(items) if item is None else item
        return user, item, int(rng.integers(1, 11)) / 2, int(rng.integers(-300, 3000))

    def make_vectors(ids):
        rows = [
            (key, (rng.normal(size=10) * 0.4 + 0.5).round(4).tolist()) for key in ids
        ]
        edge_cases = [
            *INVALID_VECTORS,
            [0.0] * 10,
            [-0.0] * 10,
            *[[1.25, 0.5] * 5] * 14,
        ]
        for index, vector in zip(rng.permutation(range(4, len(rows) - 1)), edge_cases):
            rows[index] = rows[index][0], vector
        return rows

    invalid_rows = [
        (None, 1, 3.0, 1),
        (1, None, 3.0, 1),
        (1, 1, None, 1),
        (1, 1, 3.0, None),
    ]
    invalid_rows += [(1, 1, value, 1) for value in (NAN, INF, -INF)]
    ratings = [make_rating() for _ in range(420)] + invalid_rows
    ratings += [make_rating(user=1) for _ in range(150)] + [
        make_rating(item=1) for _ in range(150)
    ]
    ratings += [(4, 3, 5.0, 16)] * 120 + [
        (7, 5, -1.0, 1_700_000_000_008),
        (7, 5, 10.0, 9),
    ]
    ratings += [(10, 7, 2.0, 50), (10, 7, 4.0, 50), (10, 9, 1.0, 50), (13, 999, 0.0, 3)]
    ratings += [(500 + n // 2, 500 + (n + 1) // 2, 1.0 + n % 4, n) for n in range(12)]

    def make_timestamp(hours: float) -> datetime:
        return START_TIME + timedelta(hours=hours)

    events = (
        [make_rating() for _ in range(150)]
        + [make_rating(user=900 + n % 6) for n in range(24)]
        + invalid_rows
    )
    events += [make_rating(user=1, item=1) for _ in range(60)] + [
        (950, 777, 5.0, 1),
        ratings[0],
    ]
    feed = [
        (n, *row, make_timestamp(rng.uniform(0, 90))) for n, row in enumerate(events)
    ]
    start_ts = int(START_TIME.timestamp())
    feed += [
        (1000 + n, 4, 11, 4.0, start_ts + 86400 - 3599 - n, make_timestamp(24))
        for n in range(3)
    ]
    feed += [
        (1003, 4, 11, 4.5, start_ts + 99, START_TIME),
        (1004, 4, 11, 4.5, start_ts + 99, make_timestamp(24.000001)),
    ]
    feed += feed[::9] + [feed[3]] * 60

    request_pairs = (
        [row[1:3] for row in feed[:200:2]]
        + [(1, item) for item in items]
        + [(None, 1)] * 60
    )
    requests = [
        (n, *pair, make_timestamp(rng.uniform(-5, 70)))
        for n, pair in enumerate(request_pairs)
    ]
    requests += [(1000 + n, 4, 11, START_TIME) for n in range(60)] + [
        (2000, 1, None, START_TIME)
    ]

    def make_csv_lines(count: int) -> list[str]:
        rows = (make_rating(user=int(rng.integers(1, 46))) for _ in range(count))
        return [",".join(map(str, row)) for row in rows]

    header = "userId,movieId,rating,timestamp"
    files = {
        "plain.csv": [header, *make_csv_lines(300), header, *["2,3,4.5,18"] * 5],
        "_a b+c%20=ö:.dat.gz": [
            "\ufeff1,2,3.0,4",
            *EDGE_CASE_RATING_LINES,
            *make_csv_lines(100),
        ],
        "007": [line for lines in BAD_LINES.values() for line in lines]
        + make_csv_lines(50),
        "header.csv": [header],
    }
    update_batches = make_vectors(users[:40]), make_vectors([*users[20:50], 900, 901])
    updates = [
        (key, run, vector)
        for run, rows in zip((-1, 3), update_batches)
        for key, vector in rows
    ]
    return write_tables(
        folder,
        ratings=ratings,
        rating_lines=[
            (name, *line) for name in files for line in enumerate(files[name], 1)
        ],
        rating_feed=feed,
        score_requests=requests,
        target_users=[
            (user,) for user in (*users[:12], 1, 1, None, 500, 12345, MAX_LONG)
        ],
        user_factors=make_vectors([*users, 700]),
        item_factors=make_vectors([*items, 800]),
        user_factor_updates=updates + updates[::7],
    )
