"""Generate small source tables from edge-case values to cover many combinations of ties, nulls and invalid data.

All text is synthetic, and the invalid JSON and CSV are intentionally malformed.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

from tests.building import (
    DST_GAP_TIMESTAMP,
    make_feature_response,
    item,
    make_list_response,
)
from tracklake.schemas import DOUBLE, FEATURE_TYPES, FEATURES

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
IDS = [*(f"t{index}" for index in range(30)), "a", "A", "a ", "", "～", "\U0001f319"]
TITLES = [
    "Café",
    "CAFÉ",
    "  café ",
    "Two  Words",
    "two words",
    'Say "Hi"',
    "Back\\slash",
    "",
    " ",
    None,
]
ARTISTS = [
    "Ana",
    "ana",
    "Ana, Bo",
    "Bo, Cy, Bo",
    "Salt, Sand",
    "Cy, , Di",
    "Жук",
    "",
    None,
]
START = datetime(2024, 12, 25)
SNAPSHOTS = [
    *(
        START + timedelta(days=day, seconds=day % 3)
        for day in (*range(16), 18, 19, 34, 35)
    ),
    START + timedelta(days=2, hours=6, microseconds=250_000),
    START + timedelta(days=2, hours=6, microseconds=750_000),
    DST_GAP_TIMESTAMP,
    None,
]
RUNS = [
    DST_GAP_TIMESTAMP,
    datetime(2025, 3, 10, 0, 0, 0, 900_000),
    datetime(2025, 3, 11, 23, 59, 58),
    datetime(2025, 3, 13),
]
MALFORMED_BODIES = [None, "", "null", "[]", "{}", "<html>\n</html>"]
MALFORMED_BODIES += ['{"items":[{"id":"a"', '{"items":[]} x', "{'items':[]}"]
STAGED_PATHS = [
    "top-tracks/2024/12/25/top-tracks_20241225_000000.parquet",
    "top-tracks/2024/12/26/top-tracks_20241226_000001.parquet",
    "top-tracks/2024/12/27/top-tracks_20241227_000002.parquet",
    "top-tracks/2024/12/27/top-tracks_20241227_000002 (1).parquet",
    "top-tracks/2025/02/29/top-tracks_20250229_000004.parquet",
    "top-tracks/2025/03/01/top-tracks_20250301_000060.parquet",
    "top-tracks/2025/03/09/top-tracks_20250309_023015.parquet",
    "top-tracks/2025/03/09/top-tracks_20250309_023015.parquet.tmp",
    "top-tracks/2025/03/09/top-tracks_20250309_023015.PARQUET",
    "top-tracks/restore_20250305_101500/top-tracks_20250301_000000.parquet",
    "top-tracks/year=2025/popularity=7/snapshot=20250306_131502/part-0.parquet",
    "top-tracks/[a+b] {50%20} é*.parquet",
    "manual.parquet",
]


def _add_duplicates(rows: list[dict], rng: Random) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _content(rng: Random, listener_id: int) -> dict:
    track_id = rng.choice([*IDS, *["t0"] * 12, None])
    return {
        "track_id": track_id,
        "track_name": rng.choice(TITLES) if rng.random() < 0.03 else f"Song {track_id}",
        "artists_name": rng.choice(ARTISTS),
        "listener_id": listener_id,
        "list_rank": rng.randint(1, 6),
    }


def _generate_top_tracks(rng: Random) -> list[dict]:
    return [
        _content(rng, listener_id)
        | {
            "loaded_at": loaded_at,
            "popularity": rng.choice([None, -1, 40, 40, 41, 101]),
        }
        for listener_id in (-(2**62), 1, 2, 3, 4, 5, 2**62)
        for loaded_at in SNAPSHOTS
        for _ in range(rng.choice([0, 1, 2, 4, 6, 8, 90 if listener_id == 1 else 5]))
    ]


def _generate_feature_values(rng: Random, edge_case_doubles: list) -> dict:
    doubles = [0.0, 0.1, 0.25, 0.7, 1.0] * 12 + edge_case_doubles
    integers = [-1, 0, 1, 4] * 3 + [None]
    return {
        name: rng.choice(doubles if dtype == DOUBLE else integers)
        for name, dtype in FEATURE_TYPES.items()
    }


def _generate_audio_features(rng: Random) -> list[dict]:
    rows = []
    for track_id in [*IDS[:22], "a ", "never listed", None]:
        versions = [
            _generate_feature_values(rng, [None, None, 55.0, -0.5]) for _ in range(2)
        ]
        timestamps = [
            None,
            SNAPSHOTS[1],
            SNAPSHOTS[1],
            SNAPSHOTS[4],
            SNAPSHOTS[9],
            SNAPSHOTS[17],
        ]
        rows += [
            {"track_id": track_id, "loaded_at": loaded_at, **rng.choice(versions)}
            for loaded_at in rng.sample(timestamps, rng.randint(1, 5))
        ]
    non_finite_row = {"track_id": "A", "energy": math.nan, "tempo": math.inf}
    return rows + [
        non_finite_row | {"loaded_at": loaded_at} for loaded_at in SNAPSHOTS[:2]
    ]


def _generate_outcome(rng: Random) -> dict:
    failures = [
        {"status": status} for status in (400, 401, 403, 404, 429, 500, None)
    ] + [{"error": "timed out"}]
    return rng.choice(
        [{}] * 24
        + [{"status": 399}]
        + failures
        + [{"body": body} for body in MALFORMED_BODIES]
    )


def _generate_items(rng: Random) -> object:
    valid_items = [
        item(rng.choice(IDS), *rng.sample(ARTISTS[:-1], rng.randint(0, 3)))
        for _ in range(30)
    ]
    edge_cases = [
        item(None, "Ana", name=None, popularity=None),
        item("t1", "Ana", preview=None, Preview="null", **{"a.b": {"nested": 1}}),
        item("t2", "Ana", None, "Bo"),
        item("t3", artists=None),
        item("t4", artists=[None, {}]),
        {"id": "t5", "artists": []},
        {},
        None,
    ]
    items = valid_items[: rng.choice([1, 3, 24, 25, 30])] + rng.sample(
        edge_cases, rng.randint(0, 1)
    )
    return rng.choice([items] * 12 + [[], None, 7, {}])


def _generate_list_calls(rng: Random) -> tuple[list[dict], list[dict]]:
    requests, responses = [], []
    delays = [
        timedelta(microseconds=micros)
        for micros in (-1, 0, 999, 1_500_999, 10**7, 10**7 + 1, 36 * 3600 * 10**6)
    ]
    for request_id in range(160):
        run_at = rng.choice(RUNS)
        time_range = rng.choice(["short_term"] * 3 + ["medium_term", "long_term"])
        common_fields = {
            "listener_id": rng.randint(1, 9),
            "time_range": time_range,
            "run_at": run_at,
        }
        if request_id % 17:
            requests.append(
                {
                    "request_id": request_id,
                    "list_limit": 25,
                    "sent_at": run_at,
                    **common_fields,
                }
            )
        if request_id % 13:
            body = json.dumps(
                {"items": _generate_items(rng)}, indent=rng.choice([None, 1])
            )
            response_fields = {
                "fetched_at": run_at + rng.choice(delays),
                "body": body,
            } | _generate_outcome(rng)
            responses.append(
                make_list_response(request_id, **common_fields, **response_fields)
            )
    return requests, responses


def _generate_feature_responses(rng: Random) -> list[dict]:
    timestamps = [
        SNAPSHOTS[17],
        *(
            DST_GAP_TIMESTAMP + timedelta(seconds=seconds)
            for seconds in (-15, 0, 284.999, 285, 900)
        ),
    ]
    rows = []
    for response_id in range(120):
        values = dict(
            rng.sample(
                list(_generate_feature_values(rng, [None, 55, 2.5e-7]).items()),
                rng.choice([1, 13]),
            )
        )
        response_fields = {"fetched_at": rng.choice(timestamps)} | _generate_outcome(
            rng
        )
        rows.append(
            make_feature_response(
                response_id, rng.choice(IDS[2:]), values, **response_fields
            )
        )
    return rows


def _generate_csv_cell(rng: Random, column: str) -> str:
    if column in FEATURES:
        edge_cases = ["", " ", " 1 ", "+1", "1.0", ".5", "5.", "1e-3"]
        edge_cases += ["1e999", "NaN", "n/a", "0,5", "1d", "55", "3000000000"]
        text = rng.choice(edge_cases) if rng.random() < 0.06 else rng.choice(["0", "1"])
    else:
        pools = {
            "track_id": IDS[12:],
            "track_name": [*TITLES, "song T1", "Song t2"],
            "artists": ["ANA", "Ana;Bo", ""],
        }
        text = rng.choice(pools.get(column, ["Vol. 2, Live", '"'])) or ""
    needs_quotes = "," in text or '"' in text or rng.random() < 0.02
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_csv_lines(rng: Random) -> list[dict]:
    rows = []
    for file_name, missing in (
        ("a.csv", ""),
        ("B.csv", "time_signature"),
        ("more/c d.csv", "track_id"),
    ):
        columns = [
            name
            for name in ("track_id", "track_name", "artists", "album_name", *FEATURES)
            if name != missing
        ]
        rng.shuffle(columns)
        header = ",".join(columns)
        records = [
            ",".join(_generate_csv_cell(rng, name) for name in columns)
            for _ in range(50)
        ]
        invalid_lines = [
            "",
            header,
            records[0] + ",1",
            records[1][:9],
            '"' + records[2],
        ]
        lines = [header, *records, *invalid_lines, records[3]]
        rows += [
            {"file_name": file_name, "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, 1)
        ]
    return rows


def _generate_staged_rows(rng: Random) -> list[dict]:
    edge_cases = [
        72.5,
        -0.5,
        0.49999999999999994,
        None,
        math.nan,
        math.inf,
        2.0**63,
        -(2.0**63),
        1e30,
    ]
    return [
        _content(rng, rng.randint(1, 3))
        | {
            "file_path": path,
            "landed_at": START,
            "popularity": rng.choice(edge_cases) if index % 2 else 40.0,
        }
        for index, path in enumerate(STAGED_PATHS)
        for _ in range(20)
    ]


def _generate_load_history() -> list[dict]:
    attempts = [
        (STAGED_PATHS[0], "loaded"),
        (STAGED_PATHS[0], "failed"),
        (STAGED_PATHS[1], "failed"),
        (STAGED_PATHS[2], "loaded"),
        (STAGED_PATHS[2], "loaded"),
        ("expired/top-tracks_20241226_000001.parquet", "loaded"),
        ("expired/top-tracks_20241227_000002.parquet", "failed"),
        ("expired/top-tracks_20241228_000000.parquet", "loaded"),
    ]
    return [
        {"file_path": path, "attempted_at": START, "status": status}
        for path, status in attempts
    ]


def build(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    requests, responses = _generate_list_calls(rng)
    return {
        "top_tracks": _add_duplicates(_generate_top_tracks(rng), rng),
        "audio_features": _add_duplicates(_generate_audio_features(rng), rng),
        "list_requests": requests,
        "list_responses": _add_duplicates(responses, rng),
        "feature_responses": _add_duplicates(_generate_feature_responses(rng), rng),
        "feature_csv_lines": _generate_csv_lines(rng),
        "staged_rows": _add_duplicates(_generate_staged_rows(rng), rng),
        "load_history": _generate_load_history(),
    }
