"""Small edge-case tables for tests. All data, including the malformed records, is synthetic.

Timestamps fall on coarse intervals around the Unix epoch, so ties and boundary values are common.
Keys are heavily skewed, and every nullable column contains frequent nulls.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panewise.functions.time import DAY_MS, HOUR_MS, MINUTE_MS

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_ENVELOPE_COLUMNS = {"log_offset": _LONG, "log_partition": _INT, "log_ms": _LONG}
_EVENT_COLUMNS = {**_ENVELOPE_COLUMNS, "event_ms": _LONG}
_MESSAGE_COLUMNS = {**_EVENT_COLUMNS, "msg_key": _TEXT, "msg_value": _TEXT}
_TABLE_COLUMNS = {
    "page_view_log": {
        **_EVENT_COLUMNS,
        **dict.fromkeys(["view_id", "member_id", "page_id", "prev_view_id"], _LONG),
        "msg_key": _TEXT,
        "query_string": _TEXT,
        "device": pa.struct({"platform": _TEXT, "app_version": _INT}),
        "experiments": pa.list_(_TEXT),
        "load_ms": _INT,
    },
    "impression_log": {
        **_EVENT_COLUMNS,
        **dict.fromkeys(["impression_id", "member_id", "view_id"], _LONG),
        "campaign": _TEXT,
        "slot": _INT,
        "is_test": pa.bool_(),
    },
    "action_log": {
        **_EVENT_COLUMNS,
        **dict.fromkeys(["action_id", "member_id", "impression_id"], _LONG),
        "kind": _TEXT,
    },
    "message_log": _MESSAGE_COLUMNS,
    "mirror_log": _MESSAGE_COLUMNS,
    "metric_log": {**_EVENT_COLUMNS, "metric_key": _TEXT, "reading": _INT},
    "wire_log": {**_ENVELOPE_COLUMNS, "msg_key": pa.binary(), "msg_value": pa.binary()},
    "setting_changes": {
        **dict.fromkeys(["change_seq", "log_ms", "member_id", "last_modified"], _LONG),
        "is_delete": pa.bool_(),
        "setting_name": _TEXT,
    },
    "settings_dump": {
        "member_id": _LONG,
        "last_modified": _LONG,
        "setting_name": _TEXT,
    },
    "member_profiles": {
        **dict.fromkeys(["member_id", "merged_into"], _LONG),
        **dict.fromkeys(["display_name", "segment", "about"], _TEXT),
        "joined_at": _INSTANT,
        "prefs": pa.map_(_TEXT, _TEXT),
    },
    "page_catalog": {
        "page_id": _LONG,
        **dict.fromkeys(["section", "title", "page_state"], _TEXT),
    },
    "text_files": {"file_id": _LONG, "landed_at": _INSTANT, "body": _TEXT},
}

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "it's  '",
    "\U0001f335 x",
    "1\n2",
]
_MEMBERS = [None, -7, 0, 2, 3, 4, 2**53 + 1, *[1] * 4]
_KINDS = [None, "Click", "like", "share", "hide", "report", "ping", *["click"] * 4]
_SKEWS = [0] * 8 + [
    sign * duration_ms + offset_ms
    for sign in (-1, 1)
    for duration_ms in (MINUTE_MS, 30 * MINUTE_MS, HOUR_MS, 2 * HOUR_MS, DAY_MS)
    for offset_ms in (0, sign)
]
_QUERY_STRINGS = [
    None,
    "",
    "&&",
    "a",
    "=",
    "a=1&a=2",
    "a=b=c",
    "%2b+%2B",
    "%=%4&%zz",
    "q=%ed%a0%80%c3",
]
_BODIES = ["\n", "\r", "a\r\r", "a\r\n\nb", "\ufeffone\u2028two\x85\n", "l’été go-go"]
_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xff",
    b"\xef\xbf\xbd",
    b"\xed\xa0\x80{}",
    b"{}",
    b"[]",
    b"null",
    b'\xef\xbb\xbf{"view_id":1,"event_ms":1}',
    b'{"view_id":1,"event_ms":1}{}',
    b'{"view_id":1,"event_ms":1,}',
    b'{"view_id":1,"event_ms":1.0}',
    b'{"view_id":1,"event_ms":1,"search":7}',
    b'{"view_id":"x","view_id":-0,"event_ms":1,"x":{"view_id":null}}\r\n',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows for each table, in no particular order."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_epoch_ms() -> int:
        day_ms = pick([-2, -1, -1, 0, 0, 1, 3]) * DAY_MS
        return (
            day_ms
            + rng.randrange(-18, 18) * 5 * MINUTE_MS
            + pick([0, 0, 0, 1, -1, MINUTE_MS])
        )

    def make_log(
        count: int, make_payload, make_log_ms=random_epoch_ms, skews=_SKEWS
    ) -> list[dict]:
        rows = []
        for offset, log_ms in enumerate(sorted(make_log_ms() for _ in range(count))):
            envelope = {
                "log_partition": offset % 3,
                "log_offset": offset // 3,
                "log_ms": log_ms,
            }
            rows.append(
                {**envelope, "event_ms": log_ms + pick(skews), **make_payload()}
            )
        return add_duplicates(rows)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = [*rows, *rng.sample(rows, len(rows) // 8), *[pick(rows)] * 5]
        return rng.sample(rows, len(rows))

    def make_page_view() -> dict:
        view_id = rng.randrange(240)
        member_id = pick(_MEMBERS)
        device = {
            "platform": pick([None, "phone", "Phone"]),
            "app_version": pick([None, 3]),
        }
        return {
            "view_id": view_id,
            "member_id": member_id,
            "msg_key": pick(
                [str(member_id)] * 4 + [None, "", f"0{member_id}", f"{member_id} "]
            ),
            "page_id": pick([None, *range(15), *[1] * 6]),
            "prev_view_id": pick(
                [None, view_id, rng.randrange(260), *[view_id - 1] * 9]
            ),
            "query_string": pick(_QUERY_STRINGS),
            "device": pick([None, device, device]),
            "experiments": pick([None, rng.choices(TEXTS, k=rng.randrange(4))]),
            "load_ms": pick([None, -1, 0, 1000, 1001, 2**31 - 1, rng.randrange(5000)]),
            **pick([{}] * 30 + [{"event_ms": pick([-1, 1]) * 10**13}]),
        }

    def make_impression() -> dict:
        return {
            "impression_id": pick([5, rng.randrange(-20, 60), rng.randrange(-20, 60)]),
            "member_id": pick(_MEMBERS),
            "view_id": pick([None, rng.randrange(260), rng.randrange(260)]),
            "campaign": pick(TEXTS[:5]),
            "slot": pick([None, 1, 2]),
            "is_test": pick([None, False, False, True]),
        }

    def make_action() -> dict:
        return {
            "action_id": rng.randrange(120),
            "member_id": pick(_MEMBERS),
            "impression_id": pick(
                [None, 5, rng.randrange(-20, 70), rng.randrange(-20, 70)]
            ),
            "kind": pick(_KINDS),
        }

    def make_message_log() -> list[dict]:
        return make_log(
            200,
            lambda: {"msg_key": pick(TEXTS[:4]), "msg_value": pick(TEXTS)},
            lambda: rng.randrange(-40, 40) * 1000,
            [0, 0, 0, -1, -1000, -4000, -6000, -7000, -70_000, -400_000, 9000, 30_000],
        )

    def make_metric() -> dict:
        key = pick([None, "", "hot", "hot", "hot", "Hot", "flat", "huge"])
        value = {"flat": 7, "huge": 2**31 - 1 - rng.randrange(2)}.get(
            key, rng.randrange(-9, 50)
        )
        return {"metric_key": key, "reading": pick([None, *[value] * 9])}

    def make_wire_message() -> dict:
        record = {
            "view_id": -(2**63),
            "event_ms": pick([0, 2**63, None]),
            "search": pick(TEXTS),
        }
        value = pick([*_PAYLOADS, *[json.dumps(record).encode()] * 8])
        return {"msg_key": pick([None, b"", b"17", b"\xc3"]), "msg_value": value}

    def make_setting() -> dict:
        return {
            "last_modified": random_epoch_ms() // HOUR_MS * HOUR_MS,
            "setting_name": pick(TEXTS),
        }

    def random_datetime() -> datetime:
        return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
            microseconds=rng.randrange(-3000, 3000)
        )

    member_ids = [member for member in _MEMBERS if member not in (None, 4)] + list(
        range(10, 20)
    )
    changes = [
        {
            "change_seq": index - 5,
            "log_ms": random_epoch_ms(),
            "member_id": pick(member_ids),
            "is_delete": rng.random() < 0.3,
            **make_setting(),
        }
        for index in range(90)
    ]
    profiles = [
        {
            "member_id": member_id,
            "display_name": pick(TEXTS),
            "segment": pick(TEXTS[:5]),
            "joined_at": pick([None, random_datetime()]),
            "merged_into": pick(
                [None, None, member_id, rng.randrange(90), *[member_id + 1] * 12]
            ),
            "prefs": pick(
                [None, {k: pick(TEXTS) for k in rng.sample(TEXTS[1:], pick([0, 3]))}]
            ),
            "about": pick(TEXTS),
        }
        for member_id in [-7, 0, 1, 2**53 + 1, *range(3, 70)]
    ]
    page_states = ["live", "live", "retired", "offline", "broken", "Live", None]
    return {
        "page_view_log": make_log(300, make_page_view),
        "impression_log": make_log(160, make_impression),
        "action_log": make_log(160, make_action),
        "message_log": make_message_log(),
        "mirror_log": make_message_log(),
        "metric_log": make_log(400, make_metric),
        "wire_log": make_log(120, make_wire_message),
        "setting_changes": add_duplicates(changes),
        "settings_dump": [
            {"member_id": member_id, **make_setting()} for member_id in range(1, 24, 2)
        ],
        "member_profiles": profiles,
        "page_catalog": [
            {
                "page_id": i,
                "section": pick(TEXTS[:4]),
                "title": pick(TEXTS),
                "page_state": state,
            }
            for i, state in enumerate(page_states + page_states[:5])
        ],
        "text_files": [
            {"file_id": index - 2, "landed_at": random_datetime(), "body": body}
            for index, body in enumerate(_BODIES + TEXTS + _BODIES)
        ],
    }


def as_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(_TABLE_COLUMNS[table_name]))


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to a single Parquet file."""
    for name, rows in tables.items():
        pq.write_table(as_arrow(name, rows), folder / f"{name}.parquet")
    return str(folder)
