"""Synthetic edge-case rows for the archive tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import comment, get_data_dir, make_line_rows, write_archive
from threadmood.sources.archive import TABLES

LOWEST, HIGHEST = -(2**63), 2**63 - 1
NOON_EPOCH = 1_510_056_000

# Two characters whose order by code point is the reverse of their order in UTF-16.
WIDE_CHARS = ("\uff5e", "\U0001f525")

BODIES = [
    None,
    "",
    " \t\n",
    "?!",
    "&gt",
    "/s",
    "km/s is \\s.",
    "great /s ",
    "YES",
    "a_b a b a_b",
    "[[in](http://a.b)](http://c.d) (tail) end",
    "[open](http://a.b",
    "wwwwwww http://localhost www.x.test",
    "a\r\nb c\rd   \U0001d41big \U0001f525 é",
    "great honest good " * 400,
]
TITLES = [
    None,
    "",
    " ",
    "NA",
    "\\N",
    '"',
    'a,"b"\\',
    "line\nbreak\r\n",
    "\r",
    "#x",
    *WIDE_CHARS,
]
LABELS = [None, "", "1", "+1", "01.00", "\t-1 ", "-1.", "1\n", "-99"]
LABELS += ["1d", "1e0", "NaN", "1,-1", '"1"']

# Null and out-of-range timestamps, plus times around both DST transitions in New York.
TIMESTAMPS = [None, LOWEST, HIGHEST, 253_402_300_800, -62_135_596_801]
TIMESTAMPS += [
    base + hours * 3_600
    for base in (1_509_854_399, 1_520_744_399)
    for hours in (0, 24, 25)
]


def _build_comments() -> list[dict]:
    defaults = {
        "created_utc": NOON_EPOCH,
        "retrieved_on": NOON_EPOCH,
        "author_flair_text": "Ohio",
        "score": 1,
    }
    return [
        *(
            comment(f"body{i}", body, "title0", **defaults)
            for i, body in enumerate(BODIES)
        ),
        *(
            comment(f"re{i}", "awful", f"title{i}", gilded=-1, **defaults)
            for i in range(len(TITLES))
        ),
        *(
            comment(
                f"time{i}",
                "good",
                "title1",
                created_utc=timestamp,
                retrieved_on=timestamp,
            )
            for i, timestamp in enumerate(TIMESTAMPS)
        ),
        comment(
            "apart",
            "good",
            "title1",
            created_utc=LOWEST,
            retrieved_on=HIGHEST,
            score=LOWEST,
        ),
        *[comment("copied", "a bad plan", "copied", **defaults)] * 30,
        *(
            comment("edited", body, "copied", **defaults)
            for body in ("good", *WIDE_CHARS)
        ),
        *(
            {"id": "lost", "body": "good", "link_id": link_id}
            for link_id in (None, "", "t3", "title0")
        ),
    ]


def _build_submissions() -> list[dict]:
    return [
        *(
            {"id": f"title{i}", "title": t, "retrieved_on": NOON_EPOCH}
            for i, t in enumerate(TITLES)
        ),
        *(
            {"id": "copied", "title": "Twice", "score": score}
            for score in (1, 1, 2, None)
        ),
        {
            "id": "",
            "title": "Matches short links",
            "score": HIGHEST,
            "retrieved_on": HIGHEST,
        },
        {
            "id": "title1",
            "title": "Fetched at the dawn of time",
            "retrieved_on": LOWEST,
        },
    ]


def _build_labels() -> list[dict]:
    return [
        *(
            {"input_id": f"body{i}", "sentiment": label}
            for i, label in enumerate(LABELS)
        ),
        *(
            {"input_id": "copied", "sentiment": label}
            for label in ("1", "-1", "-1", "0")
        ),
        *(
            {"input_id": key, "sentiment": "1"}
            for key in (None, "", " copied", "#x", "edited")
        ),
        {"input_id": None, "sentiment": None},
    ]


def _build_dump_lines() -> list[dict]:
    return make_line_rows(
        "",
        "{}",
        "[]",
        '[{"id": "in a list"}]',
        '{"id": "cut off", "body": "go',
        '{"id": "trailing"} text',
        '{"id": "one"}{"id": "two"}',
        ' {"id": "padded",\r"body": "good"} ',
        {"body": "no id", "title": "no id"},
        {
            "id": 7,
            "body": True,
            "title": [1, {"a": None}],
            "score": 1.5,
            "gilded": 2**63,
        },
        {
            "id": "quoted",
            "score": "-12",
            "created_utc": "soon",
            "attachment": {"body": "inner"},
        },
        {"id": "copied", "body": "/s", "title": "Renamed", "retrieved_on": HIGHEST},
        {"id": "edited", "body": "stale", "retrieved_on": 0},
        first_id=10**9,
    )


def write_edge_case_archive(archive_dir: Path) -> str:
    """Write the smallest sample archive with the edge-case rows appended."""
    edge_case_rows = {
        "forum_comments": _build_comments(),
        "forum_submissions": _build_submissions(),
        "comment_labels": _build_labels(),
        "comment_dump": _build_dump_lines(),
        "submission_dump": _build_dump_lines(),
    }
    sample_dir = get_data_dir("sf0.001")
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        + edge_case_rows.get(name, [])
        for name in TABLES
    }
    return write_archive(archive_dir, **tables)
