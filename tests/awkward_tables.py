"""Small input tables of edge cases: nulls, NaN, reversed dates, duplicates, and skewed keys with a third of all rows.

All names and text are synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta

from tests.support import write_input

STOP_WORDS = ["a", "and", "don't", "it's", "of", "the", "to"]

_NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
_HOURS = [0.1, 1.0, 4.0, 16.0, 40.0, 9999.0]
_NAMES = [
    None,
    "",
    " ",
    "Forms",
    "forms",
    "Forms ",
    'Say "hi", twice',
    "帳票",
    "line\nbreak",
    "\U0001f642",
    "\uff5e",
]
_SPRINT_NAMES = [
    *(
        None,
        "",
        "Sprint9",
        "Sprint demo, sprint 3",
        "sprint  4",
        "sprint .",
        "sprint .3",
        "presprint 2",
        "Sprint 4e2",
    ),
    *(
        "Wave 2 SPRINT 07.50.1",
        "Sprint 4. End",
        "sprint\u00a05",
        "sprint ٣",
        "SPRİNT 6",
        "sprint " + "9" * 25,
    ),
]
_TAGS = [
    None,
    "",
    "; ",
    "ui",
    "ui; ui",
    "UI;  ui ; ",
    "a;b; c",
    "1; 2; 3; 4; 5; 6",
    "1; 2; 3; 4; 5; 6; ",
    "x; " * 120,
]
_POINTS = [
    *(None, "", "0", " 24 ", "\t024\n", "24e0", "-24", ".5", "8."),
    *("24 pts", "24d", "1,024", "NaN", "1e999", "0x10"),
]
_PHRASES = [
    *(
        "",
        " ",
        "NA",
        "null",
        "the",
        "It's the team's policies",
        "don't",
        "don’t",
        "couldn't've",
        "'quoted'",
        "''",
    ),
    *(
        "Q&A..Résumé in/out £9.5",
        "US$40$",
        "'s'",
        "a''s",
        "n't",
        "x\x1cy\x0bz",
        "tab\there",
        "CR\rLF\r\n",
        '"',
        "\\",
    ),
    *(
        "\u212aelvin",
        "未定",
        "½",
        "2024",
        "user_id",
        "mapping",
        "generated reports",
        "tying",
        "no\u00a0break",
        "\x00",
    ),
]


def write_edge_case_tables(data_dir):
    pick = random.Random(5)
    write_input(data_dir, "stop_words", ({"word": word} for word in STOP_WORDS))
    write_input(
        data_dir, "sprints", (_make_sprint(pick, pkid) for pkid in range(1, 61))
    )
    write_input(
        data_dir,
        "block_snapshots",
        _generate_versioned_rows(pick, _make_snapshot, "bbid"),
    )
    write_input(
        data_dir,
        "app_features",
        _generate_versioned_rows(pick, _make_work_item, "pk_id"),
    )
    write_input(
        data_dir, "dev_tasks", _generate_versioned_rows(pick, _make_work_item, "pk_id")
    )
    write_input(
        data_dir,
        "feature_requests",
        (_make_request(pick, bbid) for bbid in pick.sample(range(-5, 150), 120)),
    )


def _generate_versioned_rows(pick, make_row, key):
    start = datetime(2023, 11, 1)
    rows = [
        {
            **make_row(pick),
            key: _random_skewed_id(pick, 150),
            "exported_at": start + timedelta(hours=7 * n),
        }
        for n in range(300)
    ]
    rows += pick.choices(rows, k=30)
    pick.shuffle(rows)
    return rows


def _random_skewed_id(pick, max_id):
    return 1 if pick.random() < 1 / 3 else pick.randint(2, max_id)


def _sample_with_edge_cases(pick, typical_value, edge_cases):
    return typical_value if pick.random() < 0.88 else pick.choice(edge_cases)


def _random_interval(pick):
    start = date(2023, 12, 20) + timedelta(days=pick.choice([0, 5, 11, 40, 69, 70, 80]))
    end = start + timedelta(days=pick.choice([-9, -1, 0, 1, 6, 13, 13, 45, 400]))
    return _sample_with_edge_cases(pick, start, [None]), _sample_with_edge_cases(
        pick, end, [None]
    )


def _random_timestamp(pick):
    # 02:30 on 10 March 2024 falls in the daylight saving gap of the test session's time zone.
    timestamp = datetime(2024, 3, 10, 2, 30) + timedelta(
        hours=pick.choice([-900, -24, 0, 23, 24, 700])
    )
    return _sample_with_edge_cases(pick, timestamp, [None])


def _make_snapshot(pick):
    start, end = _random_interval(pick)
    return {
        "bb_ref_category": pick.choice(_NAMES),
        "bb_ref_name": pick.choice(_NAMES[:4]),
        "snapshot_id": _sample_with_edge_cases(
            pick, _random_skewed_id(pick, 70), [None]
        ),
        "snapshot_name": pick.choice(_SPRINT_NAMES),
        "snapshot_start_date": start,
        "snapshot_end_date": end,
        "engagement_id": _sample_with_edge_cases(
            pick, _random_skewed_id(pick, 6), [None]
        ),
        "solution_id": _sample_with_edge_cases(
            pick, _random_skewed_id(pick, 3), [None]
        ),
        "person_hours": _sample_with_edge_cases(
            pick, pick.choice(_HOURS), [0.0, -0.0, -3.5, *_NULL_AND_NON_FINITE]
        ),
        "sub_items": pick.choice(_TAGS),
    }


def _make_sprint(pick, pkid):
    return {
        "pkid": pkid,
        "engagement_id": _sample_with_edge_cases(
            pick, _random_skewed_id(pick, 20), [None]
        ),
        "team": pick.choice(_NAMES),
        "health": pick.choice([None, None, "G", "A", "r", "7", ""]),
        "planned_points": pick.choice(_POINTS),
        "budget_hours": _sample_with_edge_cases(
            pick, 120.5, [0.0, -1.0, *_NULL_AND_NON_FINITE]
        ),
        "opened_at": _random_timestamp(pick),
        "closed_at": _random_timestamp(pick),
    }


def _make_work_item(pick):
    start, end = _random_interval(pick)
    category = pick.choice(_NAMES)
    value = (
        None
        if category == " "
        else _sample_with_edge_cases(
            pick, float(pick.randint(0, 9)), [-1.0, *_NULL_AND_NON_FINITE]
        )
    )
    return {
        "sprint_id": _sample_with_edge_cases(
            pick, _random_skewed_id(pick, 70), [None, -(2**63), 2**63 - 1]
        ),
        "sprint_num": _sample_with_edge_cases(pick, 3.0, [0.0, *_NULL_AND_NON_FINITE]),
        "num_weeks": _sample_with_edge_cases(pick, 2.0, [0.0, *_NULL_AND_NON_FINITE]),
        "num_developers": _sample_with_edge_cases(
            pick, pick.choice([3.0, 3.0, 4.5]), [0.0, 0.0, -0.7, *_NULL_AND_NON_FINITE]
        ),
        "time_spent_value": _sample_with_edge_cases(
            pick, pick.choice([0.5, 1.0, 13.0]), [0.0, -2.0, *_NULL_AND_NON_FINITE]
        ),
        "start_date": start,
        "end_date": end,
        "category_name": category,
        "business_value": value,
        "complexityvalue": value,
    }


def _make_request(pick, bbid):
    def random_text():
        return (
            None
            if pick.random() < 0.4
            else " ".join(pick.choices(_PHRASES, k=pick.choice([1, 1, 4, 12])))
        )

    return {
        "bbid": bbid,
        "featureexplanation": random_text(),
        "businesspurpose": random_text(),
        "altsolutions": random_text(),
        "followup": pick.choice([0, 0, 0, 1, 1, 2, None]),
        "triage": pick.choice([0, 0, 1, -1, None]),
        "engagement_id": _sample_with_edge_cases(
            pick, _random_skewed_id(pick, 20), [None]
        ),
        "submitted_at": _random_timestamp(pick),
    }
