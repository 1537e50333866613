"""Synthetic edge-case data with nulls, blanks, duplicates, ties and boundary values.

Values are drawn from small pools so that keys collide and edge cases occur in many combinations.
"""

from datetime import datetime, timedelta
from random import Random

from lapseguard.schemas import TABLES
from tests.building import (
    NOW,
    contact,
    day,
    make_investigator,
    make_message,
    submission,
)

PROJECTS = [
    None,
    "",
    " ",
    "A",
    "A",
    "A",
    "a",
    "A ",
    " A",
    "AB",
    "BA",
    "É",
    "é",
    "E",
    "𝒜",
    "O'B, x",
]
PROJECTS += ["LONG " * 70 + ending for ending in ("1", "2", "12")]
BOARDS = [None, "", "R1", "R1", "r1", "R1 ", "R2", "Comité"]
ADDRESSES = [
    None,
    "",
    "  ",
    "\t",
    "a@x.org",
    "A@X.org",
    " a@x.org ",
    "a@x.org\n",
    "a@@x.org",
]
ADDRESSES += [
    "b@x",
    "b@x..org",
    "no-at",
    "é@x.org",
    "é@x.org",
    "c+d@x-y.org",
    "a,b@x.org",
]
NAMES = [
    None,
    "",
    " ",
    "Zoé Ka",
    "Zoé Ka",
    " ZOÉ KA",
    "{cert} $1 \\",
    "Юна Мо",
    "Li, Ko",
]
STATUSES = (
    ["OK"] * 5
    + ["Needs Attention"] * 4
    + [None, "", " ", "ok", "OK ", " OK", "Critical"]
)
FLAGS = [0, 0, 0, 0, 1, None, 2, -1, 10]
DAYS = [
    None,
    -1500,
    -400,
    -366,
    -1,
    0,
    1,
    7,
    8,
    29,
    30,
    31,
    32,
    35,
    61,
    62,
    66,
    150,
    27000,
]
ERRORS = [
    None,
    "",
    "421 busy",
    "421 closed",
    "550 no mailbox\n  at relay",
    "42",
    "٤٢١",
    " 550",
]
RULES = ["needs_attention", "critical", "cert_first", "cert_final", "Cert_First"]
MINUTES = [None, -1, 0, 0, 10, 20, 20.001, 30.002, 59, 60, 60.001, 959, 961, 7200]

# A fractional-second timestamp that falls in the daylight saving gap of some time zones.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 59, 999_999)

TIME = "2024-03-10 02:30:00"
LOG_LINES = [
    f"STARTED at {TIME}, rule: cert_first, horizon: 30",
    f"STARTED at {TIME}, horizon: 1, rule: a, rule: b, horizon: 2, horizon: 3",
    f"STARTED at {TIME}, rule: , horizon: ",
    "STARTED at 2024-02-30 08:00:00, rule: cut",
    f"SENT at {TIME}, to: a;b, project: X, Y, regbody: , expiry: 2024-02-29",
    "SENT at 2024-01-05 09:00:01, to: a, name: Li, Ko, cert: APL, cert: GCP, expiry: 2023-02-29",
    "SENT at 2024-01-05 09:00:02.5, name: two\nlines\n, expiry: 2024-01-01\n",
    "SENT at 2024-01-05 24:00:00, expiry: 2024-1-1",
    "SENT at 2024-01-05 23:59:60",
    f"FAILED at {TIME}",
    f"FAILED at {TIME}, name: N, error: 550 <a<1> 22 <b\n3> ٤ <open, error: 7",
    "FAILED at never, error: ",
    f"ABORTED at {TIME}, error: timed out after 12 s, to: x",
    f"IDLE at {TIME}, to: ",
    "DUE, cert: APL, count: 0",
    "DUE, ",
    "DUE,",
    *["QUEUED, cert: GCP, id: 007, to: a"] * 3,
    "QUEUED, cert: APL, id: 1234567890123456789, to: a",
    "QUEUED, cert: XYZ, id: 5, to: a, expiry: 2024-01-01 ",
    "FLAGGED, id: 7, flag: gcp_60_day_sent",
    *["  in relay, step 3"] * 5,
    "  ",
    " one space",
    "",
    f"sent at {TIME}, to: a",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    pick = rng.choice

    def generate_rows(count, factory):
        return [factory(index) for index in range(1, count + 1)]

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def random_submission(index):
        return submission(
            index * 3,
            *map(pick, [PROJECTS, BOARDS, DAYS, STATUSES, FLAGS, FLAGS]),
            submission_type=pick(
                [None, "Initial", "Renewal", "Renewal", "renewal", "Closure"]
            ),
            submission_date=day(pick(DAYS)),
            approval_date=day(pick(DAYS)),
            created_at=pick([None, DST_GAP_TIMESTAMP]),
        )

    def random_investigator(index):
        flags = {
            name: pick(FLAGS)
            for name in TABLES["investigators"].names
            if "_sent" in name
        }
        offsets = pick(
            [[None] * 3, [5, None, None], rng.choices(DAYS, k=3), [0, 30, pick(DAYS)]]
        )
        return make_investigator(index, pick(NAMES), pick(ADDRESSES), *offsets, **flags)

    def random_message(index):
        submission_row = pick(submissions)
        investigator = pick(investigators)
        cert = pick(["apl", "gcp", "hsp"])
        approval = {
            name: submission_row[name] for name in ("project", "regbody", "expiry_date")
        }
        certificate = {
            "investigator_id": investigator["investigator_id"],
            "cert": pick([cert.upper()] * 5 + [cert]),
            "expiry_date": pick([investigator[f"{cert}_expiry_date"]] * 4 + [day(3)]),
        }
        rule = pick(RULES)
        return make_message(
            f"m{index}",
            rule,
            kind=pick(["notice"] * 8 + ["heartbeat", "Notice"]),
            as_of=day(pick([-90, -40, -9, -8, -7, -2, -1, -1, -1])),
            queued_at=pick([NOW] * 5 + [DST_GAP_TIMESTAMP, NOW - timedelta(minutes=5)]),
            recipients=rng.choices(ADDRESSES, k=pick([0, 1, 2, 2, 4])),
            **pick([approval if rule in RULES[:2] else certificate] * 6 + [{}]),
        )

    def random_receipt(_):
        minutes = pick(MINUTES)
        start = pick([NOW] * 9 + [DST_GAP_TIMESTAMP])
        return {
            "message_id": f"m{rng.randint(1, 420)}",
            "ok": pick([True, True, False, False, False, None]),
            "error": pick(ERRORS),
            "attempted_at": (
                None if minutes is None else start + timedelta(minutes=minutes)
            ),
        }

    def random_legacy_submission(_):
        key = [pick(PROJECTS + ["NEW"]), pick(BOARDS)]
        dates = [day(pick(DAYS)), day(pick(DAYS))]
        state = [pick(STATUSES), pick(FLAGS), pick(FLAGS)]
        return dict(zip(TABLES["projectbodies"].names, key + dates + state))

    def random_transfer(**fields):
        return {
            "project": pick(PROJECTS),
            "mta_institution": pick([None, "I", "i", "J"]),
            **fields,
        }

    def random_log_line(index):
        return {
            "log_file": pick(["a.log", "b.log"]),
            "line_no": index * 9000,
            "line": pick(LOG_LINES),
        }

    def make_later_snapshot(rows, key, factory):
        """Simulate a later export with random updates, deletes and inserts."""
        inserted = generate_rows(len(rows) // 10, lambda index: factory(index + 10_000))
        changes = (
            rng.sample(sorted(factory(0).items()), pick([0, 1, 3])) for _ in rows
        )
        updated = [
            row | dict(change) | {key: row[key]} for row, change in zip(rows, changes)
        ]
        return rng.sample(updated, len(rows) * 9 // 10) + inserted

    def random_run_receipt(index):
        return (
            random_message(index)
            | random_receipt(index)
            | {"as_of": day(pick([0, 0, 0, -1]))}
        )

    submissions, investigators = generate_rows(700, random_submission), generate_rows(
        120, random_investigator
    )
    submissions += [
        row | {"submission_id": row["submission_id"] + 1} for row in submissions[:80]
    ]
    projects_with_contacts = rng.sample(PROJECTS, 13)
    contacts = generate_rows(
        90, lambda _: contact(pick(projects_with_contacts), pick(ADDRESSES))
    )
    contacts += [
        contact(f"LIKE {n}", address) for n in range(5, 14) for address in ADDRESSES[:n]
    ]
    agreements = generate_rows(
        30, lambda _: random_transfer(regbody=pick(BOARDS + ["X", "Y", "Z"]))
    )
    return {
        "irb_submissions": submissions,
        "investigators": investigators,
        "projectemails": with_duplicates(
            contacts + [contact(pick(PROJECTS), " "), contact("E", None)]
        ),
        "projects": with_duplicates(
            [{"project": name} for name in rng.sample(PROJECTS, 11)]
        ),
        "regbodies": with_duplicates(
            [{"regbody": name} for name in rng.sample(BOARDS, 5)]
        ),
        "emails": with_duplicates(
            [{"emailaddress": address} for address in rng.sample(ADDRESSES, 11)]
        ),
        "projectbodies": with_duplicates(generate_rows(120, random_legacy_submission)),
        "mta_tracking": with_duplicates(agreements),
        "sample_tracking": generate_rows(
            120, lambda _: random_transfer(sample_type=pick([None, "S", "s"]))
        ),
        "outbox": generate_rows(400, random_message),
        "receipts": with_duplicates(generate_rows(700, random_receipt)),
        "log_lines": with_duplicates(generate_rows(600, random_log_line)),
        "irb_submissions_later": make_later_snapshot(
            submissions, "submission_id", random_submission
        ),
        "investigators_later": make_later_snapshot(
            investigators, "investigator_id", random_investigator
        ),
        "run_receipts": with_duplicates(generate_rows(2500, random_run_receipt)),
    }
