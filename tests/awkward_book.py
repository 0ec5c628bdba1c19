"""A synthetic book made up mostly of edge cases.

Values are sampled from short lists so that ties, duplicates, boundary dates and nulls often occur together. The data
is also skewed: one policy id accounts for a third of every table.
"""

import random
from datetime import UTC, date, datetime, timedelta

from tests.support import claim, payment, policy

IDS = [f"P{number}" for number in range(60)]
MALFORMED_IDS = [None, "", " ", "p1", " P2 ", "P3\t", "X9", "é1"]
STATES = ["CA", "ca", "Tx", " CA", "québec", "", None, "𐐨"]
PRODUCTS = [
    "UL",
    "UL ",
    'Term, "Plus"',
    "two\nlines",
    "back\\",
    "NA",
    "",
    None,
    "😀",
    "￮",
]
STATUSES = [
    "Inforce",
    "INFORCE",
    "inforce",
    "lapsed",
    "Lapsed ",
    "surrendered",
    "CANCELLED",
]
STATUSES += ["paid-up", "RÉSILIÉ", "", None]
METHODS = [
    "ACH",
    "ach",
    "Card",
    "",
    None,
    " NA ",
    '"',
    'a,"b"\\',
    "cr\rlf\r\nend\n",
    "#note",
    "\t",
]
CAUSES = [
    "Natural",
    " illness ",
    "ACCIDENT",
    "Other",
    "Other\n",
    "\tOther",
    "不明",
    "",
    None,
    'said "no"\\ {[',
]
AMOUNTS = [
    None,
    "-100",
    "-0.01",
    "0",
    "0.01",
    "50",
    "100",
    "100",
    "100",
    "100.01",
    "1000.01",
    "99999.99",
]
PREMIUMS = [None, "-1200.06", "0.00", "0.06", "600.00", "1200.00", "1200.05", "1200.06"]
FACE_AMOUNTS = [
    None,
    "-5.00",
    "0.00",
    "100.00",
    "200.00",
    "100000.00",
    "9999999999999999.99",
]
BOUNDARY_DATES = [
    date(1969, 12, 31),
    date(2024, 1, 31),
    date(2024, 12, 31),
    date(2025, 1, 31),
    date(2025, 6, 30),
]
DAY_OFFSETS = [
    -122,
    -61,
    -60,
    -59,
    -33,
    -30,
    -4,
    -3,
    -1,
    0,
    0,
    1,
    3,
    4,
    27,
    30,
    60,
    61,
    365,
]
CLOSE_TIMES = [datetime(2025, month, 1, tzinfo=UTC) for month in (1, 5, 6)] + [
    datetime(1970, 1, 1, tzinfo=UTC)
]
CLOSE_OFFSETS = [
    timedelta(microseconds=-1),
    timedelta(0),
    timedelta(hours=3),
    *map(timedelta, (-29, -28, 2)),
]


def rows(seed: int = 1) -> tuple[list[dict], list[dict], list[dict]]:
    """Generate policy, payment and claim rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(malformed_ids):
        return choice([IDS[0], choice(IDS), choice(IDS + malformed_ids * 3)])

    def random_date():
        boundary_date = rng.choices(BOUNDARY_DATES, weights=[1, 20, 20, 20, 20])[0]
        return (
            None
            if rng.random() < 0.08
            else boundary_date + timedelta(days=choice(DAY_OFFSETS))
        )

    def random_load_time():
        return (
            None if rng.random() < 0.08 else choice(CLOSE_TIMES) + choice(CLOSE_OFFSETS)
        )

    def random_policy():
        holder_id = choice([None, "", "P1", *[f"H{number}" for number in range(150)]])
        attributes = (
            random_date(),
            choice(STATES),
            choice(PRODUCTS),
            choice(FACE_AMOUNTS),
            choice(PREMIUMS),
            holder_id,
            choice(STATUSES),
        )
        return policy(random_id([None, "", "É1"]), *attributes, random_load_time())

    def random_payment():
        return payment(
            random_id(MALFORMED_IDS),
            random_date(),
            choice(AMOUNTS),
            choice(METHODS),
            random_load_time(),
        )

    def random_claim():
        claim_id = choice([None, "", *[f"C{number}" for number in range(300)]])
        return claim(
            claim_id,
            random_id(MALFORMED_IDS),
            random_date(),
            random_date(),
            choice(AMOUNTS),
            choice(CAUSES),
            random_load_time(),
        )

    def with_duplicates(table):
        redelivered = [
            {**row, "ingested_at": random_load_time()}
            for row in rng.choices(table, k=len(table) // 4)
        ]
        return (
            table
            + rng.choices(table, k=len(table) // 8)
            + redelivered
            + [dict.fromkeys(table[0])] * 2
        )

    policies = [random_policy() for _ in range(150)]
    payments = [random_payment() for _ in range(1500)]
    payments += [payment("P7", "2024-03-01", "9999999999999999.99")] * 2
    return (
        with_duplicates(policies),
        with_duplicates(payments),
        with_duplicates([random_claim() for _ in range(400)]),
    )
