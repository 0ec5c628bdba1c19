"""Test actuarial studies and data quality reports on small datasets with hand-calculated expected results."""

from datetime import UTC, datetime, timedelta
from itertools import count

import pytest
from pytest import approx

from coverbook.reports import discover_queries
from tests.support import (
    LOADED_AT,
    claim,
    day,
    money,
    payment,
    policy,
    collect_sorted_tuples,
    write_book,
)

NEXT_LOAD_TIME = LOADED_AT + timedelta(days=1)


@pytest.fixture
def report(spark, tmp_path):
    book_ids = count()

    def run_report(name, policies=(), payments=(), claims=(), **options):
        data_dir = write_book(
            tmp_path / str(next(book_ids)), policies, payments, claims
        )
        return collect_sorted_tuples(
            discover_queries()[name](spark, data_dir, **options)
        )

    return run_report


def test_triangle_and_chain_ladder(report):
    claim_rows = [
        ("01-10", "01-20", 100),
        ("02-10", "04-01", 50),
        ("05-10", "06-30", 40),
        ("05-10", "07-01", 999),
    ]
    claims = [
        claim(f"C{paid}", "P1", f"2024-{loss}", f"2024-{reported}", paid)
        for loss, reported, paid in claim_rows
    ]
    inputs = dict(
        policies=[policy("P1")], claims=claims, valuation_date=day("2024-06-30")
    )
    q1, q2 = day("2024-01-01"), day("2024-04-01")
    expected_triangle = [(q1, 0, 1, 100, 100), (q1, 1, 1, 50, 150), (q2, 0, 1, 40, 40)]
    assert report("claims_triangle", **inputs) == expected_triangle
    assert report("chain_ladder_reserves", **inputs) == [
        (q1, 150, 1, 150, 0),
        (q2, 40, 1.5, 60, 20),
    ]


def test_earned_premium_by_month(report):
    assert report(
        "earned_premium_by_month", payments=[payment("P1", "2023-01-31", 300)]
    ) == [
        (day("2023-01-01"), 300, 10, 290),
        (day("2023-02-01"), 0, 280, 10),
        (day("2023-03-01"), 0, 10, 0),
    ]


def test_claim_experience_study(report):
    # The coverage period runs from 22 December to 30 January.
    claims = [claim("C1", "P1", "2024-01-30"), claim("C2", "P1", "2024-01-31")]
    expected = [("UL", 2023, 1, 10, 0, 0, 0), ("UL", 2024, 1, 30, 1, 500, 12175)]
    assert (
        report(
            "claim_experience_study",
            [policy("P1", "2023-12-22")],
            [payment("P1")],
            claims,
        )
        == expected
    )


def test_persistency_curve(report):
    policies = [
        policy("P1", status="Lapsed"),
        policy("P2", status="cancelled"),
        policy("P3"),
        policy("P4"),
    ]
    expected = [
        ("UL", 0, 4, 1, 0, 0.75),
        ("UL", 1, 3, 1, 0, approx(0.5)),
        ("UL", 2, 2, 0, 2, approx(0.5)),
    ]
    assert (
        report(
            "persistency_curve",
            policies,
            [payment("P1", "2024-01-31")],
            as_of=day("2024-03-02"),
        )
        == expected
    )


def test_premium_arrears(report):
    payments = [payment("P1", amount=50), payment("P1", "2024-03-01")]
    expected = (
        "P1",
        money("83.33"),
        2,
        money("166.66"),
        50,
        day("2024-01-01"),
        money("116.66"),
    )
    assert report(
        "premium_arrears",
        [policy("P1", premium=1000)],
        payments,
        as_of=day("2024-03-01"),
    ) == [expected]


def test_claim_last_payment(report):
    payments = [
        payment("P1", f"2024-{month_day}")
        for month_day in ("01-01", "01-29", "01-29", "02-02")
    ]
    actual = report(
        "claim_last_payment",
        payments=payments,
        claims=[claim("C1", "P1"), claim("C2", None)],
    )
    assert [row[4:] for row in actual] == [
        (day("2024-01-29"), 200, 3, 300),
        (None, None, None, 0),
    ]


def test_policyholder_networks(report):
    edges = [
        ("P1", "H3"),
        ("P1", "H2"),
        ("P2", "H3"),
        ("P2", "H4"),
        ("P3", "H1"),
        ("P3", None),
        (None, "H5"),
    ]
    expected = [
        ("H1", "H1", 1, 1),
        ("H2", "H2", 3, 2),
        ("H3", "H2", 3, 2),
        ("H4", "H2", 3, 2),
    ]
    assert (
        report(
            "policyholder_networks",
            [policy(policy_id, holder=holder) for policy_id, holder in edges],
        )
        == expected
    )


def test_payment_spells(report):
    first, second, after_gap = map(day, ("2024-01-01", "2024-03-01", "2024-05-01"))
    expected = [
        ("P1", 1, first, second, 2, 200, None),
        ("P1", 2, after_gap, after_gap, 1, 100, 61),
    ]
    assert (
        report(
            "payment_spells",
            payments=[payment("P1", date) for date in (first, second, after_gap)],
        )
        == expected
    )


def test_claim_cause_statistics(report):
    claims = [
        claim(f"C{n}", "P1", reported=f"2024-02-0{n}", amount=10 * n, cause=" ILLNESS")
        for n in (1, 2, 3, 4)
    ]
    actual = report(
        "claim_cause_statistics",
        [policy("P1")],
        claims=[*claims, claim("C5", "P1", None, cause=None)],
    )
    assert actual == [
        ("Illness", 4, 100, 20, 40, 1, 3),
        ("Unclassified", 1, 500, 500, 500, None, None),
    ]


def test_cape_cod_reserves_for_a_quarter_without_claims(report):
    # For the 6 September payment, 10 of 30 days are earned by the valuation date.
    payment_rows = [
        ("2024-01-01", 1000),
        ("2024-04-01", 1000),
        ("2024-09-06", 3000),
        ("2024-09-16", 7),
    ]
    dates = [
        ("01-10", "01-20"),
        ("01-10", "04-20"),
        ("04-10", "04-20"),
        ("04-10", "07-20"),
        ("07-10", "09-16"),
    ]
    claims = [
        claim(f"C{n}", "P1", f"2024-{loss}", f"2024-{reported}", 100)
        for n, (loss, reported) in enumerate(dates)
    ]
    payments = [payment("P1", *row) for row in payment_rows]
    assert report(
        "cape_cod_reserves",
        [policy("P1")],
        payments,
        claims,
        valuation_date=day("2024-09-15"),
    ) == [
        (day("2024-01-01"), 1000, 200, 1, approx(0.16), 0, 0),
        (day("2024-04-01"), 1000, 200, 1, approx(0.16), 0, 0),
        (day("2024-07-01"), 1000, 0, 0.5, approx(0.16), approx(80), 0),
    ]


def test_policy_exhibit_has_every_month_and_ignores_misdated_payments(report):
    payments = [
        payment("P1", date)
        for date in ("1970-01-01", "2023-12-30", "2024-01-31", "2024-06-15")
    ]
    assert report(
        "policy_exhibit", [policy("P1")], payments, as_of=day("2024-08-01")
    ) == [
        ("UL", day("2023-12-01"), 0, 1, 0, 0, 1),
        ("UL", day("2024-01-01"), 1, 0, 0, 0, 1),
        ("UL", day("2024-02-01"), 1, 0, 0, 0, 1),
        ("UL", day("2024-03-01"), 1, 0, 0, 0, 1),
        ("UL", day("2024-04-01"), 1, 0, 0, 1, 0),
        ("UL", day("2024-05-01"), 0, 0, 0, 0, 0),
        ("UL", day("2024-06-01"), 0, 0, 1, 0, 1),
        ("UL", day("2024-07-01"), 1, 0, 0, 0, 1),
    ]


def test_inforce_valuation(report):
    # The termination rate is 1 of 2 policies at risk at duration 1, and averages 1 / (3 + 2 + 1) over all durations.
    policies = [
        policy("young", "2025-06-15"),
        policy("old", "2025-04-15"),
        policy("gone", status="Lapsed"),
    ]
    payments = [payment("gone", "2024-01-31", 1000)]
    claims = [claim("C1", "gone", amount=250)]
    old_annuity = 5 / 6 + 25 / 36
    young_annuity = 1 / 2 + 1 / 2
    assert report(
        "inforce_valuation", policies, payments, claims, periods=2, interest=0
    ) == [
        (
            "old",
            "UL",
            2,
            approx(old_annuity),
            approx(100 * old_annuity),
            approx(25 * old_annuity),
        ),
        (
            "young",
            "UL",
            0,
            approx(young_annuity),
            approx(100 * young_annuity),
            approx(25 * young_annuity),
        ),
    ]


def test_status_transitions(report):
    statuses = ["Inforce", "INFORCE", "Lapsed", "Inforce"]
    policies = [
        policy("P1", status=status, at=LOADED_AT + timedelta(100 * n))
        for n, status in enumerate(statuses)
    ]
    expected = [
        (2024, "Inforce", "Lapsed", 1, 100_000),
        (2025, "Lapsed", "Inforce", 1, 100_000),
    ]
    assert report("status_transitions", policies) == expected


def test_load_lateness(report):
    month_end = datetime(2024, 1, 31, 23, tzinfo=UTC)
    payments = [
        payment("P1", at=month_end + timedelta(days)) for days in [-20] * 18 + [5, 40]
    ]
    assert report("load_lateness", payments=payments) == [
        ("premiums", day("2024-01-01"), 20, 2000, 1, 100, 5, 40)
    ]


def test_claim_revisions(report):
    claims = [claim("C1", "P1"), claim("C2", "P1")]
    claims += [
        claim("C1", "P1", amount=420, at=NEXT_LOAD_TIME),
        claim("C2", "P1", at=NEXT_LOAD_TIME),
    ]
    assert report("claim_revisions", claims=claims) == [
        ("C1", 2, LOADED_AT, NEXT_LOAD_TIME, 500, 420, -80)
    ]


SERIES = (
    [policy("P1")],
    [
        payment("P1", "2024-01-01", 300),
        payment("P1", "2025-01-01", 200),
        payment("P9", "2024-01-01", 9),
    ],
    [claim("C1", "P1", amount=100), claim("C2", "P1", reported=None)],
)


def test_rolling_loss_ratio(report):
    monthly_rows = report("rolling_loss_ratio", *SERIES)
    assert len(monthly_rows) == 13
    assert monthly_rows[-2:] == [
        ("UL", day("2024-12-01"), 0, 0, 300, 100, money("0.3333")),
        ("UL", day("2025-01-01"), 200, 0, 200, 100, money("0.5")),
    ]


def test_cohort_loss_ratio(report):
    expected = [
        (2024, 1, 1, 300, 100, money("0.3333")),
        (2024, 2, 1, 200, 0, money("0.2")),
    ]
    assert report("cohort_loss_ratio", *SERIES) == expected


def test_policy_ledger(report):
    assert report("policy_ledger", *SERIES) == [
        ("P1", day("2024-01-01"), 300, 0, 300, 0, 300),
        ("P1", day("2024-02-10"), 0, 100, 300, 100, 200),
        ("P1", day("2025-01-01"), 200, 0, 500, 100, 400),
        ("P9", day("2024-01-01"), 9, 0, 9, 0, 9),
    ]


def test_loss_ratio_by_segment(report):
    policies = [policy("P1"), policy("P2", state=None)]
    payments = [payment("P1"), payment("P2", amount=900)]
    rows = report("loss_ratio_by_segment", policies, payments, [claim("C1", "P2")])
    assert len(rows) == 4 + 4 * 2
    assert (
        False,
        False,
        False,
        None,
        None,
        None,
        2,
        2,
        1000,
        500,
        money("0.5"),
    ) in rows
    assert (
        True,
        False,
        False,
        None,
        None,
        None,
        1,
        1,
        900,
        500,
        money("0.5556"),
    ) in rows


def test_match_orphan_payments(report):
    policies = [policy("P1"), policy("P2", "2024-01-05")]
    payments = [
        payment(" p1 ", amount=7),
        *[payment(None, f"2024-{date}") for date in ("01-28", "02-03", "02-08")],
    ]
    assert report("match_orphan_payments", policies, payments) == [
        (" p1 ", day("2024-01-01"), 7, 1, "id", 1, "P1"),
        (None, day("2024-01-28"), 100, 1, "schedule", 1, "P1"),
        (None, day("2024-02-03"), 100, 1, "schedule", 2, None),
        (None, day("2024-02-08"), 100, 1, None, 0, None),
    ]


def test_recheck_claims(report):
    policies = [policy("P1"), policy("P1", "2024-03-01", at=NEXT_LOAD_TIME)]
    claims = [
        claim("C1", "P1", at=LOADED_AT - timedelta(days=1)),
        claim("C2", "P1"),
        claim("C3", "P1", at=NEXT_LOAD_TIME),
    ]
    assert [row[5:] for row in report("recheck_claims", policies, claims=claims)] == [
        (None, "unknown_policy_id", "loss_before_issue"),
        (1, None, "loss_before_issue"),
        (2, "loss_before_issue", "loss_before_issue"),
    ]


def test_column_profile(report):
    payments = [
        payment("é😀", amount=-1),
        payment(" ", "2020-02-29"),
        payment(None, None),
    ]
    profile = {
        row[1]: row[2:]
        for row in report("column_profile", payments=payments)
        if "payments" in row[0]
    }
    assert profile["policy_id"] == (3, 1, 2, 1, 2, None, None, None, None)
    assert profile["payment_date"] == (
        3,
        1,
        2,
        None,
        None,
        day("2020-02-29"),
        day("2024-01-01"),
        None,
        None,
    )
    assert profile["amount"] == (3, 0, 2, None, None, None, None, -1, 100)


def test_load_quality_alerts(report):
    loads = {0: [1] * 11 + [-1], 28: [1] * 9 + [-1] * 3, 29: [-1] * 3}
    payments = [
        payment("P1", amount=amount, at=LOADED_AT + timedelta(days))
        for days in loads
        for amount in loads[days]
    ]
    expected = [(12, 1, 0, 0, False), (12, 3, 12, 1, False), (3, 3, 12, 3, True)]
    assert [
        row[2:] for row in report("load_quality_alerts", payments=payments)
    ] == expected


def test_payment_amount_outliers(report):
    amounts = {"P1": [0, 1, 2, 3, 4, 30, "30.01"], "P2": [1, 1, 1, 1, 99]}
    payments = [
        payment(policy_id, amount=amount)
        for policy_id in amounts
        for amount in amounts[policy_id]
    ]
    outlier = ("P1", day("2024-01-01"), money("30.01"), "ACH", LOADED_AT, 3, 6)
    assert report("payment_amount_outliers", payments=payments) == [outlier]


def test_claims_over_face_amount(report):
    claims = [
        claim("C1", "P1", reported=None, amount=1),
        claim("C2", "P1"),
        claim("C3", "P1"),
        claim("C3", "P1"),
    ]
    actual = report("claims_over_face_amount", [policy("P1", face=1000)], claims=claims)
    assert actual == [("P1", 1000, 3, 1001, 1, "C1")]


def test_amount_quantiles_preserve_decimal_precision(report):
    amounts = ["1234567890123456.78", "1234567890123456.79"]
    actual = report(
        "approx_amount_quantiles",
        payments=[payment("P1", amount=amount) for amount in amounts],
    )
    assert [str(row[-1]) for row in actual] == [amounts[0]] * 4 + [amounts[1]] * 3
