"""Test jobs on small tables with hand-computed results. All customers and invoice lines are synthetic."""

from datetime import date, datetime

import pytest

from patronlens.plans import campaigns, exploration, segmentation, value
from tests.made_up import NAN, make_snapshot_row, make_invoice_line
from tests.support import collect_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables) -> list[tuple]:
        rows = collect_rows(job(spark, str(write_tables(tmp_path / "data", tables))))
        return sorted((tuple(row.values()) for row in rows), key=repr)

    return run_job


def make_customer(
    master_id: str,
    last_order_date: str,
    orders: float,
    spend: float,
    interests: str | None,
) -> dict:
    return make_snapshot_row(
        master_id,
        last=last_order_date,
        orders=(orders, 0.0),
        spend=(spend, 0.0),
        interested_in_categories_12=interests,
    )


# With five customers, each score from 1 to 5 is assigned once. The RF codes are 11, 25, 33, 42 and 54.
SNAPSHOT = [
    make_customer("asleep", "2021-01-01", 1.0, 10.0, "[ERKEK]"),
    make_customer("slipping", "2021-02-01", 9.0, 900.0, "[AKTIFCOCUK, KADIN]"),
    make_customer("middling", "2021-03-01", 3.0, 150.0, None),
    make_customer("rising", "2021-04-01", 2.0, 100.0, "[KADIN]"),
    make_customer("best", "2021-05-01", 4.0, 204.0, "[KADIN, ERKEK]"),
]
UPDATES = [
    make_customer("rising", "2021-06-09", 20.0, 160.1, "[KADIN]")
    | {"exported_at": datetime(2021, 6, 10)},
    make_customer("rising", "2021-06-01", 3.0, 110.0, "[]")
    | {"exported_at": datetime(2021, 6, 2)},
]


def make_campaign_brief(
    campaign_id: int, segments=None, interests=None, min_average_spend=None
) -> dict:
    return {
        "campaign_id": campaign_id,
        "segments": segments,
        "interests": interests,
        "min_average_spend": min_average_spend,
    }


def test_campaign_audiences(run):
    briefs = [
        make_campaign_brief(1, ["champions", "champions", None, "Hibernating"]),
        make_campaign_brief(
            2, interests=["COCUK", "ERKEK", "KADIN"], min_average_spend=50.0
        ),
        make_campaign_brief(3, [], ["KADIN"]),
        make_campaign_brief(4, ["need_attention"], min_average_spend=NAN),
        make_campaign_brief(5, ["need_attention"], [""]),
    ]
    assert run(
        campaigns.campaign_audiences, customer_snapshot=SNAPSHOT, campaigns=briefs
    ) == [
        (1, "best", "champions", 51.0),
        (2, "best", "champions", 51.0),
        (2, "slipping", "cant_loose_them", 100.0),
        (4, "middling", "need_attention", 50.0),
    ]


def test_audience_changes_include_customers_without_updates(run):
    # After the updates, the RF codes are 11, 24, 32, 55 and 43.
    assert run(
        campaigns.audience_changes, customer_snapshot=SNAPSHOT, snapshot_updates=UPDATES
    ) == [
        ("discount", "slipping", "removed", "cant_loose_them", "at_risk"),
        ("new_brand", "best", "removed", "champions", "potential_loyalists"),
        ("new_brand", "rising", "added", "potential_loyalists", "champions"),
    ]


def test_campaign_response(run):
    briefs = [make_campaign_brief(1, interests=["KADIN"]), make_campaign_brief(2, [])]
    assert run(
        campaigns.campaign_response,
        customer_snapshot=SNAPSHOT,
        snapshot_updates=UPDATES,
        campaigns=briefs,
    ) == [
        (1, False, 2, 0, 0.0, 0.0, 0.0),
        (1, True, 3, 1, 60.1, 1 / 3, 60.1 / 3),
        (2, False, 5, 1, 60.1, 0.2, 60.1 / 5),
        (2, True, 0, 0, 0.0, None, None),
    ]


def test_segment_migration_skips_empty_months_and_counts_unsegmented_customers(run):
    lines = [
        make_invoice_line("1", 1, "2011-01-05", customer_id=1),
        make_invoice_line("2", 1, "2011-01-20", customer_id=2),
        make_invoice_line("3", 1, "2011-03-02", customer_id=3),
        make_invoice_line("4", 1, "2011-03-09", customer_id=1),
        make_invoice_line("5", -1, "2011-04-01", customer_id=2),
    ]
    # In customer order, the RF codes are 11 and 55 in January; 55, 11 and 33 in March; and 55, none and 11 in April.
    march, april = date(2011, 3, 1), date(2011, 4, 1)
    assert run(segmentation.segment_migration, invoice_lines=lines) == [
        (march, "champions", "hibernating", 1, 1.0),
        (march, "hibernating", "champions", 1, 1.0),
        (march, "none", "need_attention", 1, 1.0),
        (april, "champions", "champions", 1, 1.0),
        (april, "hibernating", "none", 1, 1.0),
        (april, "need_attention", "hibernating", 1, 1.0),
    ]


def test_win_back_list(run):
    # Values are (month, invoice count, price). The RF codes are 15, 24, 33, 42 and 51; the tiers are B, A, C, D and D.
    customers = {
        1: (1, 5, 20.0),
        2: (2, 4, 50.0),
        3: (3, 3, 10.0),
        4: (4, 2, 10.0),
        5: (5, 1, 10.0),
    }
    lines = [
        make_invoice_line(
            f"{customer_id}-{i}", 1, f"2011-0{month}-01", price, customer_id
        )
        for customer_id, (month, invoice_count, price) in customers.items()
        for i in range(invoice_count)
    ]

    def expected_cltv(spend: float):
        """Return the expected CLTV for five customers, a 20% churn rate and a 10% profit margin."""
        return pytest.approx(spend / 5 / 0.2 * spend * 0.1)

    def expected_probability_alive(invoice_count: int, days: int):
        return pytest.approx(
            1
            / (
                1
                + 0.793
                / (1.426 + invoice_count)
                * (1 + days / 7 / 4.414) ** (0.243 + invoice_count)
            )
        )

    assert run(value.win_back_list, invoice_lines=lines) == [
        (
            1,
            "cant_loose_them",
            "B",
            122,
            expected_cltv(100),
            expected_probability_alive(5, 122),
            2,
        ),
        (
            2,
            "at_risk",
            "A",
            91,
            expected_cltv(200),
            expected_probability_alive(4, 91),
            1,
        ),
    ]


def test_cancellation_matching(run):
    earlier_ts = datetime(2010, 1, 1, 9)
    later_ts = datetime(2011, 6, 1, 12)
    lines = [
        make_invoice_line("C0", -1, "2009-12-31"),
        *[make_invoice_line("1", 2, str(earlier_ts))] * 2,
        make_invoice_line("C2", -3, "2011-06-01 11:59"),
        make_invoice_line("3b", 9, str(later_ts)),
        make_invoice_line("3a", 2, str(later_ts)),
        make_invoice_line("C4", -1, str(later_ts)),
        make_invoice_line("5C", -2, "2011-08-01"),
        make_invoice_line("6", -5, "2011-08-02"),
        make_invoice_line("C7", -1, "2011-08-03", stock_code="other"),
    ]
    assert [
        row[2:3] + row[4:]
        for row in run(exploration.cancellation_matching, invoice_lines=lines)
    ] == [
        ("5C", 2, "3a", later_ts, 2, True),
        ("C0", 1, None, None, None, None),
        ("C2", 3, "1", earlier_ts, 4, False),
        ("C4", 1, "3a", later_ts, 2, True),
        ("C7", 1, None, None, None, None),
    ]


def test_cohort_retention(run):
    purchases = [
        (1, "2010-11-30 23:59"),
        (2, "2010-11-01"),
        (1, "2011-01-15"),
        (3, "2010-12-01"),
    ]
    lines = [
        make_invoice_line(str(i), 1, invoice_date, 0.1, customer_id)
        for i, (customer_id, invoice_date) in enumerate(purchases)
    ]
    november = date(2010, 11, 1)
    december = date(2010, 12, 1)
    assert run(
        value.cohort_retention,
        invoice_lines=[*lines, make_invoice_line("free", 1, "2011-05-01", 0.0)],
    ) == [
        (november, 0, 2, 2, 1.0, 0.2, 0.1),
        (november, 1, 2, 0, 0.0, 0.0, 0.1),
        (november, 2, 2, 1, 0.5, 0.1, 0.15),
        (december, 0, 1, 1, 1.0, 0.1, 0.1),
        (december, 1, 1, 0, 0.0, 0.0, 0.1),
    ]
