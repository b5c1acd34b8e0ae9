"""Small input tables for tests. All customers, products and malformed lines are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from patronlens.sources.schemas import CAMPAIGNS, CUSTOMER_SNAPSHOT, INVOICE_LINES

NAN = float("nan")

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
PRODUCTS = [
    "mug",
    "Mug",
    "mug ",
    "",
    "café",
    "café",
    'frame, 7" wide',
    "a\\b",
    "～ fan",
    "\U0001f381 box",
]


def make_invoice_line(
    invoice="1001",
    quantity=1,
    when="2011-11-01 10:00",
    price=5.0,
    customer_id=1,
    **overrides,
) -> dict:
    """Build an invoice line with valid defaults and the given overrides."""
    invoice_date = when and datetime.fromisoformat(when)
    values = [
        invoice,
        "S1",
        "mug",
        quantity,
        invoice_date,
        price,
        customer_id,
        "United Kingdom",
    ]
    return dict(zip(INVOICE_LINES, values)) | overrides


def make_feed_line(line_id: int, at="2012-01-01 12:00", **fields) -> dict:
    """Build an invoice feed row posted at the given time."""
    return {
        "line_id": line_id,
        **make_invoice_line(**fields),
        "posted_at": datetime.fromisoformat(at),
    }


def make_snapshot_row(
    master_id="a",
    first="2020-01-01",
    last="2021-05-30",
    orders=(2.0, 1.0),
    spend=(10.0, 20.0),
    **overrides,
):
    """Build a customer snapshot row with valid defaults and the given overrides."""
    values = [
        master_id,
        "Android",
        "Offline",
        first,
        last,
        last,
        first,
        *orders,
        *spend,
        "[KADIN]",
    ]
    return dict(zip(CUSTOMER_SNAPSHOT, values)) | overrides


def make_raw_lines(file_name: str, lines: list[str]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": i, "raw_line": text}
        for i, text in enumerate(lines, 1)
    ]


def csv_line(row: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row.values())
    return buffer.getvalue().removesuffix("\r\n")


def _inject_nulls(rng: random.Random, row: dict, spare: str = "") -> dict:
    return {
        name: None if name != spare and rng.random() < 0.01 else value
        for name, value in row.items()
    }


def _generate_invoice_lines(
    rng: random.Random,
    invoice_numbers: range,
    start: datetime,
    days: int,
    customer_ids: list[int],
) -> list[dict]:
    lines = []
    for invoice_number in invoice_numbers:
        day = rng.randrange(days)
        # Simulate churn with a sliding window of active customers, and skew with one hot key for a third of all orders.
        active_ids = customer_ids[len(customer_ids) * day // (2 * days) :][
            : len(customer_ids) // 2 + 1
        ]
        customer_id = 7 if rng.random() < 1 / 3 else rng.choice(active_ids)
        invoice = rng.choices(["{}", "C{}", "c{}", "{}C", "A{}"], [90, 5, 2, 1, 2])[
            0
        ].format(invoice_number)
        country = rng.choices(
            ["United Kingdom", "Norway", "united kingdom", "Fiji ", ""],
            [60, 33, 4, 2, 1],
        )[0]
        invoice_time = start + timedelta(
            days=day, minutes=rng.choice([0, 30, 770, 1439])
        )
        base_product_index = rng.randrange(len(PRODUCTS))
        for _ in range(
            300 if invoice_number == invoice_numbers[5] else rng.randint(1, 5)
        ):
            product_index = (base_product_index + rng.randrange(3)) % len(PRODUCTS)
            quantity = rng.choices(
                [1, 2, 3, 12, 0, -2, 3_000_000_000], [300, 200, 150, 50, 10, 20, 1]
            )[0]
            price = rng.choices(
                [
                    0.1,
                    0.2,
                    0.3,
                    2.55,
                    7.95,
                    0.123456,
                    0.00004,
                    0.0,
                    -0.0,
                    -3.5,
                    NAN,
                    98765.43,
                ],
                [150, 150, 150, 150, 100, 10, 5, 15, 5, 10, 10, 2],
            )[0]
            line_time = invoice_time + timedelta(minutes=rng.random() < 0.2)
            values = [
                invoice,
                f"S{product_index % 7}",
                PRODUCTS[product_index],
                quantity,
                line_time,
                price,
                customer_id,
                country,
            ]
            row = dict(zip(INVOICE_LINES, values))
            row["quantity"] *= -1 if "C" in invoice else 1
            lines += [_inject_nulls(rng, row)] * rng.choices([1, 2], [95, 5])[0]
    return lines


def _generate_snapshot_row(
    rng: random.Random, master_id: str, as_of_date: date
) -> dict:
    last_order_date = as_of_date - timedelta(
        days=rng.choice([0, 0, 3, rng.randrange(360)])
    )
    first_order_date = last_order_date - timedelta(
        days=rng.choices([0, -5, rng.randrange(2000)], [5, 2, 93])[0]
    )
    orders = rng.choices(
        [1.0, 2.0, 3.0, 7.0, 0.0, 1.5, 900.0, NAN], [200, 90, 50, 20, 25, 6, 1, 3], k=2
    )
    spend = [
        rng.choices(
            [round(rng.uniform(5, 900), 2), 99.99, 0.0, -700.1, 1e7, NAN],
            [200, 100, 30, 6, 1, 3],
        )[0]
        for _ in orders
    ]
    row = make_snapshot_row(
        master_id, str(first_order_date), str(last_order_date), orders, spend
    )
    row["order_channel"] = rng.choice(["Android", "ios", "IOS", "ios "])
    row["interested_in_categories_12"] = rng.choice(
        [
            "[]",
            "[KADIN]",
            "[kadin]",
            "[ERKEK, KADIN]",
            "[AKTIFCOCUK]",
            "[ÇOCUK]",
            "[ERKEK, COCUK]",
            "[100%]",
        ]
    )
    for name in row:
        if "date" in name and rng.random() < 0.03:
            row[name] = rng.choice(
                [
                    "",
                    "2021-02-30",
                    "17.03.2021",
                    "2021-5-3",
                    "2021-05-03\n",
                    " 2021-05-03",
                    "2099",
                ]
            )
    return _inject_nulls(rng, row, spare="master_id")


def _generate_csv_export(
    rng: random.Random, prefix: str, header: str, rows: list[dict]
) -> list[dict]:
    def corrupt_line(line: str) -> str:
        fields = line.split(",")
        invalid_values = [
            "six",
            '"1,5"',
            "1e999",
            "NaN",
            " 4",
            "4.0",
            "9" * 20,
            '""',
            '"open',
            "2011-02-30 10:00:00",
        ]
        fields[rng.randrange(len(fields))] = rng.choice(invalid_values)
        return rng.choice(
            [
                "",
                "   ",
                "*** notice ***",
                line + ",",
                line[:25],
                *[",".join(fields)] * 8,
            ]
        )

    lines = [
        corrupt_line(line) if rng.random() < 0.25 else line
        for line in map(csv_line, rows)
    ]
    return [
        row
        for i in range(3)
        for row in make_raw_lines(f"{prefix}_{i}.csv", [header, *lines[i::3]])
    ]


def edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate tables with ties, nulls, NaNs, extreme values, duplicates, hot keys and time gaps."""
    rng = random.Random(seed)
    customer_ids = [*range(-20, 200), *range(2**62, 2**62 + 60)]
    rng.shuffle(customer_ids)
    lines = _generate_invoice_lines(
        rng, range(1000, 1900), datetime(2010, 9, 1), 420, customer_ids
    )
    lines += [
        make_invoice_line("17", when="2009-03-31 23:59"),
        make_invoice_line("17", when="2009-04-01 00:01"),
    ]
    lines += [
        make_invoice_line("18", when="2008-10-19 00:30", price=0.0, customer_id=999)
    ]

    incoming_lines = _generate_invoice_lines(
        rng,
        range(1880, 2100),
        datetime(2011, 8, 1),
        200,
        [*customer_ids[::2], *range(500, 520)],
    )
    feed = [
        {
            "line_id": i,
            **row,
            "posted_at": (row["invoice_date"] or datetime(2012, 1, 1))
            + timedelta(hours=delay),
        }
        for i, row in enumerate(incoming_lines + lines[-60:])
        for delay in [rng.choice([0, 1, 24, 25, 900])]
    ]
    feed += rng.sample(feed, 40) + [feed[3]] * (len(feed) // 2)
    rng.shuffle(feed)

    master_ids = [f"customer-{i:04d}" for i in range(400)] + [
        "",
        "A",
        "a",
        "a ",
        "～",
        "\U0001f381",
    ]
    updates = [
        _generate_snapshot_row(rng, master_id, date(2021, 6, day + 1))
        | {"exported_at": datetime(2021, 6, day, 2)}
        for day in range(1, 9)
        for master_id in rng.sample(
            master_ids[300:] + [f"new-{i}" for i in range(20)], 25
        )
    ]
    updates += rng.sample(updates, 20)
    rng.shuffle(updates)

    campaigns = [
        (1, "anybody", None, None, None),
        (
            2,
            "no limit",
            ["champions", "champions", None],
            ["KADIN", None, "ERKEK"],
            NAN,
        ),
        (3, "no segment", [], None, None),
        (4, "no interest", None, [], None),
        (5, None, ["Champions", "hibernating"], ["%", "COCUK"], 99.99),
        (6, "any text", ["at_risk"], [""], 0.0),
        (7, "null entry only", None, [None], None),
    ]
    export_rows = [
        _generate_snapshot_row(rng, rng.choice(master_ids), date(2021, 5, 30))
        for _ in range(500)
    ]
    return {
        "invoice_lines": lines,
        "invoice_feed": feed,
        "invoice_files": _generate_csv_export(
            rng, "invoices", "Invoice,StockCode,Customer ID", lines[:900]
        ),
        "customer_snapshot": [
            _generate_snapshot_row(rng, master_id, date(2021, 5, 30))
            for master_id in master_ids
        ],
        "snapshot_updates": updates,
        "snapshot_files": _generate_csv_export(
            rng, "customers", ",".join(CUSTOMER_SNAPSHOT).upper(), export_rows
        ),
        "campaigns": [dict(zip(CAMPAIGNS, campaign)) for campaign in campaigns],
    }


def single_customer_tables() -> dict[str, list[dict]]:
    """Build tables with one repeat customer each, so every metric has zero range and there is no churn."""
    lines = [make_invoice_line("1"), make_invoice_line("2", when="2011-12-09 12:50")]
    return {
        "invoice_lines": lines,
        "invoice_feed": [make_feed_line(1, invoice="2", quantity=9)],
        "invoice_files": make_raw_lines("a.csv", ["header", csv_line(lines[0])]),
        "customer_snapshot": [make_snapshot_row()],
        "snapshot_updates": [
            make_snapshot_row(last="2021-06-02", exported_at=datetime(2021, 6, 3))
        ],
        "snapshot_files": make_raw_lines(
            "a.csv", ["header", csv_line(make_snapshot_row())]
        ),
        "campaigns": [{"campaign_id": 1}],
    }
