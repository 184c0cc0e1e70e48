"""Generators for small test tables with a high proportion of edge cases.

All names, addresses, phone numbers and corrupted lines are synthetic.
"""

import random
from dataclasses import asdict
from datetime import UTC, date, datetime, timedelta

from riskledger.sources.schemas import BOOK_TABLES
from riskledger.sources.standard_book import SAMPLE_DOMAINS, SAMPLE_NAMES, STANDARD_BOOK
from tests.support import header

# The last two IDs sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = ["", " ", "None", "a;b", "01", " 1", "～", "\U0001f600"]
EDGE_CASE_DATES = [
    date(1999, 12, 31),
    date(2016, 2, 29),
    date(2017, 2, 28),
    date(2017, 3, 1),
    date(2020, 1, 1),
    date(2020, 2, 29),
    date(2021, 2, 28),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2027, 6, 1),
]
PAYMENT_STATES = (
    ["received"] * 6 + ["notreceived"] * 3 + ['"received"', "rec", "", "Received", '"']
)
WORDS = [
    "to",
    "be",
    "Be",
    "be,",
    "",
    "",
    "a\tb",
    "é",
    "é",
    '"',
    "#",
    *EDGE_CASE_IDS[-2:],
]
DESCRIPTIONS = [
    "Refund late",
    " REFUND late . twice",
    "Refund late - see letter. Thanks",
    "Étage flooded - no-one came",
    "étage flooded",
    "",
    " - ",
    "a.b - c",
]
BAD_FIELDS = [
    *["", " ", " +7 ", "-0", "007", "1.5", "1e3", "\t5", "٣", "n/a"],
    *["2019-3-7", "2021-02-30", "2020-02-29", " 2020-01-01", "07/03/2019", "-5-01"],
]


class _DataGenerator(random.Random):
    def pick(self, values):
        """Return a random element of ``values``, or None with 6% probability."""
        return None if self.random() < 0.06 else self.choice(values)

    def day(self):
        clustered_date = date(2022, 1, 1) + timedelta(self.randrange(130))
        uniform_date = date(2015, 1, 1) + timedelta(self.randrange(3650))
        return self.pick([self.choice(EDGE_CASE_DATES), clustered_date, uniform_date])

    def text(self):
        return " ".join(self.choices(WORDS, k=self.randrange(7)))

    def rows(self, count, row_factory):
        rows = [row_factory() for _ in range(count)]
        return rows + self.choices(rows, k=count // 8)


def _book(rng):
    pick, choice = rng.pick, rng.choice
    customer_ids = [*map(str, range(1, 40)), *EDGE_CASE_IDS]
    policy_ids = [*(f"PLY-{number}" for number in range(1, 70)), *EDGE_CASE_IDS]

    def make_event_keys(prefix, num_ids):
        policy_id = (
            "PLY-1" if rng.random() < 0.3 else pick([*policy_ids, "ply-2", "PLY-404"])
        )
        txn_id = pick(["", *(f"TXN-{number}" for number in range(num_ids))])
        return (
            choice([f"{prefix}-{rng.randrange(num_ids)}"] * 60 + EDGE_CASE_IDS),
            policy_id,
            txn_id,
        )

    def make_customer():
        contact_id = rng.randrange(150)
        return (
            choice(customer_ids[:-2]),
            pick(["", f"AAD-{rng.randrange(150)}"]),
            pick(["", "Alvo Brenna", "Corin, Delka", "\U0001f600" * 15, "x" * 16]),
            pick([-1, 9, 10, 19, 20, 35, 59, 60, 131]),
            pick(["M", "F", "F", "m", "X", ""]),
            pick(
                [
                    "",
                    " ",
                    f"u{contact_id}@a.test",
                    f" U{contact_id}@A.test",
                    f"@{contact_id}",
                    f"{contact_id}@@",
                ]
            ),
            pick(
                [
                    "",
                    "-",
                    "000-000-0000",
                    f"100-001-{contact_id:04d}",
                    f"100001{contact_id:04d}",
                ]
            ),
            pick([-1, 0, 1, 3, 7, 8]),
        )

    def make_policy():
        return (
            choice(policy_ids),
            "1" if rng.random() < 0.2 else pick([*customer_ids, "404"]),
            pick([-2500, 0, 2000, 3333, 4999, 5000]),
            pick([-250003, -7, 0, 3, 4, 10, 250000, 499999, 500000, 90_000_000]),
            pick([-1, 0, 1, 2, 5, 5, 5, 7, 10, 40]),
            rng.day(),
        )

    def make_claim():
        claim_type = pick(["THEFT", " theft ", "ACCIDENT", "ACCIDENT", "ACCIDENT", ""])
        return (
            *make_event_keys("CLM", 200),
            rng.day(),
            claim_type,
            pick(["Yes"] * 8 + ["No", "NO ", ""]),
        )

    def make_complaint():
        status = pick(["resolved", "rejected", " REJECTED ", "open", ""])
        return *make_event_keys("COM", 100), pick(DESCRIPTIONS), status, rng.day()

    def make_payment():
        return *make_event_keys("PAY", 500), pick(PAYMENT_STATES), rng.day()

    return {
        "customers": rng.rows(70, make_customer),
        "policies": rng.rows(130, make_policy),
        "claims": rng.rows(250, make_claim),
        "complaints": rng.rows(120, make_complaint),
        "payments": rng.rows(600, make_payment),
    }


def _generate_export_lines(rng):
    """Generate a second book as raw CSV lines with corrupt rows, duplicates and interleaved files."""
    lines = []
    for table, rows in _book(rng).items():
        for row in rows:
            fields = ["" if value is None else str(value) for value in row]
            if rng.random() < 0.3:
                fields[rng.randrange(len(fields))] = rng.choice(BAD_FIELDS)
            if rng.random() < 0.15:
                fields = [*fields, "extra"][: rng.randrange(len(fields) + 2)]
            lines.append((f"{table}.csv", ",".join(fields)))
        noise = [header(table)] * 3 + [
            "",
            " ",
            ",",
            "id,",
            header(table) + ",",
            "# page break",
        ]
        lines += [(f"{table}.csv", line) for line in noise]
    lines += [("notes.txt", "a,b"), ("notes.txt", "a,b")]
    rng.shuffle(lines)
    headers = [(f"{table}.csv", header(table)) for table in BOOK_TABLES]
    numbered_lines = [
        (3 * number - 7, *line) for number, line in enumerate(headers + lines)
    ]
    return rng.sample(numbered_lines, len(numbered_lines))


def _generate_stream_lines(rng):
    received_at = datetime(2024, 6, 30, 23, 58, tzinfo=UTC)
    lines = []
    for number in range(240):
        received_at += timedelta(seconds=rng.choice([0, 0, 0.25, 0.75, 1, 2, 2, 20]))
        delay = rng.pick([0, 0.5, 29, 30, -30, 30.000001, -30.000001, 300, -3000])
        sent_at = None if delay is None else received_at - timedelta(seconds=delay)
        is_redelivery = lines and rng.random() < 0.15
        line_id, _, _, text = (
            rng.choice(lines) if is_redelivery else (number // 2, 0, 0, rng.text())
        )
        lines.append((line_id, sent_at, received_at, text))
    return lines


def _generate_billing_tables(rng):
    pick = rng.pick
    codes = ["REP-1"] * 4 + [
        "rep-1 ",
        "REP-2",
        " Rep-2",
        "MED-1",
        "MED-1",
        "é",
        "É",
        "",
        " ",
    ]
    dates = [date(2022, 1, 1), date(2022, 1, 2)]

    def make_claim_item(item_id):
        return (
            item_id,
            pick(
                [*(f"CLM-{number}" for number in range(215)), "clm-1", *EDGE_CASE_IDS]
            ),
            pick([1] * 12 + list(range(2, 26))),
            pick(codes),
            pick(dates),
            pick([1, 1, 1, 1, 2, 3, 0, -1]),
            pick([100, 100, 150, 151, 301, 200_000, 400_000, 0, -100]),
            pick([0, 100, 151, 500_000, -5]),
        )

    provider_types = ["garage", " Garage", "clinic", "CLINIC ", "", " ", "rare"]
    return {
        "providers": [
            (number, pick(["", "Norva"]), pick(provider_types))
            for number in range(1, 22)
        ],
        "claim_items": [
            make_claim_item(item_id) for item_id in rng.sample(range(5000), 1200)
        ],
    }


def generate_edge_case_tables(seed):
    rng = _DataGenerator(seed)
    lookup_entries = [("names", f" {name} ") for name in SAMPLE_NAMES * 2]
    lookup_entries += [
        ("domains", domain) for domain in (*SAMPLE_DOMAINS, "sixth.test")
    ]
    return {
        **_book(rng),
        "csv_lines": _generate_export_lines(rng),
        "text_lines": [
            (-1, "blank.txt", "  "),
            *((number, rng.choice(["", "a", "b"]), rng.text()) for number in range(80)),
        ],
        "stream_lines": _generate_stream_lines(rng),
        "documents": list(
            enumerate([None, "", "\n", "to be\nor  not\r\nto\tbe ", rng.text()])
        ),
        "lookup_lines": [
            (number, *entry) for number, entry in enumerate(lookup_entries)
        ][::-1],
        "dataset_specs": [
            (
                dataset.name,
                number,
                dataset.records,
                [asdict(rule) for rule in dataset.fields],
            )
            for number, dataset in enumerate(STANDARD_BOOK)
        ][::-1],
        **_generate_billing_tables(rng),
    }
