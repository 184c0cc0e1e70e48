"""Ten policies whose transactions and risk as of 2019 were worked out by hand."""

from datetime import date

from riskledger import RiskRules

RULES = RiskRules(as_of_year=2019)

_PAYMENT_CODES_BY_POLICY = {
    "P1": "rrn",
    "P2": "nrn",
    "P3": "n",
    "P4": "rr",
    "P5": "rn",
    "P8": "rn",
    "P9": "nre",
    "P10": "rn",
}
_PAYMENT_STATUS_BY_CODE = {"r": "received", "n": "notreceived", "e": ""}

TABLES = {
    # C4 is duplicated, and C9 is missing.
    "customers": [("C1",), ("C2",), ("C3",), ("C4",), ("C4",)],
    "policies": [
        ("P1", "C1", 2000, 250000, 5, date(2015, 3, 1)),
        ("P2", "C1", 2000, 300000, 5, date(2018, 7, 15)),
        ("P3", "C2", 2000, 400001, 5, date(2014, 1, 31)),
        ("P4", "C2", 2000, 250003, 5, date(2019, 2, 28)),
        ("P5", "C3", 2000, 499999, 5, date(2010, 12, 31)),
        ("P6", "C3", 2000, 250000, 0, date(2018, 1, 1)),
        ("P7", "C9", 2000, 300000, 5, date(2018, 1, 1)),
        ("P8", "C3", 2000, 260000, 7, date(2016, 5, 5)),
        ("P9", "C3", 2000, 260000, 7, date(2014, 5, 5)),
        ("P10", "C4", 2000, 100000, 7, date(2018, 6, 30)),
    ],
    "claims": [
        ("CLM", policy_id) for policy_id in ("P10", "P10", "P1", "P1", "P2", "P9")
    ],
    "complaints": [
        ("COM", policy_id, "", "", "resolved")
        for policy_id in ("P10", "P1", *["P3"] * 3)
    ],
    "payments": [
        ("PAY", policy_id, "", _PAYMENT_STATUS_BY_CODE[code])
        for policy_id in _PAYMENT_CODES_BY_POLICY
        for code in _PAYMENT_CODES_BY_POLICY[policy_id]
    ],
}

RAW_LINES = {
    table: [",".join(map(str, row)) for row in rows] for table, rows in TABLES.items()
}

CUSTOMER_POLICIES = [
    ("P1", "C1", 2, 1, "unfair", -1),
    # A duplicate customer record doubles both the output rows and the counts.
    ("P10", "C4", 4, 2, "unfair", 1),
    ("P10", "C4", 4, 2, "unfair", 1),
    # Policies whose payments are mostly or all invalid are not flagged as unfair.
    ("P2", "C1", 1, None, None, 1),
    ("P3", "C2", 1, 3, None, -1),
    # Before its first year and after its last, a policy is low risk regardless of payment history.
    ("P4", "C2", 1, None, None, 1),
    ("P5", "C3", 1, None, "unfair", 1),
    ("P6", "C3", 1, None, None, -1),
    ("P7", None, None, None, None, 1),
    ("P8", "C3", 1, None, "unfair", -1),
    ("P9", "C3", 1, None, "unfair", -1),
]

TRANSACTIONS = [row[:5] for row in CUSTOMER_POLICIES if row[1] is not None]
RECORDS = [(";".join(map(str, row)),) for row in TRANSACTIONS]
