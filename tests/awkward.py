"""Test data generator for a small portfolio with a high rate of edge cases.

All values, including the malformed ones, are synthetic. They are sampled from short lists so
that ties, duplicates and exact boundary values are common.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.building import account, borrower, borrower_extract, payment, statement

UNPARSEABLE_VALUES = [
    None,
    "",
    " ",
    "n/a",
    "1e3",
    "12.",
    ".5",
    "1,250.00",
    "7\n",
    "2024-02-30",
    "2024-1-5",
]
AMOUNTS = [
    "0",
    "0.00",
    "25",
    "25.00",
    " 80.005 ",
    "-10.10",
    "+99.99",
    "500.10",
    "99999999999",
]
RATES = ["0", "0.3000", "0.29995", "0.7", "1.0000", "1.25", "-0.01", "100"]
DAYS_PAST_DUE = ["0"] * 9 + [
    "-1",
    "1",
    "15",
    "30",
    "31",
    "60",
    "61",
    "90",
    "91",
    "95",
    "180",
    "181",
]
PROVINCES = [
    "ON",
    "on",
    "ON ",
    "QC",
    "Québec",
    "",
    None,
    'a,"b"\r\nc\\',
    "../x",
    "確認" * 200,
]
BANDS = ["poor", "GOOD", "good", " fair", "excellent", None]
PRODUCTS = [
    "CREDIT_LINE",
    "credit_line",
    "CREDIT_LINE",
    "PREPAID_SECURED",
    "marge_privée",
    None,
]
STATUSES = [
    "current",
    "Current",
    "delinquent_30",
    "delinquent_x",
    "charged_off",
    "closed",
    None,
]
MONTHS = [
    f"{year}-{month:02d}" for year in range(2022, 2027) for month in range(1, 13)
][9:49]
EXTRACT_DATES = [
    "2022-12-31",
    "2023-06-30",
    "2023-09-30",
    "2024-03-31",
    "2024-12-31",
    "2025-12-31",
]
ARRIVAL_DELAYS = [timedelta(hours=hours) for hours in (0, 0, 1, 24, 168, 240, 2400)]
DELAYS_PAST_THRESHOLD = [timedelta(hours=hours, microseconds=1) for hours in (168, 240)]


class _RandomDataGenerator(Random):
    def mostly(self, values):
        return self.choice(UNPARSEABLE_VALUES if self.random() < 0.06 else values)

    def day(self):
        return f"{self.choice(MONTHS)}-{self.choice(['01', '15', '28'])}"

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows


def _generate_profile(rng):
    return {
        "province_code": rng.choice(PROVINCES),
        "onboarded_at": rng.mostly(
            [rng.day(), "2025-10-02", "2025-10-03", " 2023-04-01 "]
        ),
        "credit_score_band": rng.choice(BANDS),
        "is_active": rng.choice(["True", "True", " Y ", "0", "unknown", None]),
    }


def _generate_account(rng, account_id, borrower_ids):
    return account(
        account_id,
        borrower_id=rng.choice(borrower_ids),
        product_type=rng.choice(PRODUCTS),
        opened_at=rng.mostly([rng.day(), "2023-01-31", "2024-12-31"]),
        closed_at=rng.mostly(["", "", None, rng.day()]),
        credit_limit_cad=rng.mostly(AMOUNTS),
        account_status=rng.choice(STATUSES),
        cycle_due_day=rng.mostly(["1", "28", "29", "+5", "-0", "99999999999"]),
    )


def _generate_statement(rng, month, account_id):
    row = statement(
        month,
        account_id,
        snapshot_month=rng.mostly([f"{month}-01"] * 6 + [f"{month}-28"]),
        statement_balance_cad=rng.mostly(AMOUNTS),
        credit_limit_cad=rng.mostly(AMOUNTS),
        utilization_rate=rng.mostly(RATES),
        minimum_payment_cad=rng.mostly(AMOUNTS),
        amount_paid_cad=rng.mostly(AMOUNTS),
        days_past_due=rng.mostly([*DAYS_PAST_DUE, "200", "200"]),
    )
    row["balance_id"] = rng.choice(
        [row["balance_id"]] * 8 + [f"{row['balance_id']}-2", None]
    )
    row["received_at"] += rng.choice(ARRIVAL_DELAYS)
    return row


def _generate_payment_rows(rng, payment_id, account_ids):
    """Generate one or more rows for a payment ID, which may conflict on any other field."""
    day = rng.day()
    account_id = rng.choice(account_ids)
    return [
        payment(
            payment_id,
            account_id=rng.choice([account_id] * 9 + [None]),
            payment_date=rng.mostly([day] * 9 + [rng.day()]),
            payment_amount_cad=rng.mostly(AMOUNTS),
            payment_method=rng.choice(["eft", "eft", "EFT", "eft ", "pad", None]),
            payment_status=rng.mostly(
                ["settled", "Settled", "returned", "RETURNED", "pending"]
            ),
            received_at=datetime.fromisoformat(day)
            + rng.choice(ARRIVAL_DELAYS + DELAYS_PAST_THRESHOLD),
        )
        for _ in range(rng.choice([1, 1, 2, 4]))
    ]


def generate_edge_case_tables(seed=0):
    """Generate raw rows keyed by table name, heavily skewed toward account A0 and borrower B0."""
    rng = _RandomDataGenerator(seed)
    borrower_ids = [f"B{i}" for i in range(25)]
    account_ids = [f"A{i}" for i in range(36)] + ["a0", "A0 ", "", "Ä"]
    skewed_borrower_ids = borrower_ids + ["B0"] * 10 + ["unknown", None]
    skewed_account_ids = account_ids + ["A0"] * 20 + ["unknown", None]
    missing_month = "2024-05"

    statements = [
        _generate_statement(rng, month, account_id)
        for account_id in skewed_account_ids
        for month in MONTHS
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        if month != missing_month
    ]
    profiles = {
        borrower_id: [_generate_profile(rng), _generate_profile(rng)]
        for borrower_id in borrower_ids
    }
    tables = {
        "raw_borrowers": [
            borrower(key, **_generate_profile(rng))
            for key in [*borrower_ids, "B1", None]
        ],
        "raw_accounts": [
            _generate_account(rng, key, skewed_borrower_ids)
            for key in [*account_ids, "A1", "A2", None]
        ],
        "raw_monthly_balances": statements,
        "raw_balance_corrections": [
            {
                **_generate_statement(
                    rng, rng.choice(MONTHS[-9:]), rng.choice(skewed_account_ids)
                ),
                "balance_id": rng.choice([original["balance_id"]] * 5 + ["never sent"]),
            }
            for original in rng.sample(statements, 120)
        ],
        "raw_payments": [
            row
            for payment_id in [*(f"P{i}" for i in range(1200)), None, ""]
            for row in _generate_payment_rows(rng, payment_id, skewed_account_ids)
        ],
        "raw_borrower_extracts": [
            borrower_extract(day, borrower_id, **rng.choice(profiles[borrower_id]))
            for day in EXTRACT_DATES
            for borrower_id in borrower_ids
            for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ],
    }
    duplicate_payments = rng.sample(tables["raw_payments"], 200)
    tables["raw_payments"] += [
        {**row, "payment_id": f"T{i}"} for i, row in enumerate(duplicate_payments)
    ]
    tables["raw_borrower_extracts"].append(
        borrower(None, extract_date=date(2025, 6, 30))
    )
    return {name: rng.with_repeats(rows) for name, rows in tables.items()}
