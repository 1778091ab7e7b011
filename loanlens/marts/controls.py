"""Control totals for reconciling a table against its source."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import count, lit

from loanlens.functions.numbers import MONEY_TOTAL, money_sum
from loanlens.marts import names

_CONTROL_AMOUNTS = {
    names.ACCOUNTS: "credit_limit_cad",
    names.STATEMENTS: "statement_balance_cad",
    names.PAYMENTS: "payment_amount_cad",
    names.REPORTING: "statement_balance_cad",
    names.SUMMARY: "total_balance_cad",
}


def control_aggregates(table_name: str) -> list[Column]:
    """Return aggregates for `row_count` and `control_total_cad` (null without an amount column)."""
    amount_col = _CONTROL_AMOUNTS.get(table_name)
    total = money_sum(amount_col) if amount_col else lit(None).cast(MONEY_TOTAL)
    return [count("*").alias("row_count"), total.alias("control_total_cad")]
