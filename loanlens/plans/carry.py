"""State carried over between incremental merges to avoid reprocessing the full history.

Reporting rows on or after a cutoff need little earlier data: each account's last statement and its
last two months with payments. The carryover state stores these, plus everything from the cutoff
onward, in staged form. Each run adds newly arrived rows and advances the cutoff.

The state is rebuilt if previously processed rows have changed in the feed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, desc, struct

from loanlens.marts import features
from loanlens.marts.corrections import get_latest_corrections
from loanlens.marts.portfolio import Portfolio
from loanlens.marts.reporting import reporting_rows
from loanlens.marts.staging import stage_payments, stage_statements
from loanlens.operators.joins import broadcast_if_small, lookup_join, union_by_name
from loanlens.operators.ranking import max_row_per_key
from loanlens.plans.arrivals import detect_feed_changes
from loanlens.session import run_concurrently
from loanlens.storage.scratch import materialize, transient_scratch
from loanlens.storage.table import StoredTable

_STATEMENT_COLUMNS = ("account_id", *features.STATEMENT_ORDER)


def _prepare_statements(raw: DataFrame) -> DataFrame:
    return stage_statements(raw).select(*_STATEMENT_COLUMNS)


def _aggregate_payments(raw: DataFrame) -> DataFrame:
    payments = stage_payments(raw).dropna(subset=["account_id", "payment_month"])
    return features.monthly_payment_totals(payments)


def _carryover_statements(parts: list[DataFrame], first_day: date) -> DataFrame:
    statements = union_by_name(parts)
    is_recent = col("snapshot_month") >= first_day
    latest_prior = max_row_per_key(
        statements.filter(~is_recent), ["account_id"], features.STATEMENT_ORDER
    )
    return statements.filter(is_recent).unionByName(latest_prior)


def _carryover_totals(parts: list[DataFrame], first_day: date) -> DataFrame:
    totals = union_by_name(parts)
    if len(parts) > 1:
        # Each account has few totals, so the aggregation and the window can share one shuffle.
        totals = features.combine_payment_totals(totals.repartition("account_id"))
    is_before_cutoff = col("payment_month") < first_day.replace(day=1)
    window = Window.partitionBy("account_id").orderBy(desc("payment_month"))
    ranked = totals.withColumn("months_back", count_if(is_before_cutoff).over(window))
    return ranked.filter(col("months_back") < features.TRAILING_PAYMENT_MONTHS).drop(
        "months_back"
    )


class _CarryoverRule(NamedTuple):
    typed: Callable[[DataFrame], DataFrame]
    to_carry: Callable[[list[DataFrame], date], DataFrame]


_CARRYOVER_RULES = {
    "raw_monthly_balances": _CarryoverRule(_prepare_statements, _carryover_statements),
    "raw_payments": _CarryoverRule(_aggregate_payments, _carryover_totals),
}


def _advance(
    table: StoredTable, feed: str, raw: DataFrame, first_day: date
) -> DataFrame:
    metadata, (stage, build_carryover) = table.head().notes, _CARRYOVER_RULES[feed]
    new_rows, feed_metadata = detect_feed_changes(metadata, raw)
    new_metadata = {"first_day": first_day.isoformat(), **feed_metadata}
    if metadata != new_metadata:
        if new_rows is not None and metadata["first_day"] <= new_metadata["first_day"]:
            parts = [table.read(), materialize(stage(new_rows))]
        else:
            parts = [stage(raw)]
        table.replace(build_carryover(parts, first_day), new_metadata)
    return table.read()


@dataclass(frozen=True)
class CarryoverState:
    """Uncorrected statements and payment totals needed for reporting from `first_day` onward."""

    portfolio: Portfolio
    first_day: date
    statements: DataFrame
    payment_totals: DataFrame

    @classmethod
    def advance(
        cls, folder: str, portfolio: Portfolio, first_day: date
    ) -> CarryoverState:
        """Sync the state in `folder` with the portfolio's feeds, with `first_day` as the cutoff."""
        spark = portfolio.feeds.spark

        def advance_feed(feed: str) -> DataFrame:
            table = StoredTable(spark, f"{folder}/{feed}")
            with transient_scratch(spark):
                return _advance(table, feed, portfolio.known(feed), first_day)

        return cls(
            portfolio,
            first_day,
            *run_concurrently(spark, advance_feed, list(_CARRYOVER_RULES)),
        )

    def reporting(self) -> DataFrame:
        """Return reporting rows from `first_day` onward, identical to those of a full build."""
        portfolio = self.portfolio
        enriched = features.enrich_statements(
            self._corrected() if portfolio.apply_corrections else self.statements,
            portfolio.reportable_accounts,
            features.with_trailing_nsf(self.payment_totals),
            portfolio.settings,
        )
        recent = enriched.filter(col("snapshot_month") >= self.first_day)
        return reporting_rows(recent, portfolio.settings)

    def _corrected(self) -> DataFrame:
        corrections = materialize(
            get_latest_corrections(self.portfolio.corrections).select(
                *_STATEMENT_COLUMNS
            )
        )
        originals = union_by_name(
            [self.statements, *self._uncovered_history(corrections)]
        )
        corrected_ids = corrections.select("balance_id")
        unchanged = lookup_join(originals, corrected_ids, ["balance_id"], "left_anti")
        return unchanged.unionByName(corrections)

    def _uncovered_history(self, corrections: DataFrame) -> list[DataFrame]:
        """Reload pre-cutoff statements for accounts whose carryover a correction invalidates.

        This happens when the last pre-cutoff statement is moved to another account or month.
        """
        is_before_cutoff = col("snapshot_month") < self.first_day
        key_cols = ("account_id", "snapshot_month")
        corrected_keys = corrections.select(
            "balance_id", struct(*key_cols).alias("moved_to")
        )
        matched = self.statements.filter(is_before_cutoff).join(
            corrected_keys, "balance_id"
        )
        accounts = matched.filter(col("moved_to") != struct(*key_cols)).select(
            "account_id"
        )
        accounts = materialize(accounts)
        if accounts.isEmpty():
            return []
        raw = self.portfolio.known("raw_monthly_balances")
        history = materialize(
            raw.join(broadcast_if_small(accounts), "account_id", "left_semi")
        )
        return [_prepare_statements(history).filter(is_before_cutoff)]


class InitialLoad:
    """Full history, staged and aggregated once for the initial reporting rows and carryover."""

    def __init__(self, portfolio: Portfolio) -> None:
        self._portfolio = portfolio
        self._raw = {feed: portfolio.known(feed) for feed in _CARRYOVER_RULES}
        self._typed = {
            feed: materialize(_CARRYOVER_RULES[feed].typed(raw))
            for feed, raw in self._raw.items()
        }

    def reporting(self) -> DataFrame:
        """Return all reporting rows for the portfolio."""
        portfolio, (statements, totals) = self._portfolio, self._typed.values()
        enriched = features.enrich_statements(
            portfolio.statements if portfolio.apply_corrections else statements,
            portfolio.reportable_accounts,
            features.with_trailing_nsf(totals),
            portfolio.settings,
        )
        return reporting_rows(enriched, portfolio.settings)

    def store_carry(self, folder: str, first_day: date) -> None:
        """Overwrite the carryover state in `folder`, with `first_day` as the cutoff."""
        for feed, raw in self._raw.items():
            metadata = {
                "first_day": first_day.isoformat(),
                **detect_feed_changes({}, raw).notes,
            }
            carryover = _CARRYOVER_RULES[feed].to_carry([self._typed[feed]], first_day)
            StoredTable(raw.sparkSession, f"{folder}/{feed}").replace(
                carryover, metadata
            )
