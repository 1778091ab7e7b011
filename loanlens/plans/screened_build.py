"""Build from valid rows only, producing a reporting table with one row per account and month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loanlens.marts import features, names, reporting
from loanlens.marts.controls import control_aggregates
from loanlens.marts.portfolio import Portfolio
from loanlens.marts.warehouse import Warehouse, new_run_id
from loanlens.operators.joins import union_by_name
from loanlens.plans.build import record_checks
from loanlens.plans.reporting_runs import LAST_REBUILD
from loanlens.plans.summary_runs import rebuild_summary
from loanlens.quality.checks import CheckReport
from loanlens.quality.screening import GRAINS, VALID_OUTCOME, validate_rows
from loanlens.storage.scratch import transient_scratch


@dataclass(frozen=True)
class ValidatedBuild:
    """The stored rows of each table with their `outcome`, and check results for the valid data."""

    tables: dict[str, DataFrame]
    checks: CheckReport

    def overview(self) -> DataFrame:
        """Return the row count and control total per table and outcome."""
        return union_by_name(
            df.groupBy(lit(name).alias("table_name"), "outcome").agg(
                *control_aggregates(name)
            )
            for name, df in self.tables.items()
        )


def build_validated(portfolio: Portfolio, warehouse: Warehouse) -> ValidatedBuild:
    """Rebuild the reporting table and its summary from the rows that pass `validate_rows`.

    Each staging table is written in full to the `screening` layer, partitioned by outcome. All
    partitions other than `VALID_OUTCOME` serve as its quarantine.
    """
    settings = portfolio.settings
    metadata = {"run_id": new_run_id()}
    labeled_inputs = {}
    valid_inputs = {names.RISK_BANDS: portfolio.risk_bands}
    for name in GRAINS:
        table = warehouse.table("screening", name, partition_by="outcome")
        with transient_scratch(warehouse.spark):
            table.replace(
                validate_rows(name, portfolio.table(name), valid_inputs, settings),
                metadata,
            )
        labeled_inputs[name], valid_inputs[name] = table.read(), table.read(
            [VALID_OUTCOME]
        ).drop("outcome")

    dimensions = (
        valid_inputs[name]
        for name in (names.ACCOUNTS, names.BORROWERS, names.RISK_BANDS)
    )
    monthly_payments = features.with_trailing_nsf(
        features.monthly_payment_totals(valid_inputs[names.PAYMENTS])
    )
    with transient_scratch(warehouse.spark):
        enriched_df = features.enrich_statements(
            valid_inputs[names.STATEMENTS],
            reporting.reportable_accounts(*dimensions),
            monthly_payments,
            settings,
        )
        reporting_df, table = (
            reporting.reporting_rows(enriched_df, settings),
            warehouse.reporting(),
        )
        output_df = reporting.with_audit_columns(
            reporting_df, metadata["run_id"], settings
        )
        derived = reporting.derived_columns(metadata["run_id"], settings)
        table.replace(
            output_df, {**metadata, LAST_REBUILD: table.head().version + 1}, derived
        )
    rebuild_summary(warehouse, metadata["run_id"])

    outputs = {names.REPORTING: table.read(), names.SUMMARY: warehouse.summary().read()}
    labeled_outputs = {
        name: df.withColumn("outcome", lit("built")) for name, df in outputs.items()
    }
    return ValidatedBuild(
        labeled_inputs | labeled_outputs,
        record_checks(warehouse, valid_inputs | outputs, metadata["run_id"]),
    )
