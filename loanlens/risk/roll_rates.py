"""Roll rates between delinquency buckets, with Markov chain forecasts and loss estimates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    transform,
    when,
)

from loanlens.functions.credit import (
    CHARGE_OFF,
    CURRENT,
    KNOWN_BUCKETS,
    PAST_DUE_BUCKETS,
    dpd_bucket,
)
from loanlens.functions.numbers import MONEY_TOTAL, array_sum, money_total, safe_divide
from loanlens.marts.latest import adjacent_month_value
from loanlens.operators import markov
from loanlens.settings import DEFAULTS, Settings

FORECAST_MONTHS = 12

# Per-scenario multiplier on the odds of rolling into a worse bucket.
STRESS_SCENARIOS = {"baseline": 1.0, "adverse": 1.5, "severe": 2.5}


def threshold_impact(statements: DataFrame, trial: Settings) -> DataFrame:
    """Aggregate staged statements by month, existing DPD bucket and bucket under `trial`."""
    return statements.groupBy(
        "snapshot_month_key",
        col("dpd_bucket").alias("default_bucket"),
        dpd_bucket("days_past_due", trial).alias("trial_bucket"),
    ).agg(
        count("*").alias("statement_count"),
        count_distinct("account_id").alias("account_count"),
        money_total("statement_balance_cad").alias("total_balance_cad"),
    )


def _with_previous_month(
    latest_statements: DataFrame, account_master: DataFrame
) -> DataFrame:
    """Return statements with their product and the previous month's bucket and balance, if any."""
    transitions = latest_statements.select(
        "account_id",
        "statement_month",
        "statement_balance_cad",
        col("dpd_bucket").alias("to_bucket"),
        adjacent_month_value("dpd_bucket", -1).alias("from_bucket"),
        adjacent_month_value("statement_balance_cad", -1).alias("from_balance"),
    )
    return transitions.join(
        account_master.select("account_id", "product_type"), "account_id", "left"
    )


def roll_rate_matrix(
    latest_statements: DataFrame, account_master: DataFrame
) -> DataFrame:
    """Compute month-over-month bucket transitions as shares of the source bucket."""
    source_keys = ["statement_month", "product_type", "from_bucket"]
    transition_totals = (
        _with_previous_month(latest_statements, account_master)
        .filter(col("from_bucket").isNotNull())
        .groupBy(*source_keys, "to_bucket")
        .agg(
            count("*").alias("account_count"),
            money_total("from_balance").alias("from_balance_cad"),
        )
    )

    def share(column: str) -> Column:
        return safe_divide(column, F.sum(column).over(Window.partitionBy(*source_keys)))

    return transition_totals.withColumns(
        {
            "roll_rate": share("account_count"),
            "balance_roll_rate": share("from_balance_cad"),
        }
    )


def _product_markov_chains(transitions: DataFrame, settings: Settings) -> DataFrame:
    """Build each product's historical transition `matrix` and report-month distribution.

    The distribution consists of `accounts` and positive `balances` by bucket. Everything is
    computed in one pass over the statements, aggregated to at most one cell per bucket pair.
    """
    is_report_month = col("statement_month") == settings.report_month
    is_outstanding = is_report_month & (col("statement_balance_cad") > 0)
    cell_struct = struct("from_bucket", "to_bucket", "moves", "accounts", "balance")
    product_cells = (
        transitions.filter(col("product_type").isNotNull())
        .groupBy("product_type", "from_bucket", "to_bucket")
        .agg(
            count("from_bucket").alias("moves"),
            count_if(is_report_month).alias("accounts"),
            money_total("statement_balance_cad", where=is_outstanding).alias("balance"),
        )
        .groupBy("product_type")
        .agg(
            collect_list(cell_struct).alias("cells"), F.sum("moves").alias("all_moves")
        )
    )

    states = lit(list(KNOWN_BUCKETS))

    def filter_by_target(bucket: Column) -> Column:
        return F.filter("cells", lambda cell: cell.to_bucket == bucket)

    def count_transitions_from(source: Column) -> Column:
        def count_transitions_to(target: Column) -> Column:
            matching = F.filter(
                filter_by_target(target), lambda cell: cell.from_bucket == source
            )
            return array_sum(matching["moves"])

        return transform(states, count_transitions_to)

    def count_accounts(bucket: Column) -> Column:
        return array_sum(filter_by_target(bucket)["accounts"])

    def sum_balances(bucket: Column) -> Column:
        amounts = filter_by_target(bucket)["balance"]
        zero = lit(0).cast(MONEY_TOTAL)
        return aggregate(
            amounts, zero, lambda total, amount: (total + amount).cast(MONEY_TOTAL)
        )

    counts = transform(states, count_transitions_from)
    return product_cells.select(
        "product_type",
        "all_moves",
        markov.transition_matrix(counts, KNOWN_BUCKETS.index(CHARGE_OFF)).alias(
            "matrix"
        ),
        transform(states, count_accounts).alias("accounts"),
        transform(states, sum_balances).alias("balances"),
    )


def _bucket_of_state() -> Column:
    return lit(list(KNOWN_BUCKETS))[col("state")].alias("dpd_bucket")


def delinquency_forecast(
    latest_statements: DataFrame,
    account_master: DataFrame,
    settings: Settings = DEFAULTS,
    months: int = FORECAST_MONTHS,
) -> DataFrame:
    """Project the report month's accounts forward using each product's historical roll rates.

    Assumes a closed portfolio: no accounts enter or exit, and charge-off is an absorbing state.
    """
    distributions = markov.project_distributions(col("accounts"), col("matrix"), months)
    return (
        _product_markov_chains(
            _with_previous_month(latest_statements, account_master), settings
        )
        .filter(array_max("accounts") > 0)
        .select(
            "product_type", posexplode(distributions).alias("months_ahead", "spread")
        )
        .select("*", posexplode("spread").alias("state", "expected_accounts"))
        .select("product_type", "months_ahead", _bucket_of_state(), "expected_accounts")
    )


def roll_to_loss_provision(
    latest_statements: DataFrame,
    account_master: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each past-due bucket's probability of charge-off before cure, and its provision."""
    probabilities = markov.absorption_probabilities(
        col("matrix"),
        passing=[KNOWN_BUCKETS.index(bucket) for bucket in PAST_DUE_BUCKETS],
        goal=KNOWN_BUCKETS.index(CHARGE_OFF),
        escape=KNOWN_BUCKETS.index(CURRENT),
    )
    balance = col("balances")[col("state")]
    provision = (
        balance.cast("double") * col("loss_probability") * float(settings.loss_rate)
    )
    return (
        _product_markov_chains(
            _with_previous_month(latest_statements, account_master), settings
        )
        .filter(col("all_moves") > 0)
        .select("*", posexplode(probabilities).alias("state", "loss_probability"))
        .select(
            "product_type",
            _bucket_of_state(),
            "loss_probability",
            balance.alias("balance_cad"),
            provision.alias("provision_cad"),
        )
        .filter(col("dpd_bucket").isin(*PAST_DUE_BUCKETS))
    )


def stress_test(
    latest_statements: DataFrame,
    account_master: DataFrame,
    settings: Settings = DEFAULTS,
    scenarios: Mapping[str, float] = STRESS_SCENARIOS,
    months: int = FORECAST_MONTHS,
) -> DataFrame:
    """Project the balance newly charged off within `months`, per product and scenario.

    Each scenario multiplies the odds of every transition to a worse bucket. Balances are fixed at
    their report-month values and transition with their accounts.
    """
    loss_state = KNOWN_BUCKETS.index(CHARGE_OFF)

    def apply_stress(row: Column, source: Column) -> Column:
        factor = col("stress_factor")
        return transform(
            row, lambda p, target: when(target > source, p * factor).otherwise(p)
        )

    def zero_if_charged_off(balance: Column, state: Column) -> Column:
        return when(state == loss_state, 0.0).otherwise(balance.cast("double"))

    factors = map_from_arrays(
        lit(list(scenarios)), lit(list(map(float, scenarios.values())))
    )
    stressed = markov.transition_matrix(
        transform("matrix", apply_stress), absorbing=loss_state
    )
    exposures = transform("balances", zero_if_charged_off)
    return (
        _product_markov_chains(
            _with_previous_month(latest_statements, account_master), settings
        )
        .select("*", explode(factors).alias("scenario", "stress_factor"))
        .select(
            "product_type",
            "scenario",
            "stress_factor",
            array_sum(exposures).alias("exposed_cad"),
            markov.project_distributions(exposures, stressed, months)[months][
                loss_state
            ].alias("charged_off_cad"),
        )
        .filter(col("exposed_cad") > 0)
        .withColumn("loss_cad", col("charged_off_cad") * float(settings.loss_rate))
    )
