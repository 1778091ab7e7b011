"""The as-of date and credit policy settings used to build tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from datetime import date
from decimal import Decimal, InvalidOperation

_PARSERS = {date: date.fromisoformat, Decimal: Decimal, int: int}


@dataclass(frozen=True)
class Settings:
    """Run configuration that, together with the input data, fully determines the results.

    No result depends on the wall clock, so any past run can be reproduced from its settings.

    Attributes:
        as_of: The reporting date, used to derive ages, thin-file flags and the report month.
        dpd_30_edge: Maximum days past due in the first delinquency bucket.
        dpd_60_edge: Maximum days past due in the second bucket.
        dpd_90_edge: Maximum days past due in the third bucket.
        charge_off_edge: Maximum days past due before a balance counts as charged off.
        lookback_days: Length of the reporting lookback window; newer borrowers are thin-file.
        reprocess_months: How many months before the latest stored month an incremental run starts.
        recovery_rate: Fraction of a charged-off balance that is expected to be recovered.
        high_nsf_count: Trailing count of insufficient-funds returns that makes an account high risk.
        hot_key_rows: Row count threshold for splitting an account's history across tasks.
            Affects only the query plan, never the result.
    """

    as_of: date = date(2025, 12, 31)
    dpd_30_edge: int = 30
    dpd_60_edge: int = 60
    dpd_90_edge: int = 90
    charge_off_edge: int = 180
    lookback_days: int = 90
    reprocess_months: int = 3
    recovery_rate: Decimal = Decimal("0.15")
    high_nsf_count: int = 2
    hot_key_rows: int = 250_000

    def __post_init__(self) -> None:
        if (
            not 0
            < self.dpd_30_edge
            < self.dpd_60_edge
            < self.dpd_90_edge
            < self.charge_off_edge
        ):
            raise ValueError(
                f"bucket edges must be positive and rising, got {self.bucket_edges}"
            )
        if not 0 <= self.recovery_rate <= 1:
            raise ValueError(
                f"recovery_rate must lie between 0 and 1, got {self.recovery_rate}"
            )
        if min(self.lookback_days, self.high_nsf_count, self.hot_key_rows) < 1:
            raise ValueError(
                "lookback_days, high_nsf_count and hot_key_rows must be positive"
            )
        if self.reprocess_months < 0:
            raise ValueError("reprocess_months must not be negative")

    @property
    def bucket_edges(self) -> tuple[int, int, int, int]:
        """The four delinquency bucket edges in ascending order."""
        return (
            self.dpd_30_edge,
            self.dpd_60_edge,
            self.dpd_90_edge,
            self.charge_off_edge,
        )

    @property
    def loss_rate(self) -> Decimal:
        """Fraction of a charged-off balance that is expected to be lost."""
        return 1 - Decimal(str(self.recovery_rate))

    @property
    def report_month(self) -> date:
        """First day of the month containing the as-of date."""
        return self.month_start(0)

    def month_start(self, months_back: int) -> date:
        """Return the first day of the month `months_back` months before the report month."""
        year, month = divmod(
            self.as_of.year * 12 + self.as_of.month - 1 - months_back, 12
        )
        return date(year, month + 1, 1)

    def month_end(self, months_back: int) -> date:
        """Return the last day of the month `months_back` months before the report month."""
        return date.fromordinal(self.month_start(months_back - 1).toordinal() - 1)

    def overridden(self, overrides: Mapping[str, object]) -> Settings:
        """Return a copy with `overrides` applied; values may be strings, such as CLI arguments."""
        field_types = {field.name: type(field.default) for field in fields(self)}
        parsed = {}
        for name, value in overrides.items():
            if name not in field_types:
                raise ValueError(
                    f"unknown setting {name!r}; choose from {', '.join(field_types)}"
                )
            try:
                parsed[name] = _PARSERS[field_types[name]](str(value))
            except (ValueError, InvalidOperation) as error:
                raise ValueError(f"{value!r} is not a valid {name}") from error
        return replace(self, **parsed)


DEFAULTS = Settings()
