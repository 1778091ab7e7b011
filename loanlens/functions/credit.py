"""Credit business rules shared across tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from loanlens.functions.columns import as_column
from loanlens.settings import DEFAULTS, Settings

# Delinquency bucket labels. These stay fixed even if the bucket edges are reconfigured.
CURRENT = "current"
PAST_DUE_BUCKETS = ("dpd_1_30", "dpd_31_60", "dpd_61_90", "dpd_91_180")
CHARGE_OFF = "charge_off"
UNKNOWN = "unknown"
KNOWN_BUCKETS = (CURRENT, *PAST_DUE_BUCKETS, CHARGE_OFF)
ALL_BUCKETS = (*KNOWN_BUCKETS, UNKNOWN)

# Days-past-due thresholds above which finance treats an account as delinquent or in default. They
# come from accounting rules, so they are independent of the bucket edges.
DELINQUENT_AFTER_DAYS = 30
DEFAULT_AFTER_DAYS = 90


def dpd_bucket(days_past_due: Column | str, settings: Settings = DEFAULTS) -> Column:
    """Map days past due to a delinquency bucket. Upper bounds are inclusive."""
    days = as_column(days_past_due)
    label = when(days.isNull() | (days < 0), UNKNOWN).when(days == 0, CURRENT)
    for upper_bound, bucket in zip(settings.bucket_edges, PAST_DUE_BUCKETS):
        label = label.when(days <= upper_bound, bucket)
    return label.otherwise(CHARGE_OFF)


def is_charged_off() -> Column:
    """Return whether the row's `dpd_bucket` is the charge-off bucket."""
    return col("dpd_bucket") == CHARGE_OFF


def expected_loss(balance: Column | str, settings: Settings = DEFAULTS) -> Column:
    """Return the loss on a charged-off balance net of assumed recovery, rounded to cents."""
    return F.round(as_column(balance) * lit(settings.loss_rate), 2)
