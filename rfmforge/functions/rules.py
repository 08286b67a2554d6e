"""Rule tables for campaigns and playbooks, expressed as ordered ``when`` chains.

Each rule is ``(condition, outcome)``; the first matching rule wins.  Keeping
rules as data lets one expression serve every segment of every dataset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: list[tuple[Column, object]], default: object) -> Column:
    expr = None
    for cond, outcome in rules:
        val = outcome if isinstance(outcome, Column) else F.lit(outcome)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    dflt = default if isinstance(default, Column) else F.lit(default)
    return dflt if expr is None else expr.otherwise(dflt)


def name_has(pattern: str, c: str = "segment_label") -> Column:
    """Case-insensitive substring test on a label; NULL never matches."""
    return F.coalesce(F.col(c).rlike(f"(?i)({pattern})"), F.lit(False))


def segment_campaign(recency_days: float = 120, monetary: float = 1000, frequency: float = 5) -> Column:
    """Campaign for a segment: by name first, then by its mean figures."""
    return first_match(
        [
            (name_has("champion"), "vip"),
            (name_has("loyal"), "membership"),
            (name_has("potential|promising"), "nurture"),
            (name_has("risk|lost|attention"), "win_back"),
            (F.col("avg_recency") > recency_days, "reactivation"),
            (F.col("avg_spend") > monetary, "premium_retention"),
            (F.col("avg_frequency") > frequency, "loyalty_ladder"),
        ],
        "standard",
    )


def client_campaign() -> Column:
    """The name-only campaign variant shown on the dashboard."""
    return first_match(
        [
            (name_has("champion|vip"), "vip"),
            (name_has("loyal"), "loyalty"),
            (name_has("risk|lost"), "win_back"),
            (name_has("potential|new"), "nurture"),
        ],
        "standard",
    )


# Free-text offer and channel suggestions for each playbook campaign.
PLAYBOOK_TEXT = {
    "win_back": ("Time-limited comeback discount on the last category bought", "email, sms"),
    "vip": ("Invitation-only early access and a dedicated service line", "email, direct mail"),
    "value_ladder": ("Bundle offer that steps up the basket by one tier", "email, app push"),
    "seasonal_activation": ("Seasonal picks with a small first-order incentive", "social, email"),
}


def playbook_columns(recency_days: float = 120, monetary: float = 1000, frequency: float = 5) -> dict[str, Column]:
    urgency = first_match(
        [
            (F.col("mean_recency") > recency_days, "HIGH"),
            (F.col("mean_monetary") > monetary, "LOW"),
            (F.col("mean_frequency") > frequency, "MEDIUM"),
        ],
        "MEDIUM",
    )
    campaign = first_match(
        [
            (F.col("mean_recency") > recency_days, "win_back"),
            (F.col("mean_monetary") > monetary, "vip"),
            (F.col("mean_frequency") > frequency, "value_ladder"),
        ],
        "seasonal_activation",
    )
    return {"urgency": urgency, "campaign": campaign}
