"""Milestone, hypercare and labelling expressions of the delivery dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Milestone codes in project order: plan, hand-over to delivery, user acceptance,
# go-live, transition to support.
MILESTONES = ["PLA", "HTD", "UAT", "GLD", "TTS"]
STATUS_MILESTONES = ["HTD", "UAT", "GLD", "TTS"]

# Country groups of the European region split, matched on the exact country text.
EUROPE_GROUPS = {
    "Central Europe": ["Germany", "Austria", "Switzerland", "Netherlands", "Belgium"],
    "North Europe": [
        "Jersey", "United Kingdom", "Ireland", "Gibraltar", "Finland",
        "Sweden", "Norway", "Iceland", "Denmark",
    ],
    "South Europe": [
        "Portugal", "Andorra", "Spain", "France", "Réunion",
        "Holy See (Vatican City State)", "Italy", "Cyprus", "Israel", "Greece",
    ],
}

SOW_APPROVED = "Available, and approved by Customer"


def as_date(ts: Column) -> Column:
    """Calendar date of a timestamp (time of day dropped)."""
    return F.to_date(ts)


def milestone_status(actual: Column, planned: Column) -> Column:
    """First rule that holds: no actual date, ``Not Started``; actual on or before
    planned, ``On Time``; no planned date, ``Not Planned``; otherwise ``Delayed``.
    Both inputs are dates."""
    return (
        F.when(actual.isNull(), F.lit("Not Started"))
        .when(actual <= planned, F.lit("On Time"))
        .when(planned.isNull(), F.lit("Not Planned"))
        .otherwise(F.lit("Delayed"))
    )


def lead_days(end: Column, start: Column) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL when either is NULL."""
    return F.datediff(end, start).cast("int")


def in_hypercare(gld_actual: Column, tts_actual: Column, as_of_date: Column) -> Column:
    """``Yes`` when go-live is strictly before the day and hand-over to support is
    missing or strictly after it, otherwise ``No``."""
    return (
        F.when(
            (gld_actual < as_of_date) & (tts_actual.isNull() | (tts_actual > as_of_date)),
            F.lit("Yes"),
        ).otherwise(F.lit("No"))
    )


def map_category(value: Column, groups: dict[str, list[str]] = EUROPE_GROUPS) -> Column:
    """Label of the group whose members contain ``value`` exactly, else NULL."""
    expr = None
    for label, members in groups.items():
        cond = value.isin(members)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def display_label(*cols: Column) -> Column:
    """Non-NULL parts joined by ``', '``; all NULL gives an empty string."""
    return F.concat_ws(", ", *cols)


def fill_missing(value: Column, label: str = "Missing") -> Column:
    return F.coalesce(value, F.lit(label))


def approval_status(value: Column, approved: str = SOW_APPROVED) -> Column:
    """``On Target`` for the exact approved text, ``Missing`` for NULL, else ``Off Target``."""
    return (
        F.when(value.isNull(), F.lit("Missing"))
        .when(value == F.lit(approved), F.lit("On Target"))
        .otherwise(F.lit("Off Target"))
    )
