"""Display versions of report tables: money, ratio and percentage text.

Each is one projection of built-in string expressions over an already small
table (channels, states, or a top-k list).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adlens.functions.formats import currency, percentage, ratio_text


def format_channel_report(channel_table: DataFrame) -> DataFrame:
    """Channel table as text: currency spend, revenue and CPM; ratio ROAS; percent CTR."""
    return channel_table.select(
        "channel",
        currency("spend").alias("spend"),
        currency("attributed_revenue").alias("attributed_revenue"),
        ratio_text("roas").alias("roas"),
        percentage("ctr").alias("ctr"),
        currency("cpm").alias("cpm"),
    )


def format_state_report(state_table: DataFrame) -> DataFrame:
    """State summary as text, keeping the rank computed on the numeric ROAS."""
    return state_table.select(
        "rank",
        "state",
        currency("spend").alias("spend"),
        currency("attributed_revenue").alias("attributed_revenue"),
        ratio_text("roas").alias("roas"),
        percentage("ctr").alias("ctr"),
    ).orderBy("rank")


def format_top_campaigns(top: DataFrame) -> DataFrame:
    """Ranked campaign lines as text; campaign names unchanged."""
    return top.select(
        "rank",
        "channel",
        "campaign",
        currency("spend").alias("spend"),
        currency("attributed_revenue").alias("attributed_revenue"),
        ratio_text("roas").alias("roas"),
    ).orderBy("rank")


def format_channel_top_campaigns(top: DataFrame) -> DataFrame:
    """One channel's top campaign lines as text."""
    return top.select(
        "rank",
        "tactic",
        "state",
        "campaign",
        currency("spend").alias("spend"),
        currency("attributed_revenue").alias("attributed_revenue"),
        ratio_text("roas").alias("roas"),
    ).orderBy("rank")
