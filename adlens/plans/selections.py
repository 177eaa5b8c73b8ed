"""Named selections and parameters of the standard dashboard views."""

from __future__ import annotations

import datetime as _dt

from adlens.operators.filters import Filters

# An explicit dashboard selection: calendar 2024, two channels, three states,
# three tactics, rows with ROAS of at least 1 and spend of at least 10.
EXAMPLE_SELECTION = Filters(
    start=_dt.date(2024, 1, 1),
    end=_dt.date(2024, 12, 31),
    channels=("Facebook", "Google"),
    states=("CA", "TX", "NY"),
    tactics=("Prospecting", "Retargeting", "Search"),
    min_roas=1.0,
    min_spend=10.0,
)

# The holiday season of 2024, for date-range views of the daily table.
HOLIDAY_RANGE = (_dt.date(2024, 11, 1), _dt.date(2024, 12, 31))

# Campaign names used by the drill-down views.
ALWAYS_ON_CAMPAIGN = "FB | Always-On | Prospecting | Broad US"
BRAND_SEARCH_CAMPAIGN = "GGL | Search - Brand | Exact | Core Terms"

# A campaign line for the line-level drill-down: channel, tactic, state, name.
ALWAYS_ON_LINE = ("Facebook", "Prospecting", "CA", ALWAYS_ON_CAMPAIGN)

# Campaign lines must spend at least this much to enter the revenue ranking.
CAMPAIGN_SPEND_FLOOR = 1000.0
