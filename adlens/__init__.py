"""adlens: marketing analytics on Spark.

Clean and combine ad-platform exports, join them to the daily business ledger
and compute return on ad spend, acquisition cost, margins and attribution,
with channel, campaign, state and tactic breakdowns, calendar trends,
percentile alerts, validation reports and CSV exports.  Every operator is a
function from DataFrames to DataFrames built from Spark's own expressions.
"""

from adlens.operators.filters import Filters
from adlens.plans.data import MarketingData, Selection

__all__ = ["Filters", "MarketingData", "Selection"]
