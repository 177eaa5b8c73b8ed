"""A marketing data set and the tables derived from it, as lazy plans.

:class:`MarketingData` holds the raw ad exports and the raw ledger and builds
every model table on demand.  Nothing is read until an action runs, except the
ledger's date span, a one-row aggregate of a day-grain table that turns the
default date range into literals the scans can prune on.

:meth:`MarketingData.select` applies one dashboard selection and returns the
three filtered tables every dashboard view starts from.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.filters import Filters, filter_dates, filter_marketing, flag_selected, ledger_span
from adlens.operators.model import campaign_sums, daily_model, day_totals
from adlens.operators.summary import attribution_sums
from adlens.operators.trends import daily_analysis
from adlens.sources.exports import DEFAULT_EXPORTS, AdExport, marketing_rows, read_exports, read_table
from adlens.sources.ledger import business_rows

Window = tuple[_dt.date, _dt.date] | None

LEDGER_TABLE = "business_daily"


class Selection:
    """The three tables a selection produces, each built when first used.

    ``fm``: marketing rows under every predicate.  ``fb``: ledger rows in the
    date range.  ``daily``: the enriched daily table in the date range, money
    still exact; its ad totals cover every ad row of each day.
    """

    def __init__(self, data: MarketingData, filters: Filters):
        self.data = data
        self.filters = filters

    @cached_property
    def fm(self) -> DataFrame:
        return filter_marketing(self.data.marketing(self.filters.window), self.filters)

    @cached_property
    def fb(self) -> DataFrame:
        f = self.filters
        return filter_dates(self.data.business(f.window), f.start, f.end)

    @cached_property
    def daily(self) -> DataFrame:
        f = self.filters
        return filter_dates(self.data.analysis(f.window), f.start, f.end)

    @cached_property
    def attribution(self) -> DataFrame:
        """Per channel, selected sums beside the daily table's, from one pass over the ad rows."""
        f = self.filters
        return attribution_sums(flag_selected(self.data.marketing(f.window), f), self.fb)


@dataclass
class MarketingData:
    """Raw exports plus ledger, and the model built from them."""

    exports: list[AdExport]
    ledger_raw: DataFrame
    _span: tuple[_dt.date, _dt.date] | None = field(default=None, repr=False)
    _plans: dict = field(default_factory=dict, repr=False)

    def _memo(self, key: tuple, build):
        """Build each plan once per window; DataFrames are immutable, so a
        query that uses a table twice shares one plan."""
        if key not in self._plans:
            self._plans[key] = build()
        return self._plans[key]

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        fmt: str = "parquet",
        exports: tuple[tuple[str, str], ...] = DEFAULT_EXPORTS,
        ledger: str = LEDGER_TABLE,
        **options,
    ) -> MarketingData:
        """Read ``<folder>/<table>.<fmt>`` for each export and the ledger.

        ``options`` are those of ``read_table``, such as the CSV files' ``date_format``.
        """
        return cls(
            exports=read_exports(spark, folder, exports, fmt, **options),
            ledger_raw=read_table(spark, f"{folder}/{ledger}.{fmt}", fmt, **options),
        )

    def marketing(self, window: Window = None) -> DataFrame:
        """Typed marketing rows; ``window`` prunes the export scans by date."""
        return self._memo(("marketing", window), lambda: marketing_rows(self.exports, window))

    def business(self, window: Window = None) -> DataFrame:
        """Typed ledger rows; ``window`` prunes the ledger scan by date."""
        return self._memo(("business", window), lambda: business_rows(self.ledger_raw, window))

    @property
    def span(self) -> tuple[_dt.date, _dt.date]:
        """Earliest and latest ledger date (computed once)."""
        if self._span is None:
            self._span = ledger_span(self.business())
        return self._span

    def daily(self, window: Window = None) -> DataFrame:
        """The daily model (ledger rows with their day's ad totals), money exact.

        A date window applies to both sides: a day's totals only need that
        day's ad rows, so pruning the ad scan leaves them whole.
        """
        def build() -> DataFrame:
            return daily_model(self.business(window), day_totals(self.marketing(window)))

        return self._memo(("daily", window), build)

    def analysis(self, window: Window = None) -> DataFrame:
        """The enriched daily table (28 columns), money exact."""
        return self._memo(("analysis", window), lambda: daily_analysis(self.daily(window)))

    def campaigns(self) -> DataFrame:
        """Lifetime campaign lines over every ad row, money exact."""
        return self._memo(("campaigns",), lambda: campaign_sums(self.marketing()))

    def select(self, filters: Filters | None = None) -> Selection:
        """Apply one dashboard selection; unset dates default to the ledger span."""
        filters = filters or Filters()
        resolved = filters if filters.window is not None else filters.resolved(self.span)
        return Selection(self, resolved)
