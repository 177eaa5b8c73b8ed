"""DataFrame-to-DataFrame operators: model tables, filters, breakdowns, trends,
summaries, report formats and data-quality checks."""
