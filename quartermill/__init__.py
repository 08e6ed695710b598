"""Labour-market statistics on Spark: from report workbooks to facts, forecasts and dashboards."""

__version__ = "0.1.0"
