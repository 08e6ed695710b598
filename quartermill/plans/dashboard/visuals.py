"""The input protocol for visuals, and a decorator that exposes them as standalone reports."""

from collections.abc import Callable
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession

from quartermill.operators.selection import SELECT_ALL, Selection
from quartermill.sources.reports import Reports


class Facts(Protocol):
    """Fact tables filtered by slicers, implemented by raw `Reports` and `SettledFacts`.

    `is_shown` returns the date predicate for quarterly facts read through `over_all_time`.
    """

    def over_all_time(self) -> Self: ...
    def is_shown(self) -> Column: ...
    def official(self, rows: DataFrame) -> DataFrame: ...
    def labour(self) -> DataFrame: ...
    def rates(self) -> DataFrame: ...
    def industry_deliveries(self) -> DataFrame: ...
    def industry_bundles(self) -> DataFrame: ...
    def youth(self) -> DataFrame: ...
    def gender_rates(self) -> DataFrame: ...
    def sector_totals(self) -> DataFrame: ...
    def neet(self) -> DataFrame: ...
    def gdp(self, metrics: list[str]) -> DataFrame: ...


def visual(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a query over `Facts` as a report that takes ``(spark, data_dir, selection)``.

    The undecorated query is available as the report's ``of`` attribute.
    """

    def report(
        spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL, **options
    ) -> DataFrame:
        return query(Reports(spark, data_dir, selection), **options)

    for attribute in ("__module__", "__name__", "__qualname__", "__doc__"):
        setattr(report, attribute, getattr(query, attribute))
    report.of = query
    return report
