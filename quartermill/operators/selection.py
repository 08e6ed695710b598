"""Dashboard slicers: one selection that filters every fact related to its dimensions."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Flags rows that match the date slicers, for facts that also retain rows from other dates.
VISIBLE_COL = "_shown"


@dataclass(frozen=True)
class Selection:
    """The slicer values selected by a dashboard user. A slicer set to ``None`` applies no filter.

    As in a star schema, a slicer filters only the facts that have its column: selecting provinces
    does not affect the territory-level youth and gender facts. ``provinces`` matches names in any
    territory. ``areas`` holds (territory, province) pairs, where a ``None`` province matches all.
    """

    first_year: int | None = None
    last_year: int | None = None
    quarters: Sequence[int] | None = None
    territories: Sequence[int] | None = None
    provinces: Sequence[str] | None = None
    areas: Sequence[tuple[int, str | None]] | None = None
    official_only: bool = False
    sectors: Sequence[str] | None = None
    genders: Sequence[str] | None = None
    scenarios: Sequence[str] | None = None

    def over_all_time(self) -> Self:
        """Return a copy without date slicers, for measures that need unselected periods."""
        return replace(self, first_year=None, last_year=None, quarters=None)

    def filter(self, fact: DataFrame) -> DataFrame:
        """Apply all slicers except ``official_only``, which requires a join to the province list."""
        columns = set(fact.columns)
        filters = {
            "territory_id": self.territories,
            "province": self.provinces,
            "sector": self.sectors,
            "gender": self.genders,
            "scenario": self.scenarios,
        }
        for column, values in filters.items():
            if values is not None and column in columns:
                fact = fact.filter(F.col(column).isin(list(values)))
        if self.areas is not None:
            fact = fact.filter(self._in_areas("province" in columns))
        for column in columns & {"quarter_start", "date"}:
            fact = fact.filter(self.shows(F.col(column)))
        if "gdp_year" in columns:
            fact = fact.filter(self.shows_year(F.col("gdp_year")))
        return fact

    def mark_shown(self, fact: DataFrame) -> DataFrame:
        """Add the `VISIBLE_COL` flag to a quarterly or yearly fact."""
        if "gdp_year" in fact.columns:
            return fact.withColumn(VISIBLE_COL, self.shows_year(F.col("gdp_year")))
        return fact.withColumn(VISIBLE_COL, self.shows(F.col("quarter_start")))

    def shows(self, date: Column) -> Column:
        """Return a predicate that checks ``date`` against the date slicers."""
        # Date bounds are pushed down to the Parquet scan; a filter on year(date) would not be.
        predicate = F.lit(True)
        if self.first_year is not None:
            predicate &= date >= datetime.date(self.first_year, 1, 1)
        if self.last_year is not None:
            predicate &= date <= datetime.date(self.last_year, 12, 31)
        if self.quarters is not None:
            predicate &= F.quarter(date).isin(list(self.quarters))
        return predicate

    def shows_year(self, year: Column) -> Column:
        """Return a predicate that checks ``year`` against the year slicers."""
        predicate = F.lit(True)
        if self.first_year is not None:
            predicate &= year >= self.first_year
        if self.last_year is not None:
            predicate &= year <= self.last_year
        return predicate

    def _in_areas(self, has_province: bool) -> Column:
        territory = F.col("territory_id")
        matches_territory = territory.isin([area[0] for area in self.areas])
        if not has_province:
            return matches_territory
        full_territories = [
            territory_id for territory_id, province in self.areas if province is None
        ]
        province_keys = [
            f"{territory_id}:{province}"
            for territory_id, province in self.areas
            if province is not None
        ]
        matches_province = F.concat_ws(":", territory, "province").isin(province_keys)
        return matches_territory & (territory.isin(full_territories) | matches_province)


SELECT_ALL = Selection()
