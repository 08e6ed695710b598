"""Apply a table of saved selections to fact tables in bulk, using joins.

A *view* is one territory with the filters that a selection applies to one kind of fact. Selections
that differ only in slicers which do not apply to a fact share a view, and each view is computed
once. A selected row's ``territory_id`` is replaced by its view ID, so per-territory aggregations
run per view. `SavedSelections.per_selection` then joins the results back to the selections.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.concurrency import run_concurrently
from quartermill.model import TERRITORY_KEY
from quartermill.operators.bundles import Bundling
from quartermill.operators.selection import VISIBLE_COL
from quartermill.operators.skew import join_summary
from quartermill.storage import stage

# A territory is joined to its views in one task, so its provinces are pre-aggregated before any
# visual shuffles them. Above this many province and selection rows, it is skewed and is split.
MAX_TOGETHER = 128

# Maximum number of territories treated as skewed. Any other holds less than 0.1% of the rows.
MAX_CROWDED = 1_000

# A skewed territory is split by province, or into this many salt buckets if the fact has none.
SALT_BUCKETS = 64

# Slicer columns that only some facts have. No fact has both.
_KINDS = ("sector", "scenario")
_PLAIN = "plain"
_SELECTION_TERRITORY_KEY = ["selection_id", *TERRITORY_KEY]

type YearTest = Callable[[Column], Column]


def _matches_filter(picked: Column, value: Column) -> Column:
    return picked.isNull() | F.coalesce(F.array_contains(picked, value), F.lit(False))


def _as_set(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.sort_array(F.array_distinct(values)))


def _selected_territories(
    selections: DataFrame, areas: DataFrame, places: DataFrame
) -> DataFrame:
    """Return each selection's territories, with a hash of its ``provinces`` (null if unfiltered)."""
    province_hash = F.struct(
        *(F.bit_xor(F.xxhash64("province", F.lit(seed))) for seed in (0, 1))
    )
    explicit = areas.distinct().groupBy(_SELECTION_TERRITORY_KEY)
    explicit = explicit.agg(
        F.when(F.bool_and(F.isnotnull("province")), province_hash).alias("provinces")
    )
    unrestricted = selections.select("selection_id").join(
        areas, "selection_id", "left_anti"
    )
    expanded = join_summary(
        places.select(TERRITORY_KEY).distinct(), unrestricted, [], *TERRITORY_KEY
    )
    return explicit.unionByName(expanded, allowMissingColumns=True)


def _is_skewed(*tables: DataFrame) -> Column:
    """Return a predicate matching territories whose total row count exceeds the skew threshold."""
    keys = reduce(DataFrame.union, (df.select(TERRITORY_KEY) for df in tables))
    skewed = (
        keys.groupBy(TERRITORY_KEY)
        .count()
        .filter(F.col("count") > MAX_TOGETHER)
        .dropna()
    )
    most_skewed = skewed.orderBy(F.desc("count")).take(MAX_CROWDED)
    return F.col("territory_id").isin([territory_id for territory_id, _ in most_skewed])


def _piece(is_crowded: Column) -> Column:
    return F.when(is_crowded, F.col("province")).otherwise("").alias("_piece")


def _salt_bucket_count(is_crowded: Column) -> Column:
    return F.when(is_crowded, SALT_BUCKETS).otherwise(1)


@dataclass(frozen=True)
class SavedSelections:
    """Deduplicated views, with their mappings to provinces and to selections.

    A slicer is unset if its list is empty or null, its scenario is null, or it has no areas.
    """

    views: DataFrame
    view_provinces: DataFrame
    owners: DataFrame
    is_crowded: Column

    @classmethod
    def of(cls, selections: DataFrame, areas: DataFrame, places: DataFrame) -> Self:
        """Resolve ``dashboard_selections`` and ``selection_areas`` against the places in the facts.

        ``places`` holds distinct (territory, province) pairs. The province may be null.
        """
        filters_by_kind = {
            _PLAIN: F.lit(None).cast("array<string>"),
            "sector": _as_set(F.col("sectors")),
            "scenario": _as_set(F.array_compact(F.array("scenario"))),
        }
        kinds = F.array(
            *(F.struct(F.lit(kind), values) for kind, values in filters_by_kind.items())
        )
        territories = _selected_territories(selections, areas, places)
        view_json = F.to_json(
            F.struct(*TERRITORY_KEY, "provinces", "_years", "_kind", "_picked")
        )
        selection_views = stage(
            join_summary(
                territories, selections, ["selection_id"], salt_by="territory_id"
            )
            .withColumn("_years", _as_set(F.col("years")))
            .select(
                *_SELECTION_TERRITORY_KEY,
                "provinces",
                "_years",
                F.inline(kinds).alias("_kind", "_picked"),
            )
            .withColumns(
                {"digest": F.md5(view_json), "_view": F.monotonically_increasing_id()}
            ),
            "selection-views",
        )
        first_row = F.min_by(F.struct("*"), "_view").alias("first")
        distinct_views = (
            selection_views.groupBy("digest").agg(first_row).select("first.*")
        )
        has_all_provinces = F.isnull("provinces")
        view_cols = ["_view", "_kind", "_years", "_picked"]
        is_skewed = _is_skewed(places, areas, selection_views)
        split_keys = (
            places.dropna().select(*TERRITORY_KEY, _piece(is_skewed)).distinct()
        )
        full_views = join_summary(
            split_keys,
            distinct_views.filter(has_all_provinces),
            TERRITORY_KEY,
            "_piece",
        )
        partial_views = (
            areas.distinct()
            .join(distinct_views.filter(~has_all_provinces), _SELECTION_TERRITORY_KEY)
            .groupBy(*TERRITORY_KEY, _piece(is_skewed), *view_cols)
            .agg(F.collect_list("province").alias("_provinces"))
        )
        selection_digests = selection_views.select(*_SELECTION_TERRITORY_KEY, "digest")
        salt = F.pmod(F.hash("_view"), _salt_bucket_count(is_skewed))
        tables = [
            distinct_views.select(*TERRITORY_KEY, salt.alias("_lane"), *view_cols),
            full_views.select(*TERRITORY_KEY, "_piece", *view_cols).unionByName(
                partial_views, allowMissingColumns=True
            ),
            join_summary(
                selection_digests,
                distinct_views["digest", "_view"],
                ["digest"],
                "selection_id",
            ),
        ]
        staged = run_concurrently(
            selection_views.sparkSession, lambda rows: stage(rows, "views"), tables
        )
        return cls(*staged, is_skewed)

    def per_view(
        self,
        fact: DataFrame,
        bundling: Bundling | None = None,
        needed: Callable[[YearTest, Column], Column] | None = None,
    ) -> DataFrame:
        """Replicate each fact row for every view that matches its area, sector and scenario.

        `VISIBLE_COL` flags rows within the view's years. Rows from other years are retained,
        subject to the optional ``needed`` predicate, which takes the year filter and the row's
        year. A fact with bundled sectors is replicated without unpacking the bundles.
        """
        columns = [*fact.columns, bundling and bundling.member]
        kind = next((column for column in _KINDS if column in columns), _PLAIN)
        if "province" in columns:
            joined = (
                fact.filter(F.isnotnull("province"))
                .select("*", _piece(self.is_crowded))
                .join(
                    self.view_provinces.filter(F.col("_kind") == kind),
                    [*TERRITORY_KEY, "_piece"],
                )
                .filter(_matches_filter(F.col("_provinces"), F.col("province")))
            )
        else:
            views = self.views.filter(F.col("_kind") == kind)
            salts = F.explode(
                F.sequence(F.lit(0), _salt_bucket_count(self.is_crowded) - 1)
            )
            joined = fact.withColumn("_lane", salts).join(
                views, [*TERRITORY_KEY, "_lane"]
            )

        member_filter, year_filter = (
            partial(_matches_filter, F.col(name)) for name in ("_picked", "_years")
        )
        if bundling:
            joined = bundling.keep(joined, member_filter)
        elif kind != _PLAIN:
            joined = joined.filter(member_filter(F.col(kind)))
        if VISIBLE_COL in columns:
            year = (
                F.col("gdp_year") if "gdp_year" in columns else F.year("quarter_start")
            )
            joined = joined.withColumn(VISIBLE_COL, year_filter(year))
            if needed:
                joined = joined.filter(F.col(VISIBLE_COL) | needed(year_filter, year))
        return joined.withColumn("territory_id", F.col("_view")).select(fact.columns)

    def per_selection(self, rows: DataFrame) -> DataFrame:
        """Replicate a view's rows per matching ``selection_id`` and restore ``territory_id``."""
        view_selections = self.owners.select("_view", *_SELECTION_TERRITORY_KEY)
        return (
            rows.withColumnRenamed("territory_id", "_view")
            .join(view_selections, "_view")
            .drop("_view")
        )
