"""Pack the rows of a long-format table into arrays to reduce deduplication and shuffle cost.

The largest table repeats a territory, province and quarter for each of ten sectors. A *bundle*
stores those rows as one array with a slot per common sector. It is built by a fixed-width hash
aggregate, which deduplicates rows on the map side. A row for any other sector gets its own
overflow bundle, so the list of common sectors affects only performance.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metadata columns of a bundle: the overflow member in slot 0, if any, and a bitmask of the slots
# that have a row. The bitmask distinguishes a null value from a missing row.
OVERFLOW_COL = "unusual"
FILLED_MASK_COL = "filled"
BUNDLE_COLUMNS = f"{OVERFLOW_COL} string, {FILLED_MASK_COL} bigint"


@dataclass(frozen=True)
class Bundling:
    """Packing scheme for rows whose keys differ only in ``member``, for up to 62 common values."""

    member: str
    usual: list[str]

    def pack(self, df: DataFrame, keys: list[str], value: str) -> DataFrame:
        """Group rows by ``keys`` and pack ``value`` into an array. Duplicates must be identical."""
        slot, value_col = F.col("_slot"), F.col(value)
        return (
            df.withColumn(
                "_slot", F.array_position(F.lit(self.usual), F.col(self.member))
            )
            .groupBy(*keys, F.when(slot == 0, F.col(self.member)).alias(OVERFLOW_COL))
            .agg(
                F.expr("bit_or(shiftleft(1L, int(_slot)))").alias(FILLED_MASK_COL),
                F.array(
                    *(F.max(F.when(slot == n, value_col)) for n in self._slots())
                ).alias(value),
            )
        )

    def aggregates(
        self, value: str, **agg_funcs: Callable[[Column], Column]
    ) -> list[Column]:
        """Return aggregate expressions that merge bundles element-wise, one array per keyword."""
        slots = [F.col(value)[n] for n in self._slots()]
        arrays = (
            F.array(*map(agg_func, slots)).alias(name)
            for name, agg_func in agg_funcs.items()
        )
        return [F.bit_or(FILLED_MASK_COL).alias(FILLED_MASK_COL), *arrays]

    def row_counts(self) -> Column:
        """Return an aggregate expression that counts rows per slot, including null values."""
        return F.array(
            *(F.sum(F.getbit(FILLED_MASK_COL, F.lit(n))) for n in self._slots())
        )

    def aggregate(
        self,
        bundles: DataFrame,
        keys: list[str],
        value: str,
        partition_keys: Sequence[str] = (),
        **agg_funcs: Callable[[Column], Column],
    ) -> DataFrame:
        """Aggregate ``value`` by ``keys`` and member in packed form, then unpack the result.

        If ``partition_keys`` is given, repartition by them before unpacking, so later windows and
        joins on those keys need no shuffle. Each such group must be of bounded size.
        """
        merged = bundles.groupBy(*keys, OVERFLOW_COL).agg(
            *self.aggregates(value, **agg_funcs)
        )
        if partition_keys:
            # An explicit count stops AQE from coalescing partitions that are small while packed.
            num_partitions = int(
                merged.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            merged = merged.repartition(num_partitions, *partition_keys)
        return self.unpack(merged, *agg_funcs)

    def keep(
        self, bundles: DataFrame, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Mask out members that fail ``predicate`` and drop bundles with no members left.

        Masked values stay in the arrays, so only merge bundles with the same members masked out.
        """
        members = [F.col(OVERFLOW_COL), *map(F.lit, self.usual)]
        keep_mask = sum(
            predicate(member).cast("long") * (1 << n)
            for n, member in enumerate(members)
        )
        masked = bundles.withColumn(
            FILLED_MASK_COL, F.col(FILLED_MASK_COL).bitwiseAND(keep_mask)
        )
        return masked.filter(F.col(FILLED_MASK_COL) != 0)

    def unpack(self, bundles: DataFrame, *array_cols: str) -> DataFrame:
        """Explode to one row per member, replacing each of ``array_cols`` with its element."""
        slot = F.col("_slot")
        members = F.array(F.col(OVERFLOW_COL), *map(F.lit, self.usual))
        return (
            bundles.select("*", F.posexplode(members).alias("_slot", self.member))
            .filter(F.getbit(FILLED_MASK_COL, slot) == 1)
            .withColumns({name: F.get(name, slot) for name in array_cols})
            .drop("_slot", OVERFLOW_COL, FILLED_MASK_COL)
        )

    def _slots(self) -> range:
        return range(len(self.usual) + 1)
