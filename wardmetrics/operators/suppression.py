"""Cell suppression: suppress small counts, plus complementary cells so that none can be derived.

A *sheet* is a table of counts in which each row's parts add up to its total, and a totals row holds
the column sums. Model it as a bipartite graph, with rows and columns as nodes and each suppressed
cell as an edge between its row and column. A suppressed cell can be derived from the totals exactly
when its edge is a bridge (Gusfield, 1988): values on a cycle can vary without changing any total.

Sheets have few columns but any number of rows. Each row's suppressed cells are stored as a bitmask.
Rows with the same mask are parallel in the graph, so two of them can represent any number. Bridges
are therefore found in a *kernel*: a reduced graph of bounded size, built from row counts per mask.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    array_repeat,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    flatten,
    isnull,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from wardmetrics.functions.logic import lookup
from wardmetrics.functions.reshape import explode_rows
from wardmetrics.operators.cell_ranges import compute_cell_ranges
from wardmetrics.operators.ranking import get_top_rows
from wardmetrics.operators.skew import lookup_join
from wardmetrics.storage.scratch import materialize

# Kernel size and the number of candidate masks per row grow exponentially with the number of parts.
MAX_PARTS = 5

# A kernel must still contain two copies of a mask after one copy is replaced by another mask.
_COPIES = 3


@dataclass(frozen=True)
class SheetLayout:
    """Column layout of a table of counts.

    Attributes:
        key: Columns that identify a sheet. Null is a valid key value.
        line: Column that identifies a row within a sheet. Null only on the totals row.
        parts: Columns of non-negative counts.
        total: Output name for the sum of the parts.
    """

    key: Sequence[str]
    line: str
    parts: Sequence[str]
    total: str = "total"

    def __post_init__(self) -> None:
        if not 2 <= len(self.parts) <= MAX_PARTS:
            raise ValueError(f"A sheet must have from 2 to {MAX_PARTS} parts")

    def suppress(self, counts: DataFrame, threshold: int) -> DataFrame:
        """Return ``measure``, ``small`` and ``published`` for each positive cell, including totals.

        ``published`` is the count, or null if suppressed. Cells at or below ``threshold`` are always
        suppressed. Two steps of complementary suppression then ensure no cell is ``exposed``:

        1. In a row with exactly one small cell, also suppress the smallest remaining part.
        2. If bridges remain, replace the mask of the single row that removes them all with the
           fewest extra cells. Such a row always exists, because the totals row can suppress every
           column that is suppressed in any other row.

        With two parts, this suppresses at most three extra cells for each one that primary
        suppression alone would expose. Ties go to smaller rows, so input order does not matter.
        """
        rows = materialize(self._lines(counts, threshold))
        repaired = lookup_join(
            rows, materialize(self._repairs(rows)), ["place"], "left"
        )
        final_mask = coalesce("repair", "hidden")

        def build_cell(measure: str, bit: int) -> dict[str, object]:
            count = col("counts")[measure]
            return dict(
                measure=measure,
                count=count,
                published=when(~_has_any_bit(final_mask, bit), count),
            )

        cells = repaired.select(
            "place", explode_rows(*(build_cell(*entry) for entry in self._bits.items()))
        )
        is_small = (col("count") <= threshold).alias("small")
        return cells.where(col("count") > 0).select(
            *self._named(), "measure", is_small, "published"
        )

    def exposed(self, cells: DataFrame) -> DataFrame:
        """Return the sheet, row and ``measure`` of each suppressed cell derivable from the totals.

        Uses only public information: ``published`` is null if suppressed, and zero cells have no row.
        """
        rows = self._hidden_masks(cells).withColumn("sheet", col("place.sheet"))
        masks = _with_kernel(rows.groupBy("sheet", "hidden").count())
        bridges = self._bridges(col("hidden"), col("kernel")).alias("bridges")
        exposed_masks = materialize(
            masks.select("sheet", "hidden", bridges).where(col("bridges") != 0)
        )
        return (
            lookup_join(rows, exposed_masks, ["sheet", "hidden"], "inner")
            .withColumn("measure", explode(lit(list(self._bits))))
            .where(_has_any_bit(col("bridges"), lookup(col("measure"), self._bits)))
            .select(*self._named(), "measure")
        )

    def ranges(self, counts: DataFrame, cells: DataFrame) -> DataFrame:
        """Compute the ``low`` and ``high`` bounds that ``cells`` implies for each suppressed cell.

        Assumes the reader knows the totals and that suppressed counts are nonzero. ``high`` is null
        if unbounded. The true ``counts`` only initialize the search: any counts consistent with
        ``cells`` give the same ranges.
        """
        rows = self._summed(counts).join(self._hidden_masks(cells), "place")
        return compute_cell_ranges(rows, list(self._bits)).select(
            *self._named(), "measure", "low", "high"
        )

    def narrow(
        self, counts: DataFrame, cells: DataFrame, least_values: int
    ) -> DataFrame:
        """Return the ``ranges`` with fewer than ``least_values`` feasible values."""
        return self.ranges(counts, cells).where(
            col("high") - col("low") + 1 < least_values
        )

    def widen(
        self, counts: DataFrame, cells: DataFrame, least_values: int
    ) -> DataFrame:
        """In sheets with a ``narrow`` range, suppress the total of each column with a suppressed cell.

        The sheet's rows then no longer constrain each other. With two parts, every cell hidden by
        ``suppress`` has at least ``threshold`` feasible values. ``cells`` is read three times.
        """
        sheet = struct(*self.key).alias("sheet")
        narrow_sheets = materialize(
            self.narrow(counts, cells, least_values).select(sheet).distinct()
        )
        columns = cells.where(isnull("published")).select(sheet, "measure").distinct()
        columns = lookup_join(columns, narrow_sheets, ["sheet"], "left_semi")
        columns = materialize(columns.withColumn("is_tight", lit(True)))
        cell = col("cell")
        keyed_cells = cells.select(sheet, "measure", struct("*").alias("cell"))
        flagged = lookup_join(keyed_cells, columns, ["sheet", "measure"], "left")
        published = when(
            isnull("is_tight") | cell[self.line].isNotNull(), cell["published"]
        )
        return flagged.withColumn(
            "cell", cell.withField("published", published)
        ).select("cell.*")

    @property
    def _bits(self) -> dict[str, int]:
        return {
            measure: 1 << index
            for index, measure in enumerate([*self.parts, self.total])
        }

    def _named(self) -> list[Column]:
        return [col("place.sheet.*"), col("place.line").alias(self.line)]

    def _hidden_masks(self, cells: DataFrame) -> DataFrame:
        """Return the key (``place``) and bitmask (``hidden``) of each row with suppressed cells."""
        row_key = struct(struct(*self.key).alias("sheet"), col(self.line).alias("line"))
        suppressed_by_row = cells.where(isnull("published")).groupBy(
            row_key.alias("place")
        )
        return suppressed_by_row.agg(
            bit_or(lookup(col("measure"), self._bits)).alias("hidden")
        )

    def _summed(self, counts: DataFrame) -> DataFrame:
        """Aggregate ``counts`` and their total per row key (``place``), including totals rows."""
        keyed_counts = counts.select(
            struct(*self.key).alias("sheet"),
            col(self.line).alias("line"),
            struct(*self.parts).alias("given"),
        )
        sums = {part: zeroifnull(F.sum(col("given")[part])) for part in self.parts}
        sums[self.total] = sum(sums.values())
        rows = keyed_counts.groupingSets(
            [["sheet", "line"], ["sheet"]], "sheet", "line"
        ).agg(
            struct(*[count.alias(measure) for measure, count in sums.items()]).alias(
                "counts"
            )
        )
        return rows.select(struct("sheet", "line").alias("place"), "counts")

    def _lines(self, counts: DataFrame, threshold: int) -> DataFrame:
        """Return each row with its ``filled`` (nonzero), ``small`` and initial ``hidden`` bitmasks."""
        cells = [(col("counts")[measure], bit) for measure, bit in self._bits.items()]

        def build_mask(predicate: Callable[[Column], Column]) -> Column:
            return sum(when(predicate(count), bit).otherwise(0) for count, bit in cells)

        small_mask = build_mask(lambda count: count.between(1, threshold))
        large_cells = [
            when(count > threshold, struct(count.alias("count"), lit(bit).alias("bit")))
            for count, bit in cells
        ]
        complementary_bit = when(
            bit_count(small_mask) == 1, least(*large_cells)["bit"]
        ).otherwise(0)
        return self._summed(counts).select(
            "place",
            "counts",
            build_mask(lambda count: count > 0).alias("filled"),
            small_mask.alias("small"),
            (small_mask + complementary_bit).alias("hidden"),
        )

    def _repairs(self, rows: DataFrame) -> DataFrame:
        """For each sheet with a bridge, return the ``place`` of one row and its replacement mask."""
        row_total = col("counts")[self.total].alias("size")
        mask_counts = (
            rows.withColumns(
                {"sheet": col("place.sheet"), "sums": isnull("place.line")}
            )
            .groupBy("sheet", "sums", "filled", "small", "hidden")
            .agg(
                F.count("*").alias("count"),
                F.min(struct(row_total, "place")).alias("least"),
            )
        )

        def is_valid_mask(mask: Column) -> Column:
            covers_small = mask.bitwiseAND(col("small")) == col("small")
            return covers_small & (mask.bitwiseAND(col("filled")) == mask)

        valid_masks = F.filter(
            sequence(lit(1), lit(sum(self._bits.values()))), is_valid_mask
        )
        updated_kernel = array_append(
            _remove_mask(col("kernel"), col("hidden")), col("repair")
        )
        candidates = (
            _with_kernel(mask_counts)
            .where(self._has_bridge(col("kernel")))
            .withColumn("repair", explode(valid_masks))
            # Wrap the updated kernel in an array so it is evaluated once, not at every reference.
            .where(~exists(array(updated_kernel), self._has_bridge))
        )
        extra_cells = bit_count("repair") - bit_count("hidden")
        best_repairs = get_top_rows(
            candidates, ["sheet"], [extra_cells, "sums", "least", "repair"]
        )
        return best_repairs.select("least.place", "repair")

    def _has_bridge(self, kernel: Column) -> Column:
        return exists(
            array_distinct(kernel), lambda mask: self._bridges(mask, kernel) != 0
        )

    def _bridges(self, mask: Column, kernel: Column) -> Column:
        """Return a bitmask of the row's suppressed cells that are bridges.

        A cell is a bridge if no path through other rows connects its column to another in ``mask``.
        """

        def expand_reachable(acc: Column, row_mask: Column) -> Column:
            return when(_has_any_bit(acc, row_mask), acc.bitwiseOR(row_mask)).otherwise(
                acc
            )

        # Each pass over the rows adds at least one column until all reachable columns are found.
        passes = flatten(array_repeat(_remove_mask(kernel, mask), len(self.parts)))
        reachable = {
            bit: aggregate(passes, lit(bit), expand_reachable)
            for bit in self._bits.values()
        }
        return sum(
            (reachable[bit].bitwiseAND(mask) == bit).cast("int") * bit
            for bit in reachable
        )


def _with_kernel(mask_counts: DataFrame) -> DataFrame:
    """Add ``kernel``: the sheet's nonzero masks, repeated ``count`` times, capped at ``_COPIES``."""
    copies = array_repeat("hidden", least("count", lit(_COPIES)).cast("int"))
    sheet_masks = collect_list(when(col("hidden") != 0, copies)).over(
        Window.partitionBy("sheet")
    )
    return mask_counts.withColumn("kernel", flatten(sheet_masks))


def _remove_mask(kernel: Column, mask: Column) -> Column:
    """Remove the first occurrence of ``mask`` from ``kernel``, if present."""
    position = array_position(kernel, mask).cast("int")
    before = F.slice(kernel, 1, position - 1)
    after = F.slice(kernel, position + 1, size(kernel))
    return when(position == 0, kernel).otherwise(concat(before, after))


def _has_any_bit(mask: Column, bits: Column | int) -> Column:
    return mask.bitwiseAND(bits) != 0
