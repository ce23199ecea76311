"""Report sections that can be displayed individually or stored as one long-format table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.operators.frames import union_by_name


@dataclass(frozen=True)
class Section:
    """A named table with up to two key columns and an optional column to sort by in descending order."""

    name: str
    table: DataFrame
    key: Sequence[str] = ()
    highest_first: str | None = None

    def for_display(self) -> DataFrame:
        """Return the table sorted by ``highest_first`` descending, then by the key columns."""
        sort_columns = (
            [F.desc_nulls_last(self.highest_first)] if self.highest_first else []
        )
        sort_columns += [F.asc_nulls_last(name) for name in self.key]
        return self.table.orderBy(*sort_columns) if sort_columns else self.table

    def cells(self) -> DataFrame:
        """Unpivot the non-key columns into rows of ``section``, ``key_1``, ``key_2``, ``measure`` and ``value``."""
        key_1, key_2 = [*map(F.col, self.key), *[F.lit(None)] * (2 - len(self.key))]
        measures = [name for name in self.table.columns if name not in self.key]
        values = F.array(*(F.col(name).cast("string") for name in measures))
        return self.table.select(
            F.lit(self.name).alias("section"),
            key_1.cast("string").alias("key_1"),
            key_2.cast("string").alias("key_2"),
            F.inline(F.arrays_zip(F.lit(measures), values)).alias("measure", "value"),
        )


def unpivot_sections(sections: Iterable[Section]) -> DataFrame:
    """Unpivot all sections and union them into one long-format table of strings."""
    return union_by_name(section.cells() for section in sections)
