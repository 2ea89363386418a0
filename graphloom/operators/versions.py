"""State of a loop in which each round writes only the rows that changed.

The state is a row per key, but a round may change few of them.  ``Versions``
keeps the tables that the rounds wrote, and an aggregate picks the current row
of each key among them.  When many tables have gathered, the newest are merged
up to one that is larger than all after it.  A row is therefore rewritten about
as often as the state doubles, not once a round.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import Scratch

#: Tables that may gather before the newest are merged.
MOST_TABLES = 10


def merge_start(rows: list[int]) -> int:
    """The first table that is no larger than all after it together; ``len(rows)`` if there is none."""
    return next((i for i in range(len(rows) - 1) if rows[i] <= sum(rows[i + 1 :])), len(rows))


class Versions:
    """Written rows of a state; ``pick`` holds the aggregates that choose among the rows of a key."""

    def __init__(self, scratch: Scratch, keys: tuple[str, ...], pick: list[Column]):
        self.scratch, self.keys, self.pick = scratch, keys, pick
        self.older: list[tuple[DataFrame, int]] = []
        self.latest: DataFrame | None = None
        self._rows = 0

    def add(self, changed: DataFrame, observe: Iterable[Column] = ()) -> dict:
        """Write the rows of a round; returns their number as ``rows`` and what was observed."""
        table, seen = self.scratch.write(changed, "state", [F.count(F.lit(1)).alias("rows"), *observe])
        if self.latest is not None:
            self.older.append((self.latest, self._rows))
        self.latest, self._rows = table, seen["rows"]
        start = merge_start([n for _, n in self.older])
        if len(self.older) > MOST_TABLES and start < len(self.older):
            tables = [t for t, _ in self.older[start:]]
            merged, found = self.scratch.write(self._picked(tables), "merged", [F.count(F.lit(1)).alias("rows")])
            self.older[start:] = [(merged, found["rows"])]
            for old in tables:
                self.scratch.release(old)
        return seen

    def rows(self) -> DataFrame:
        """All written rows, several of a key where it changed."""
        return self.scratch.together([*(t for t, _ in self.older), self.latest])

    def current(self) -> DataFrame:
        """One row per key."""
        return self._picked([*(t for t, _ in self.older), self.latest])

    def _picked(self, tables: list[DataFrame]) -> DataFrame:
        rows = self.scratch.together(tables)
        return rows if len(tables) == 1 else rows.groupBy(*self.keys).agg(*self.pick)
