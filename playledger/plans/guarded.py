"""A warehouse that enforces key and check constraints on every write, as a database would."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from playledger.operators.frames import WriteMetrics
from playledger.operators.guard import find_violating_rows
from playledger.schema import WAREHOUSE_TABLES
from playledger.sources.scratch import ScratchSpace
from playledger.sources.store import (
    ENFORCE_CONSTRAINTS_PROPERTY,
    Append,
    Replace,
    TableStore,
)

_CONSTRAINED_TABLES = {table.name: table for table in WAREHOUSE_TABLES}


@dataclass(frozen=True)
class ViolationCounts:
    """Counts of batch rows that fail a row-level check or conflict on a key. A row can do both."""

    invalid_rows: int
    conflicting_rows: int

    def __bool__(self) -> bool:
        return bool(self.invalid_rows or self.conflicting_rows)


class ConstraintViolationError(ValueError):
    """Raised when a commit would violate a key or check constraint. Nothing is committed."""


class GuardedStore(TableStore):
    """A table store that rejects writes violating a warehouse table's constraints.

    This applies to every job that uses the store: loads, merges, streams, table adoption and
    restores. They raise ``ConstraintViolationError``, and the violating rows are quarantined in
    ``refusals``. After the first commit, the warehouse rejects writes from a plain ``TableStore``.
    """

    _vetted: str | None = None

    @property
    def refusals(self) -> TableStore:
        """The quarantine store, holding the violating rows of each table's last rejected batch."""
        return TableStore(self.spark, self.location("refusals"))

    def vet(
        self,
        name: str,
        read_batch: Callable[[], DataFrame],
        read_existing: Callable[[], DataFrame],
    ) -> None:
        if name not in _CONSTRAINED_TABLES or name == self._vetted:
            return
        if violations := self._offences(name, read_batch(), read_existing()):
            raise ConstraintViolationError(
                f"{name} refused {violations}; see {self.refusals.root}"
            )

    def offer(self, name: str, batch: DataFrame) -> tuple[int, ViolationCounts]:
        """Append a batch only if it has no violations. Return its row count and violation counts.

        Numeric columns may have wider types than the table's. Missing columns take their defaults.
        """
        table = _CONSTRAINED_TABLES[name]
        metrics = WriteMetrics(expr("count(*) AS rows"))
        missing_fields = (
            field for field in table.fields if field.name not in batch.columns
        )
        defaults = {
            f.name: expr(f.default or "NULL").cast(f.type) for f in missing_fields
        }
        self.declare(name, table.ddl)
        with ScratchSpace(self.spark) as scratch:
            staged = scratch.materialize(metrics.watch(batch.withColumns(defaults)))
            violations = self._offences(name, staged, self.read(name))
            if not violations:
                self._vetted = name
                try:
                    self.commit({name: Append(table.conform(staged))})
                finally:
                    self._vetted = None
        return metrics.result().rows, violations

    def _publish(self, version: str, tables: Mapping, properties: dict) -> None:
        super()._publish(
            version, tables, {**properties, ENFORCE_CONSTRAINTS_PROPERTY: True}
        )

    def _offences(
        self, name: str, batch: DataFrame, existing: DataFrame
    ) -> ViolationCounts:
        metrics = WriteMetrics(
            *(count_if(flag).alias(flag) for flag in ("is_invalid", "conflicts"))
        )
        with ScratchSpace(self.spark) as scratch:
            violating_df = find_violating_rows(
                _CONSTRAINED_TABLES[name], batch, existing, scratch
            )
            violating_df = scratch.materialize(metrics.watch(violating_df))
            if violations := ViolationCounts(*metrics.result()):
                self.refusals.commit({name: Replace(violating_df)})
        return violations
