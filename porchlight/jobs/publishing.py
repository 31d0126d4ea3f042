"""Keep the JSON cells that the app reads in sync with a profile store's typed tables.

Every job that modifies those tables ends its transaction with :func:`publish`, which detects the changes from the
transaction itself. Jobs therefore need no cell-specific logic and cannot leave cells stale.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight import rules
from porchlight.jobs.cells import PUBLISHES_CELLS, with_write_timestamp
from porchlight.jobs.layout import (
    CELLS,
    CITY_DEMANDS,
    GATES,
    LAST_DEMANDS,
    SCORES,
    SEEN,
)
from porchlight.operators import profile_cells as forms
from porchlight.operators.cells import CELL_KEY, CellName, is_cell
from porchlight.operators.frames import union_all
from porchlight.operators.seen import SET_KEY
from porchlight.sources.keys import HashRange, Keys
from porchlight.sources.scratch import materialize
from porchlight.sources.store import Table, Transaction


class CellMapping(NamedTuple):
    """Mapping between a typed table and its JSON cells.

    ``read`` deserialises cells into rows and ``write`` serialises rows into cells. ``names`` lists the table's cells,
    and ``owner`` is the grouping key of the rows that make up one cell.
    """

    read: Callable[[DataFrame], DataFrame]
    write: Callable[[DataFrame], DataFrame]
    names: Collection[CellName]
    owner: Sequence[str] = ("user_id",)


_SCORE_CELLS = [rules.NEEDS_CELL, *((rules.TAGS_FAMILY, tag) for tag in rules.TAGS)]
CELL_MAPPINGS = {
    SCORES: CellMapping(forms.read_scores, forms.write_scores, _SCORE_CELLS),
    SEEN: CellMapping(
        forms.read_seen, forms.write_seen, rules.SEEN_CELLS.values(), SET_KEY
    ),
    CITY_DEMANDS: CellMapping(
        forms.read_city_demands, forms.write_city_demands, [rules.CITY_DEMANDS_CELL]
    ),
    LAST_DEMANDS: CellMapping(
        forms.read_last_demands, forms.write_last_demands, [rules.LAST_DEMAND_CELL]
    ),
    GATES: CellMapping(
        forms.read_gates, forms.write_gates, rules.SCORED_DAYS_CELLS.values(), SET_KEY
    ),
}


@dataclass
class CellPublisher:
    """Publish only the cells affected by a transaction. No-op if publishing is not enabled for the store.

    When a whole table is replaced, its orphaned cells are deleted.

    Attributes:
        work: The transaction whose changes are published.
        audience: Optional key filter, which must cover every changed user.
        stirred: Users whose score cells are rewritten even if their scores did not change.
        whole: Tables in which all rows of each affected owner were written, so no other rows need to be read.
    """

    work: Transaction
    audience: Keys | HashRange | None = None
    stirred: DataFrame | None = None
    whole: Collection[Table] = ()
    _prepared: dict[Table, DataFrame] = field(default_factory=dict, init=False)

    def prepare(self, table: Table) -> None:
        """Precompute the cells of an already written table while other writes are still running."""
        if PUBLISHES_CELLS in self.work.marks:
            self._prepared[table] = materialize(self._cells(table))

    def finish(self) -> None:
        """Write the cells of every table that the transaction modified."""
        modified_tables = [
            table for table in CELL_MAPPINGS if table in self.work.touched
        ]
        if PUBLISHES_CELLS in self.work.marks and modified_tables:
            cells_df = union_all(
                *(
                    self._prepared.get(table) or self._cells(table)
                    for table in modified_tables
                )
            )
            self.work.merge(
                CELLS,
                with_write_timestamp(cells_df).withColumn(
                    "deleted", F.expr("cell_value IS NULL")
                ),
            )

    def _cells(self, table: Table) -> DataFrame:
        mapping = CELL_MAPPINGS[table]
        changes_df = self.work.touched[table]
        if table in self.work.replaced:
            new_cells_df = materialize(mapping.write(changes_df))
            old_cells_df = self.work.read(CELLS).filter(
                reduce(or_, map(is_cell, mapping.names))
            )
            return new_cells_df.union(
                old_cells_df.join(new_cells_df, list(CELL_KEY), "left_anti").selectExpr(
                    *CELL_KEY, "NULL"
                )
            )
        if table in self.whole:
            return mapping.write(changes_df.repartition(*mapping.owner))
        changed_keys_df = changes_df.select(*mapping.owner)
        if table is SCORES and self.stirred is not None:
            changed_keys_df = changed_keys_df.union(self.stirred)
        current_df = self.work.outcome().read(
            table, self.audience or Keys(changed_keys_df.select("user_id"))
        )
        return mapping.write(
            current_df.join(
                changed_keys_df.distinct(), list(mapping.owner), "left_semi"
            )
        )


def publish(
    txn: Transaction,
    key_filter: Keys | HashRange | None = None,
    complete_tables: Collection[Table] = (),
) -> None:
    """Publish the cells affected by ``txn`` in one step. See :class:`CellPublisher`."""
    CellPublisher(txn, key_filter, whole=complete_tables).finish()
