"""Operators for a wide-column table stored as cell rows: ``(row_key, col_family, qualifier, cell_value)``.

Except for :func:`current`, all operators expect one row per cell.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.operators.frames import union_all

CellName = tuple[str, str]

CELL_KEY = ("row_key", "col_family", "qualifier")
REGEX_SCAN_LIMIT = 500
FILTERED_SCAN_LIMIT = 30

_COMPARISON_OPERATORS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


@dataclass(frozen=True)
class CellFilter:
    """Bytewise comparison of a cell value with a string. Rows missing the cell pass unless ``required`` is set."""

    cell: CellName
    sign: str
    text: str
    required: bool = False

    def __post_init__(self) -> None:
        if self.sign not in _COMPARISON_OPERATORS:
            raise ValueError(
                f"unknown comparison {self.sign!r}; use one of {', '.join(_COMPARISON_OPERATORS)}"
            )

    def verdict(self) -> Column:
        """Return an aggregate expression over a row's cells that is true if the row passes the filter."""
        condition = _COMPARISON_OPERATORS[self.sign](F.col("cell_value"), self.text)
        return F.coalesce(
            F.bool_and(F.when(is_cell(self.cell), condition)), F.lit(not self.required)
        )


def is_cell(cell: CellName) -> Column:
    """Return a predicate that matches the given column family and qualifier."""
    return (F.col("col_family") == cell[0]) & (F.col("qualifier") == cell[1])


def to_cells(
    rows: DataFrame, key: str, cell: tuple[str | Column, str | Column], value: Column
) -> DataFrame:
    """Convert each row to one cell, using the ``key`` column cast to string as the row key."""
    return rows.select(F.expr(f"string({key})"), *map(F.lit, cell), value).toDF(
        *CELL_KEY, "cell_value"
    )


def current(versions: DataFrame) -> DataFrame:
    """Return the latest version of each cell by ``written_at``. Filters on the cell name are still pushed down."""
    return versions.groupBy(*CELL_KEY).agg(
        F.expr("max_by(cell_value, written_at) AS cell_value"),
        F.expr("max(written_at) AS written_at"),
    )


def lookup_cells(
    cells: DataFrame, keys: DataFrame, family: str, qualifiers: Sequence[str]
) -> DataFrame:
    """Return the given columns of one family for each ``row_key`` in ``keys``, which can be arbitrarily large."""
    selected_cells = cells.filter(
        (F.col("col_family") == family) & F.col("qualifier").isin(*qualifiers)
    )
    return selected_cells.join(
        keys.select("row_key").distinct(), "row_key", "left_semi"
    )


def without(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Drop cells that match ``deletes`` on row key, family and qualifier. An empty or null family drops the row."""
    is_row_delete = "coalesce(col_family, '') = ''"
    remaining = cells.join(
        deletes.filter(is_row_delete).select("row_key").distinct(),
        "row_key",
        "left_anti",
    )
    cell_deletes = deletes.filter(f"NOT {is_row_delete}").select(*CELL_KEY).distinct()
    return remaining.join(cell_deletes, list(CELL_KEY), "left_anti")


def scan_rows(cells: DataFrame) -> DataFrame:
    """Collect each row's cells into a sorted array of ``(name, content)``, including the row key as ``rowKey``."""
    cell_struct = (
        "struct(concat(col_family, ':', qualifier) AS name, cell_value AS content)"
    )
    key_struct = "struct('rowKey' AS name, row_key AS content)"
    sorted_cells = F.expr(
        f"sort_array(concat(collect_list({cell_struct}), array({key_struct}))) AS cells"
    )
    return cells.groupBy("row_key").agg(sorted_cells)


def scan_where(
    cells: DataFrame,
    key_pattern: str | None = None,
    comparisons: Sequence[CellFilter] = (),
    mode: str = "all",
    limit: int | None = FILTERED_SCAN_LIMIT,
) -> DataFrame:
    """Return the first ``limit`` rows by key that pass ``all`` or ``any`` of the filters, including ``key_pattern``.

    Row keys are selected using only the cells that the filters reference, and only the selected rows are assembled.
    """
    if mode not in ("all", "any"):
        raise ValueError(f"mode is 'all' or 'any', not {mode!r}")
    predicates = [comparison.verdict() for comparison in comparisons]
    if key_pattern is not None:
        predicates.append(F.col("row_key").rlike(key_pattern))
        if mode == "all":
            cells = cells.filter(predicates[-1])
    results = F.array(*predicates or [F.lit(True)])
    passes = F.array_min(results) if mode == "all" else F.array_max(results)
    filter_input = union_all(
        cells.selectExpr(
            "row_key", "NULL AS col_family", "NULL AS qualifier", "NULL AS cell_value"
        ),
        *(
            cells.filter(is_cell(comparison.cell)).select(*CELL_KEY, "cell_value")
            for comparison in comparisons
        ),
    )
    keys = (
        filter_input.groupBy("row_key")
        .agg(passes.alias("passes"))
        .filter("passes")
        .select("row_key")
    )
    if limit is not None:
        keys = keys.orderBy("row_key").limit(limit)
    return scan_rows(cells.join(keys, "row_key", "left_semi"))


def scan_regex(
    cells: DataFrame, key_pattern: str, limit: int | None = REGEX_SCAN_LIMIT
) -> DataFrame:
    """Return the first ``limit`` rows, in key order, whose key contains a match for the regular expression."""
    return scan_where(cells, key_pattern, limit=limit)
