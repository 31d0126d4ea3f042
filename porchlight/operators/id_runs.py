"""Exact sets of 64-bit ids, run-length encoded as inclusive ``(first_id, last_id)`` ranges called *runs*.

Line ids and topic offsets are mostly consecutive, so even a large batch needs only a few rows. Runs may overlap, so a
set union is simply a union of the rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Runs never cross a multiple of 2 ** 16, which bounds both the sort size per task and the expanded size of a run.
_RANGE_BITS = 16


def encode_id_runs(
    rows: DataFrame, id_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Encode the ids in ``id_col`` as runs, separately for each group in ``group_cols``. Only the ids are shuffled."""
    ids = rows.selectExpr(
        *group_cols,
        f"{id_col} AS id",
        f"shiftright({id_col}, {_RANGE_BITS}) AS id_range",
    )
    rank_expr = f"dense_rank() OVER (PARTITION BY {', '.join([*group_cols, 'id_range'])} ORDER BY id)"
    with_gaps = ids.withColumn(
        "gaps_before", F.expr(f"pmod(id, {1 << _RANGE_BITS}) - {rank_expr}")
    )
    bounds = F.expr("min(id) AS first_id"), F.expr("max(id) AS last_id")
    return (
        with_gaps.groupBy(*group_cols, "id_range", "gaps_before")
        .agg(*bounds)
        .drop("id_range", "gaps_before")
    )


def with_membership_flags(
    rows: DataFrame,
    id_col: str,
    runs: DataFrame,
    flags: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a boolean column per entry in ``flags``, true if the row's id is in a run that meets the flag's condition.

    Runs are converted to 64-bit bitmap words, so the lookup is an equi-join with at most one match per row.
    """
    first_word = "shiftright(first_id, 6)"
    last_word = "shiftright(last_id, 6)"
    start_mask = f"shiftleft(-1L, if(_word = {first_word}, int(first_id & 63), 0))"
    end_mask = (
        f"shiftrightunsigned(-1L, if(_word = {last_word}, 63 - int(last_id & 63), 0))"
    )
    words = runs.withColumn(
        "_word", F.expr(f"explode(sequence({first_word}, {last_word}))")
    ).groupBy(*group_cols, "_word")
    bitmap = f"bit_or({start_mask} & {end_mask})"
    words = words.agg(
        *(
            F.expr(f"{bitmap} FILTER (WHERE {condition}) AS {name}")
            for name, condition in flags.items()
        )
    )
    joined = rows.withColumn("_word", F.shiftright(id_col, 6)).join(
        words, [*group_cols, "_word"], "left"
    )
    return joined.selectExpr(
        *rows.columns,
        *(f"getbit({name}, int({id_col} & 63)) <=> 1 AS {name}" for name in flags),
    )
