"""Track which log lines a profile store has already scored.

The backfill, replay, batch and streaming jobs all check the same set of line ids and extend it in the same commit as
their score updates. They can therefore run in any order, on logs with overlaps or gaps, and each line is scored
exactly once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.tokens import TokenCipher
from porchlight.jobs.layout import SCORED_LINES
from porchlight.operators import access_log
from porchlight.operators.id_runs import encode_id_runs, with_membership_flags
from porchlight.sources.store import Snapshot, Transaction

# Tracked separately because a batch job may score a line for only one of these actions.
SEARCHES, VIEWS = ACTIONS = ("searches", "views")

_HIGH_WATERMARK_KEY = "highest_scored_line"


@dataclass(frozen=True)
class Lines:
    """A batch of log lines to score for the given ``actions``, with its row count and min and max line id."""

    rows: DataFrame
    actions: Sequence[str]
    count: int
    lowest: int | None
    highest: int | None

    @classmethod
    def of(cls, rows: DataFrame, actions: Sequence[str] = ACTIONS) -> "Lines":
        return cls(
            rows,
            actions,
            *rows.selectExpr("count(*)", "min(line_id)", "max(line_id)").first(),
        )

    def unscored(self, snapshot: Snapshot) -> "Lines":
        """Return the lines that have not yet been scored for all of ``actions``.

        A batch entirely above the store's high watermark needs no lookup. Otherwise only the ids are compared first,
        and the line text is read just for the id range that contains unscored lines.
        """
        if not self._may_overlap(snapshot):
            return self
        new_lines = Lines.of(self._without_scored(self.rows, snapshot), self.actions)
        lines_df = self.rows.filter(
            F.col("line_id").between(new_lines.lowest, new_lines.highest)
        )
        if new_lines._may_overlap(snapshot):
            lines_df = new_lines._without_scored(lines_df, snapshot)
        return Lines(
            lines_df, self.actions, new_lines.count, new_lines.lowest, new_lines.highest
        )

    def requests(
        self, cipher: TokenCipher, uri_filter: Column | None = None
    ) -> DataFrame:
        """Return the valid requests, blanking the ``uri`` of searches and views that a batch job already scored."""
        requests_df = access_log.extract_valid_requests(self.rows, cipher, uri_filter)
        if SEARCHES not in requests_df.columns:
            return requests_df
        is_scored = (F.col(SEARCHES) & access_log.is_list_search()) | (
            F.col(VIEWS) & access_log.is_detail_view()
        )
        return requests_df.withColumn(
            "uri", F.when(is_scored, "").otherwise(F.col("uri"))
        ).drop(*ACTIONS)

    def record(self, txn: Transaction, alone: bool = False) -> None:
        """Mark these lines as scored. If ``alone`` is true, overwrite the recorded line ids instead of appending."""
        if alone:
            txn.marks.pop(_HIGH_WATERMARK_KEY, None)
        if self.count:
            txn.marks[_HIGH_WATERMARK_KEY] = max(
                self.highest, txn.marks.get(_HIGH_WATERMARK_KEY, self.highest)
            )
        id_runs_df = encode_id_runs(self.rows, "line_id").withColumns(
            {action: F.lit(action in self.actions) for action in ACTIONS}
        )
        (txn.replace if alone else txn.append)(SCORED_LINES, id_runs_df)

    def _may_overlap(self, snapshot: Snapshot) -> bool:
        return (
            self.count > 0
            and _HIGH_WATERMARK_KEY in snapshot.marks
            and self.lowest <= snapshot.marks[_HIGH_WATERMARK_KEY]
        )

    def _without_scored(self, rows: DataFrame, snapshot: Snapshot) -> DataFrame:
        id_runs_df = snapshot.read(SCORED_LINES).filter(
            f"last_id >= {self.lowest}L AND first_id <= {self.highest}L"
        )
        flagged_df = with_membership_flags(
            rows, "line_id", id_runs_df, {action: action for action in ACTIONS}
        )
        return flagged_df.filter(f"NOT ({' AND '.join(self.actions)})")
