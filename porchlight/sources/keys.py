"""Filter large tables to the keys in a batch, so that read cost scales with batch size."""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of keys inlined in an IN predicate, which is pushed down to Parquet and JDBC sources.
MAX_LISTED_KEYS = 1000
# Maximum number of 8-byte key hashes to broadcast; larger sets use a shuffle join.
MAX_BROADCAST_KEYS = 5_000_000
# Approximate size of one entry in a join's hash table.
_BYTES_PER_HASH = 32
# Maximum number of buckets in a stored table. Bucket counts are always powers of two.
MAX_BUCKETS = 1 << 16


class Keys:
    """Lookup keys from a single-column DataFrame that is cheap to read. ``count`` is its row count, if known."""

    def __init__(self, keys_df: DataFrame, count: int | None = None):
        self._type = keys_df.dtypes[0][1]
        self._hashed = (
            keys_df.toDF("key")
            .filter("key IS NOT NULL")
            .selectExpr("key", "xxhash64(key) AS _key_hash")
        )
        self._count, self._listed = count, None
        if count is None:
            key_hashes = self._hashed.distinct().limit(MAX_LISTED_KEYS + 1).collect()
            self._listed = (
                dict(key_hashes) if len(key_hashes) <= MAX_LISTED_KEYS else None
            )
        elif count <= MAX_LISTED_KEYS:
            self._listed = dict(self._hashed.collect())

    @property
    def values(self) -> DataFrame:
        """The distinct keys."""
        return self._hashed.select("key").distinct()

    def buckets(self, count: int) -> set[int]:
        """Return the IDs of the hash buckets that the keys map to, given ``count`` buckets."""
        return {slot % count for slot in self._slots}

    def outweigh(self, size: int) -> bool:
        """Return whether the keys require a join whose estimated hash table size exceeds ``size`` bytes."""
        return self._listed is None and self._row_count * _BYTES_PER_HASH > size

    def narrow(self, rows: DataFrame, column: str) -> DataFrame:
        """Filter to rows whose ``column`` matches a key. Hash collisions may produce false positives.

        An integer column can be matched against keys that are decimal strings.
        """
        if self._listed is None:
            join_condition = F.expr(
                f"xxhash64(CAST({column} AS {self._type})) = _key_hash"
            )
            return rows.join(self._hashes, join_condition, "left_semi")
        if dict(rows.dtypes)[column] == "string":
            literals = [_sql_string_literal(str(key)) for key in self._listed]
        else:
            literals = [f"{key}L" for key in map(str, self._listed) if _is_bigint(key)]
        return rows.filter(
            f"{column} IN ({', '.join(literals)})" if literals else "false"
        )

    @cached_property
    def _row_count(self) -> int:
        return self._count or self._hashed.count()

    @cached_property
    def _hashes(self) -> DataFrame:
        hashes_df = self._hashed.select("_key_hash")
        return (
            F.broadcast(hashes_df)
            if self._row_count <= MAX_BROADCAST_KEYS
            else hashes_df.distinct()
        )

    @cached_property
    def _slots(self) -> set[int]:
        if self._listed is not None:
            return {key_hash % MAX_BUCKETS for key_hash in self._listed.values()}
        return {
            slot
            for (slot,) in self._hashed.selectExpr(f"pmod(_key_hash, {MAX_BUCKETS})")
            .distinct()
            .collect()
        }


@dataclass(frozen=True)
class HashRange:
    """All keys in hash buckets ``[first, stop)``; used like :class:`Keys`.

    ``of`` is the total number of buckets and must be a power of two.
    """

    first: int
    stop: int
    of: int

    def buckets(self, count: int) -> set[int]:
        return {
            slot % count
            for slot in range(max(count, self.of))
            if self.first <= slot % self.of < self.stop
        }

    def narrow(self, rows: DataFrame, column: str) -> DataFrame:
        return rows.filter(
            f"pmod(xxhash64({column}), {self.of}) BETWEEN {self.first} AND {self.stop - 1}"
        )


def _sql_string_literal(text: str) -> str:
    return (
        f"'{text}'"
        if text.isascii() and text.isalnum()
        else f"string(X'{text.encode().hex()}')"
    )


def _is_bigint(text: str) -> bool:
    return (
        bool(re.fullmatch("0|-?[1-9][0-9]{0,18}", text))
        and -(1 << 63) <= int(text) < 1 << 63
    )
