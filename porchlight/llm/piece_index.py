"""Vectorized dictionary encoding of the pieces in a text stream, one chunk at a time."""

import numpy as np

from porchlight.llm.arrays import HASH_MULTIPLIER

_KEY_BYTES = 16
# _PADDING[n] pads a 64-bit word after its first n bytes with 0xFF, which never occurs in valid UTF-8.
_PADDING = np.array([(1 << 64) - (1 << 8 * length) for length in range(9)], np.uint64)


class PieceIndex:
    """Assign sequential ids to up to ``capacity`` distinct pieces.

    Nearly all pieces are short enough to serve directly as keys in an open-addressing hash table with vectorized
    probing. Longer pieces fall back to a dict. Keys are compared in full, so distinct pieces never share an id.
    """

    def __init__(self, capacity: int):
        self.capacity, self.size = capacity, 0
        self._slot_bits = capacity.bit_length() + 1
        self._slots = np.full(1 << self._slot_bits, -1, np.int32)
        self._keys = np.empty((capacity, 2), np.uint64)
        self._long: dict[bytes, int] = {}

    def numbers(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the id of each piece of UTF-8 ``data`` between consecutive ``bounds``.

        The index must have enough free capacity for every piece to be new.
        """
        lengths = np.diff(bounds)
        ids = np.empty(len(lengths), np.int32)
        short_idx = np.flatnonzero(lengths <= _KEY_BYTES)
        long_idx = np.flatnonzero(lengths > _KEY_BYTES)
        padded = data.tobytes() + bytes(_KEY_BYTES)
        ids[short_idx] = self._short_numbers(
            _keys(padded, bounds[short_idx], lengths[short_idx])
        )
        ids[long_idx] = [
            self._long_number(padded[a:b])
            for a, b in zip(bounds[long_idx].tolist(), bounds[long_idx + 1].tolist())
        ]
        return ids

    def _long_number(self, piece: bytes) -> int:
        piece_id = self._long.setdefault(piece, self.size)
        self.size += piece_id == self.size
        return piece_id

    def _short_numbers(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * HASH_MULTIPLIER
        hashes = ((hashes >> np.uint64(32)) + hashes + keys[:, 1]) * HASH_MULTIPLIER
        slots = (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)
        ids = np.empty(len(keys), np.int32)
        pending = np.arange(len(keys))
        while len(pending):
            slot_ids = self._slots[slots]
            empty = np.flatnonzero(slot_ids < 0)
            slot_ids[empty] = self._claim(slots[empty], keys.take(empty, axis=0))
            ids[pending] = slot_ids
            key_diffs = self._keys.take(slot_ids, axis=0) ^ keys
            collisions = np.flatnonzero(key_diffs[:, 0] | key_diffs[:, 1])
            pending = pending[collisions]
            keys = keys.take(collisions, axis=0)
            slots = (slots[collisions] + 1) % len(self._slots)
        return ids

    def _claim(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Insert one candidate key into each empty slot and return the ids now stored in those slots."""
        self._slots[slots] = candidates = np.arange(len(slots))
        inserted = np.flatnonzero(self._slots[slots] == candidates)
        self._slots[slots[inserted]] = self.size + np.arange(len(inserted))
        self._keys[self.size : self.size + len(inserted)] = keys[inserted]
        self.size += len(inserted)
        return self._slots[slots]


def _keys(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    sliding_windows = np.ndarray(
        len(padded) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", padded, strides=1
    )
    sizes = np.arange(_KEY_BYTES + 1)
    padding = np.column_stack(
        [_PADDING[np.minimum(sizes, 8)], _PADDING[np.maximum(sizes - 8, 0)]]
    )
    return sliding_windows[starts].view("<u8").reshape(-1, 2) | padding.take(
        lengths, axis=0
    )
