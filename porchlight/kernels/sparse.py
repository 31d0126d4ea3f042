"""Compute one tile of a sparse matrix product with the expand-sort-compress (ESC) algorithm.

Ids are dictionary-encoded as positions in sorted arrays, so the codes preserve id order. A term is a pair of indices:
a link on the left and a list item on the right.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Columns = dict[str, np.ndarray]

_TERMS_PER_CHUNK = 1 << 16


class MultiplyOptions(NamedTuple):
    """Aggregation, filtering and ranking options, plus the list length above which pruning is worthwhile."""

    strongest: bool
    merits: Sequence[str]
    at_least: int
    top: int | None
    long_list: int


def multiply_tile(
    links: pa.Table, lists: pa.Table, options: MultiplyOptions
) -> pa.Table:
    """Multiply ``links(source, via, weight, skip)`` by ``lists(owner, targets, amounts)`` into ``(source, entries)``."""
    lists = lists.sort_by("owner")
    flat_targets, amounts = (
        pc.list_flatten(lists[name]) for name in ("targets", "amounts")
    )
    sources = links["source"].unique()
    vias = lists["owner"].combine_chunks()
    targets = flat_targets.unique().sort()

    # Append a sentinel length of 0 so that links with an unknown via (code -1) resolve to an empty list.
    lengths = np.append(pc.list_value_length(lists["targets"]).to_numpy(), 0)
    via_codes = _encode_ids(links["via"], vias)
    left = {
        "row": _encode_ids(links["source"], sources),
        "via": via_codes,
        "weight": links["weight"].fill_null(0).to_numpy().astype(np.int64),
        "skip": _encode_ids(links["skip"], targets),
        "first": (np.cumsum(lengths) - lengths)[via_codes],
        "length": lengths[via_codes],
        "is_cut": np.zeros(len(via_codes), bool),
    }
    right = {
        "target": _encode_ids(flat_targets, targets),
        "value": amounts.to_numpy().copy(),
    }

    index = None
    if (options.top or options.at_least > 1) and lengths.max() > options.long_list:
        index = _sort_long_lists(right, lengths, options.long_list)
        _prune_longest_lists(left, options)
    ranked = (
        _rank_entries(_aggregate_entries(chunk, right, index, options), options)
        for chunk in _chunk_links(left)
    )
    return pa.concat_tables(
        [_pack_entries(entries, sources, vias, targets, options) for entries in ranked]
    )


def _pack_entries(
    encoded: Columns,
    sources: pa.Array,
    vias: pa.Array,
    targets: pa.Array,
    options: MultiplyOptions,
) -> pa.Table:
    """Decode and pack one chunk's entries, so that a tile never holds all its entries both encoded and decoded."""
    fields = {"target": targets.take(encoded["target"]), "score": encoded["score"]}
    if options.strongest:
        fields |= {"via": vias.take(encoded["via"]), "value": encoded["value"]}
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    starts = _run_starts(encoded["row"])
    packed = pa.ListArray.from_arrays(
        np.append(starts, len(entries)).astype(np.int32), entries
    )
    return pa.table({"source": sources.take(encoded["row"][starts]), "entries": packed})


def _sort_long_lists(
    right: Columns, lengths: np.ndarray, length_threshold: int
) -> Columns:
    """Sort long lists in place by descending value, and return an index from ``(via, target)`` codes to their items."""
    via_codes = np.repeat(np.arange(len(lengths)), lengths)
    items = np.flatnonzero(lengths[via_codes] > length_threshold)
    sorted_items = items[
        np.lexsort((right["target"][items], -right["value"][items], via_codes[items]))
    ]
    for column in right.values():
        column[items] = column[sorted_items]
    codes = _encode_pairs(via_codes[items], right["target"][items])
    return _take({"code": codes, "item": items}, np.argsort(codes))


def _prune_longest_lists(left: Columns, options: MultiplyOptions) -> None:
    """Truncate each source's longest list to the prefix that can produce an output entry without any other link."""
    rows = left["row"]
    lengths = left["length"]
    weights = left["weight"]
    order = np.lexsort((-lengths, rows))
    longest = order[_run_starts(rows[order])]
    prefix_lengths = np.zeros(len(longest))
    if options.top:
        prefix_lengths += options.top + np.bincount(rows, left["skip"] >= 0)
        if options.strongest:
            prefix_lengths += (
                np.bincount(rows, lengths * (weights == weights[longest][rows]))
                - lengths[longest]
            )
    is_pruned = lengths[longest] > np.maximum(prefix_lengths, options.long_list)
    lengths[longest[is_pruned]] = prefix_lengths[is_pruned]
    left["is_cut"][longest[is_pruned]] = True


def _chunk_links(left: Columns) -> list[Columns]:
    """Split links into chunks whose terms fit in the CPU cache, keeping each source's together, highest weight first."""
    order = np.lexsort((left["via"], -left["weight"], left["row"]))
    lengths = left["length"][order]
    source_starts = _run_starts(left["row"][order])
    term_offsets = (np.cumsum(lengths) - lengths)[source_starts]
    chunk_starts = source_starts[_run_starts(term_offsets // _TERMS_PER_CHUNK)]
    return [_take(left, chunk) for chunk in np.split(order, chunk_starts[1:])]


def _expand_terms(
    left: Columns, right: Columns, index: Columns | None
) -> tuple[np.ndarray, np.ndarray]:
    """Expand links into terms. The tail of a pruned list contributes only for targets that already have a term."""
    lengths = left["length"]
    link = np.repeat(np.arange(len(lengths)), lengths)
    item = np.arange(len(link)) + (left["first"] - (np.cumsum(lengths) - lengths))[link]
    if not left["is_cut"].any():
        return link, item

    pruned_links = np.flatnonzero(left["is_cut"])
    pruned_sibling = np.append(pruned_links, -1)[
        _search_sorted(left["row"], left["row"][pruned_links])
    ]
    lookup_keys = np.sort(
        _encode_pairs(pruned_sibling[link], right["target"][item])[
            pruned_sibling[link] >= 0
        ]
    )
    tail_link, target = np.divmod(lookup_keys[_run_starts(lookup_keys)], 1 << 32)
    positions = _search_sorted(
        _encode_pairs(left["via"][tail_link], target), index["code"]
    )
    tail_item = index["item"][positions]
    in_tail = (positions >= 0) & (tail_item >= (left["first"] + lengths)[tail_link])
    return np.append(link, tail_link[in_tail]), np.append(item, tail_item[in_tail])


def _aggregate_entries(
    left: Columns, right: Columns, index: Columns | None, options: MultiplyOptions
) -> Columns:
    """Aggregate terms into entries sorted by source and target, dropping skipped and low-scoring pairs."""
    link, item = _expand_terms(left, right, index)
    pair_keys = _encode_pairs(left["row"][link], right["target"][item])
    order = np.argsort(pair_keys)
    group_starts = _run_starts(pair_keys[order])
    link, item = link[order], item[order]
    if options.strongest:
        link, item = np.divmod(
            np.minimum.reduceat(_encode_pairs(link, item), group_starts), 1 << 32
        )
        score = left["weight"][link]
    else:
        score = np.add.reduceat(
            left["weight"][link] * right["value"][item], group_starts
        )
        link = link[group_starts]
        item = item[group_starts]

    skip_keys = np.sort(_encode_pairs(left["row"], left["skip"]))
    keep_mask = (score >= options.at_least) & (
        _search_sorted(pair_keys[order[group_starts]], skip_keys) < 0
    )
    link, item = link[keep_mask], item[keep_mask]
    return {
        "row": left["row"][link],
        "via": left["via"][link],
        "score": score[keep_mask],
        **_take(right, item),
    }


def _rank_entries(entries: Columns, options: MultiplyOptions) -> Columns:
    """Rank each source's entries and apply any top-k limit. The sort is stable, so ties stay in target order."""
    rows = entries["row"]
    order = np.lexsort((*(-entries[name] for name in reversed(options.merits)), rows))
    if options.top:
        order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < options.top]
    return _take(entries, order)


def _encode_ids(ids: pa.Array | pa.ChunkedArray, dictionary: pa.Array) -> np.ndarray:
    """Return each id's index in ``dictionary``, or -1 if it is missing."""
    return (
        pc.index_in(ids.cast(dictionary.type), dictionary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _encode_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack two codes into one sortable key, which is negative if either code is -1."""
    return high << 32 | low


def _search_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each non-negative value in a sorted array, or -1 if it is missing."""
    positions = np.searchsorted(sorted_values, values)
    return np.where(sorted_values.take(positions, mode="clip") == values, positions, -1)


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _take(columns: Columns, positions: np.ndarray) -> Columns:
    return {name: values[positions] for name, values in columns.items()}
