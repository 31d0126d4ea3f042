"""Brute-force reference implementations of the operators."""

import re
from collections import defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import xxhash

WHITESPACE = " \t\n\v\f\r"


def fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = re.findall(
        f"[^{WHITESPACE}]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def fingerprint_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return connected_components(fingerprints, edges)


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or abs(len(a) - len(b)) > max_edits or not max_edits:
        return a == b
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return any(
        is_within_edit_distance(a[i:], b[j:], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def remove_repeated_lines(
    texts: dict[int, str | None], max_edits: int = 1, min_chars: int = 1
) -> dict:
    seen_by_length, result = defaultdict(set), {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for raw_line in (text or "").split("\n"):
            line = raw_line.strip(WHITESPACE)
            lengths = (
                range(
                    max(len(line) - max_edits, min_chars, 1), len(line) + max_edits + 1
                )
                if len(line) >= min_chars
                else ()
            )
            fuzzy_matches = (
                is_within_edit_distance(line, other, max_edits)
                for length in lengths
                for other in seen_by_length[length]
            )
            if not line or not (
                line in seen_by_length[len(line)] or any(fuzzy_matches)
            ):
                retained_lines.append(raw_line)
            seen_by_length[len(line)].add(line)
        result[doc_id] = None if text is None else "\n".join(retained_lines)
    return result


def pack_best_fit(items: list[tuple], capacity: int) -> list[int]:
    """Return the best-fit bin index for each (size, source, cluster) item by scanning every bin."""
    bins, assignments = [], []
    for size, source, cluster in items:
        candidates = [
            (capacity - sum(item[0] for item in bin_items), bin_id)
            for bin_id, bin_items in enumerate(bins)
            if sum(item[0] for item in bin_items) + size <= capacity
            and all(item[1] != source and item[2] != cluster for item in bin_items)
        ]
        assignments.append(min(candidates)[1] if candidates else len(bins))
        bins += [] if candidates else [[]]
        bins[assignments[-1]].append((size, source, cluster))
    return assignments


def subsequence_containment(
    word: str, landmark: str, order: int, max_skips: int, decay: float
) -> float:
    padded, weights = f" {word} ", defaultdict(float)
    for positions in combinations(range(len(padded)), order):
        if (skips := positions[-1] - positions[0] + 1 - order) <= max_skips:
            subsequence = "".join(padded[pos] for pos in positions)
            weights[subsequence] = max(weights[subsequence], decay**skips)
    ngrams = {
        landmark[start : start + order] for start in range(len(landmark) - order + 1)
    }
    return sum(weights[ngram] for ngram in ngrams) / len(ngrams)


def find_unrepeated_words(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple[int, list[str]]]:
    """Return each document's word count and the words not covered by a repeat of an earlier window."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, duplicate_positions = re.findall(f"[^{WHITESPACE}]+", text or ""), set()
        for start in range(len(words) - window_size + 1):
            if (passage := " ".join(words[start : start + window_size])) in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(passage)
        result[doc_id] = len(words), [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
    return result


def find_benchmark_hits(
    texts: dict[int, str | None], items: list[tuple], window_size: int
) -> dict[int, tuple[int, set]]:
    """Return, per document, the number of words covered by benchmark windows and the matching item IDs."""

    def tokenize(text: str | None) -> tuple:
        lowered = (text or "").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )
        return tuple(re.findall("[0-9a-z\x80-\U0010ffff]+", lowered))

    inverted_index, result = defaultdict(set), {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            inverted_index[words[start : start + window_size]].add(item_id)
    sizes = set(map(len, inverted_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in texts.items()):
        spans = [
            (i, i + size)
            for size in sizes
            for i in range(len(words) - size + 1)
            if words[i : i + size] in inverted_index
        ]
        hit_positions = {pos for span in spans for pos in range(*span)}
        result[doc_id] = len(hit_positions), {
            item_id for span in spans for item_id in inverted_index[words[slice(*span)]]
        }
    return result
