"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby, pairwise


def _remove_marked_bytes(
    data: bytes, is_removed: list[bool]
) -> tuple[list[tuple[int, int]], bytes]:
    spans, position = [], 0
    for removed, run in groupby(is_removed):
        length = len(list(run))
        if removed:
            spans.append((position, position + length))
        position += length
    return spans, bytes(byte for byte, removed in zip(data, is_removed) if not removed)


def without_repeated_strings(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Remove repeated substrings, returning each text's removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(d[i : i + length]) for d in encoded for i in range(len(d) - length + 1)
    )
    results = []
    for data in encoded:
        is_removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if counts[hash(data[start : start + length])] > 1:
                is_removed[start : start + length] = [True] * length
        results.append(_remove_marked_bytes(data, is_removed))
    return results


def remove_repeated_lines(texts: list[str | None]) -> list[tuple[list, bytes]]:
    """Deduplicate lines, and clauses of at least 40 characters, across the texts in order.

    A duplicate line is kept only if its later copies total under 20 characters and it has no
    adjacent duplicate. Returns each text's removed spans and remaining bytes.
    """

    def normalize(text: str) -> str:
        return " ".join(text.lower().split())

    counts = Counter(
        normalize(line) for text in texts for line in (text or "").split("\n")
    )
    seen, results = set(), []
    for text in texts:
        clauses, is_duplicate, is_removable = [], [], []
        for line in re.findall(r"[^\n]*\n|[^\n]+", text or ""):
            line_key = normalize(line)
            is_duplicate_line = line_key in seen
            line_clauses = re.split(r"(?<=[.!?,;:]\s)", line, flags=re.ASCII)
            for clause in line_clauses if len(line_key) >= 40 else [line]:
                clause_key = normalize(clause)
                clauses.append(clause)
                is_duplicate.append(
                    is_duplicate_line or len(clause_key) >= 40 and clause_key in seen
                )
                is_removable.append(len(line_key) * max(counts[line_key] - 1, 1) >= 20)
                seen.update([clause_key] if len(clause_key) >= 40 else [])
            seen.update([line_key] if line_key else [])
        for i, j in pairwise(n for n, clause in enumerate(clauses) if clause.strip()):
            if is_duplicate[i] and is_duplicate[j]:
                is_removable[i] = is_removable[j] = True
        is_removed = []
        for clause, duplicate, removable in zip(clauses, is_duplicate, is_removable):
            is_removed += [duplicate and removable] * len(clause.encode())
        results.append(_remove_marked_bytes((text or "").encode(), is_removed))
    return results


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def similar_pairs(sets: list[frozenset], threshold: float) -> list[tuple[int, int]]:
    min_jaccard = Fraction(str(threshold))
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and overlap * min_jaccard.denominator
        >= (len(a) + len(b) - overlap) * min_jaccard.numerator
    ]


def jaccard_classes(
    rows: list[tuple[int, str | None]], size: int, threshold: float
) -> list[tuple]:
    """Compare all pairs and return sorted (id, shingle count, min id in the connected component)."""
    rows = sorted(rows)
    sets = [shingles(text, size) for _, text in rows]
    neighbours = defaultdict(list)
    for i, j in similar_pairs(sets, threshold):
        neighbours[i].append(j)
        neighbours[j].append(i)
    component_ids: dict[int, int] = {}
    for root, (doc_id, _) in enumerate(rows):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = doc_id
                stack += neighbours[node]
    return [
        (doc_id, len(sets[node]), component_ids[node])
        for node, (doc_id, _) in enumerate(rows)
    ]


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance to any substring of `text`, using dynamic programming."""
    prev_row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        row = [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row)
