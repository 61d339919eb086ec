"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from bisect import bisect_left, insort
from collections.abc import Iterable, Sequence

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def hamming_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    edges = (
        (a, b)
        for a, value in zip(ids, values)
        for b in ids[np.bitwise_count(values ^ value) <= max_distance]
    )
    return connected_components(fingerprints, edges)


def dedup_words(texts: dict[int, str | None], window_size: int) -> dict[int, list[str]]:
    """Return the words of each text after removing every window that also occurs in an earlier text."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = WORD_PATTERN.findall(texts[doc_id] or "")
        window_hashes = [
            hash(tuple(words[i : i + window_size]))
            for i in range(len(words) - window_size + 1)
        ]
        keep_mask = np.ones(len(words), bool)
        for start, window_hash in enumerate(window_hashes):
            if window_hash in seen:
                keep_mask[start : start + window_size] = False
        deduplicated[doc_id] = [word for word, keep in zip(words, keep_mask) if keep]
        seen.update(window_hashes)
    return deduplicated


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> int:
    """Return the number of sequences used by best-fit-decreasing bin packing."""
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def is_valid_vector(vector: Sequence[float | None] | None) -> bool:
    return (
        vector is not None
        and None not in vector
        and bool(np.isfinite(vector).all() and np.any(vector))
    )


def cosine_components(
    rows: Sequence[tuple], min_cosine: float = 0.93
) -> dict[int, tuple[int, int]]:
    """Return the degree and component id of each ``(id, vector, label)`` row in the cosine similarity graph."""
    valid_rows = [row for row in rows if row[2] is not None and is_valid_vector(row[1])]
    ids, vectors, labels = (np.array(values) for values in zip(*valid_rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = connected_components(
        (row[0] for row in rows), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = dict(zip(ids.tolist(), adjacency.sum(axis=1).tolist()))
    return {vec_id: (degrees.get(vec_id, 0), root) for vec_id, root in roots.items()}


def top_k_by_inner_product(
    vectors: dict[int, Sequence[float]], query_ids: Iterable[int], k: int
) -> dict[int, list[int]]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rankings = {
        query_id: ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        for query_id in query_ids
    }
    return {
        query_id: ranking[ranking != query_id][:k].tolist()
        for query_id, ranking in rankings.items()
    }
