"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def quality_counts(text):
    """Count words, code points in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text, width=5):
    words = split_words((text or "").translate(_TO_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for node in sorted(nodes):
        stack = [node]
        while stack:
            current = stack.pop()
            if current not in component_ids:
                component_ids[current] = node
                stack += neighbours[current]
    return component_ids


def near_duplicates(texts_by_id, min_jaccard_pct=75):
    """Return (ID, shingle count, component ID, keep flag) per text by comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts_by_id.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= min_jaccard_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(doc_shingles),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def similar_embeddings(rows, min_cosine=0.93):
    """Return (ID, degree, component ID, keep flag) per (ID, vector, label) row by comparing all pairs."""

    def is_valid(vector, label):
        return (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        )

    normalized = [
        (i, vec_id, np.array(vector) / np.linalg.norm(vector), (label, len(vector)))
        for i, (vec_id, vector, label) in enumerate(rows)
        if is_valid(vector, label)
    ]
    edges = [
        (a, b)
        for a, b in combinations(normalized, 2)
        if a[3] == b[3] and a[2] @ b[2] >= min_cosine
    ]
    degree = Counter(node[0] for edge in edges for node in edge)
    component_ids = components(
        [row[0] for row in rows], [(a[1], b[1]) for a, b in edges]
    )
    return [
        (row[0], degree[i], component_ids[row[0]], component_ids[row[0]] == row[0])
        for i, row in enumerate(rows)
    ]
