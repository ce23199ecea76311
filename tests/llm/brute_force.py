"""Brute-force reference implementations of the operators, over in-memory texts keyed by id."""

import hashlib
import math
import re
from collections import defaultdict
from itertools import combinations, groupby


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def find_secret_spans(text):
    """Return (kind, start, end) for each match of a known secret pattern, ordered by start and then by kind."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def find_exact_duplicate_groups(texts):
    """Map each id to (kept id, group size, kept flag, SHA-256 of the text with whitespace removed)."""
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(words(text))].append((-len(text or ""), doc_id))
    return {
        doc_id: (
            min(members)[1],
            len(members),
            min(members)[1] == doc_id,
            sha256(content),
        )
        for content, members in groups.items()
        for _, doc_id in members
    }


def flag_repeated_windows(sequences, window_size):
    """Map each id to per-element flags marking the elements covered by a previously seen window."""
    seen, flags_by_id = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        flags = flags_by_id[doc_id] = [False] * len(sequence)
        for start in range(len(sequence) - window_size + 1):
            if sequence[start : start + window_size] in seen:
                flags[start : start + window_size] = [True] * window_size
            seen.add(sequence[start : start + window_size])
    return flags_by_id


def find_true_runs(flags):
    """Return the half-open (start, end) range of each run of true flags."""
    runs = [
        list(group)
        for flag, group in groupby(range(len(flags)), flags.__getitem__)
        if flag
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def shingles(text, size):
    tokens = tuple(words((text or "").encode().lower().decode()))
    return {
        tokens[start : start + size] for start in range(max(len(tokens) - size, 0) + 1)
    } - {()}


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted((components[left], components[right]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_groups(texts, shingle_size, threshold_pct):
    """Map each id to (shingle count, component id, kept flag), using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(shingle_sets.items(), 2)
        if a
        and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        and 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in find_connected_components(shingle_sets, edges).items()
    }


def find_embedding_duplicate_groups(rows, threshold):
    """Map the id of each (id, vector, label) row to (degree, component id, kept flag), using all-pairs cosine similarity."""
    normalized = [
        (
            vec_id,
            [value / math.hypot(*vector) for value in vector],
            (label, len(vector)),
        )
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(normalized, 2)
        if a[2] == b[2] and math.sumprod(a[1], b[1]) >= threshold
    ]
    degree = defaultdict(int)
    for edge in edges:
        for vec_id in edge:
            degree[vec_id] += 1
    roots = find_connected_components([row[0] for row in rows], edges)
    return {
        vec_id: (degree[vec_id], root, root == vec_id) for vec_id, root in roots.items()
    }
