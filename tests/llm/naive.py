"""Row-by-row reference implementations of the text operators in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import combinations, groupby

import numpy as np
from xxhash import xxh64_intdigest

SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def words(text: str | None) -> list[bytes]:
    """Lowercase and split text as `bytes`, so only ASCII case and whitespace rules apply."""
    return (text or "").encode().lower().split()


def unigram_scores(
    train_texts: Iterable[str | None], texts: Iterable[str | None]
) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    total = counts.total() + len(counts) + 1
    freqs_per_text = (
        [counts[token] for token in [*words(text), None]] for text in texts
    )
    return [
        (
            len(freqs),
            sum(c > 0 for c in freqs),
            sum(math.log10((c + 1) / total) for c in freqs),
        )
        for freqs in freqs_per_text
    ]


def decisions(text: str, get_path: Callable[[int, int], list[int]]) -> Iterator[tuple]:
    """Yield the block, gate, four context keys and value of each bit in each byte's coding path."""
    data = b" ".join(words(text)) + b"\n"
    for i, byte in enumerate(data):
        *_, prev_word, word_prefix = [None, *data[:i].split(b" ")]
        history, prev_byte = b"\n" * 5 + data[:i], (b" " + data)[i]
        for outcome in get_path(prev_byte, byte):
            contexts = enumerate(
                [history[-2:], history[-5:], word_prefix, (prev_word, word_prefix)]
            )
            context_keys = [(*context, prev_byte, outcome // 2) for context in contexts]
            yield i // 256, min(len(word_prefix), 3), context_keys, outcome % 2


def mixture_score(
    train_texts: list[str], text: str, get_path: Callable, initial_weights: list
) -> float:
    train_steps = (
        step for train_text in train_texts for step in decisions(train_text, get_path)
    )
    counts = Counter(
        (key, bit) for *_, context_keys, bit in train_steps for key in context_keys
    )
    weights = np.array(initial_weights).T
    bias = np.zeros(17)
    hessian = np.full(17, 200.0)
    score = 0
    for _, block in groupby(decisions(text, get_path), lambda step: step[0]):
        offsets = (bias / hessian).clip(-4, 4)
        gradient = np.zeros((4, 4))
        for _, gate, context_keys, bit in block:
            odds = [
                (counts[key, 1] + 0.2) / (counts[key, 0] + 0.2) for key in context_keys
            ]
            inputs = (12 * np.log(odds)).round().clip(-127, 127) / 12
            logit = np.clip(weights[gate] @ inputs, -16, 16)
            bucket = int(np.clip(logit + 8.5, 0, 16))
            error = bit - 1 / (1 + math.exp(-logit))
            score -= math.log10(1 + math.exp((logit + offsets[bucket]) * (1 - 2 * bit)))
            gradient[gate] += error * inputs
            bias[bucket] += error
            hessian[bucket] += 0.25 / math.cosh((bucket - 8) / 2) ** 2
        weights += (1.5 / 256 * gradient).clip(-0.1, 0.1)
    return score


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words(text)
    shingles = [
        tokens[i : i + shingle_size]
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_groups(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    group_ids = {key: key for key in fingerprints}
    pairs = combinations(fingerprints, 2)
    distances = {
        (a, b): ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        for a, b in pairs
    }
    edges = [pair for pair, distance in distances.items() if distance <= max_distance]
    while unmerged := [(a, b) for a, b in edges if group_ids[a] != group_ids[b]]:
        for a, b in unmerged:
            group_ids[a] = group_ids[b] = min(group_ids[a], group_ids[b])
    return group_ids


def find_secrets(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def capped_shares(
    budget: float, weights: Sequence[float], limits: Sequence[float]
) -> list[float]:
    capped: set[int] = set()
    while True:
        uncapped = [i for i in range(len(weights)) if i not in capped]
        remaining = budget - sum(limits[i] for i in capped)
        shares = {
            i: remaining * weights[i] / sum(weights[j] for j in uncapped)
            for i in uncapped
        }
        if not (over_limit := {i for i in uncapped if shares[i] > limits[i]}):
            return [shares.get(i, limit) for i, limit in enumerate(limits)]
        capped |= over_limit


def top_products(
    vectors: Mapping[int, Sequence[float]], query_id: int, k: int
) -> list[tuple]:
    ids = np.array([key for key in vectors if key != query_id])
    scores = (
        np.array([vectors[key] for key in ids], np.float64) * vectors[query_id]
    ).sum(axis=1)
    order = np.lexsort((ids, -scores))[:k]
    return list(zip(ids[order].tolist(), scores[order].tolist()))


def terms(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def top_k_by_score(scores: Iterable[tuple], k: int) -> list[tuple]:
    """Return the top `k` (id, score) rows with a positive score."""
    positive_rows = (row for row in scores if row[1] > 0)
    return sorted(
        positive_rows, key=lambda row: (-row[1], row[0] is None, row[0] or 0)
    )[:k]


def search(
    docs: Sequence[tuple], queries: Sequence[tuple], k: int, k1: int = 8, b: int = 75
) -> list:
    term_freqs = [
        (key, counts) for key, text, *_ in docs if (counts := Counter(terms(text)))
    ]
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    num_docs = len(term_freqs)
    total_length = sum(counts.total() for _, counts in term_freqs)

    def score_bm25(query_terms: list[str], counts: Counter) -> int:
        norm = 100 - b + b * counts.total() * num_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * norm))
            for term in query_terms
        )

    results = []
    for query_id, text in set(queries):
        hits = top_k_by_score(
            [(key, score_bm25(terms(text), counts)) for key, counts in term_freqs], k
        )
        results += [(query_id, rank, *hit) for rank, hit in enumerate(hits, 1)]
    return results


def one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def spelling_variants(counts: Mapping[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    candidates = {
        w: min(neighbors[w], key=lambda other: (-counts[other], other))
        for w in neighbors
        if neighbors[w]
    }
    corrections = {
        word: form
        for word, form in candidates.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )
