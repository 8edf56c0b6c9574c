"""Brute-force reference implementations in plain Python that share no code with the library."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from tests.brute_force.common import shortest_distances

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_stats(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def is_similar(left, right, threshold):
    return bool(left and right) and len(left & right) >= Fraction(threshold) * len(
        left | right
    )


def remove_similar_lines(rows, threshold):
    seen_token_sets = []
    for doc_id, text in sorted(rows):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            tokens = set(words(line.translate(_ASCII_LOWERCASE_TABLE)))
            candidates = (
                other
                for other in seen_token_sets
                if len(tokens) / 3 <= len(other) <= 3 * len(tokens)
            )
            if not any(is_similar(tokens, other, threshold) for other in candidates):
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        counts = {"n_lines": len(lines), "n_removed": len(lines) - len(retained_lines)}
        yield {
            "doc_id": doc_id,
            "text": None if text is None else "\n".join(retained_lines),
            **counts,
        }


def shingles(text, shingle_size):
    tokens = words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    adjacency, component_ids = defaultdict(set), {}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    for node in sorted(nodes):
        if node not in component_ids:
            component_ids |= dict.fromkeys(shortest_distances([node], adjacency), node)
    return component_ids


def find_near_duplicates(rows, shingle_size):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    pairs = combinations(
        sorted(shingle_sets, key=lambda doc_id: len(shingle_sets[doc_id])), 2
    )
    candidates = (
        (a, b) for a, b in pairs if 2 * len(shingle_sets[a]) >= len(shingle_sets[b])
    )
    edges = [
        (a, b)
        for a, b in candidates
        if is_similar(shingle_sets[a], shingle_sets[b], "4/5")
    ]
    for doc_id, component_id in components(shingle_sets, edges).items():
        n_shingles = len(shingle_sets[doc_id])
        yield dict(
            doc_id=doc_id,
            n_shingles=n_shingles,
            component_id=component_id,
            kept=doc_id == component_id,
        )


def _extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card_number(value):
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def base_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def poisson_count(mean, uniform_sample):
    count, cdf = 0, math.exp(-mean)
    while cdf <= uniform_sample:
        count += 1
        cdf += math.exp(-mean) * mean**count / math.factorial(count)
    return count


def best_fit_decreasing(items, capacity):
    """Bin-pack items, each an indivisible list of lengths, scanning all bins for the best fit."""
    bins = []
    for item in sorted(items, key=sum, reverse=True):
        candidate_bins = [
            lengths for lengths in bins if sum(lengths) + sum(item) <= capacity
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).extend(item)
        else:
            bins.append(list(item))
    return bins


def bootstrap_values(texts, rounds):
    """Return values found by pattern bootstrapping from email seeds in one-line texts of plain words."""
    slots = []
    for tokens in map(str.split, texts):
        normalized = [re.sub("[0-9]", "0", token.lower()) for token in tokens]
        for start, end in combinations(range(len(tokens) + 1), 2):
            windows = [(1, 1)] + [(1, 0), (2, 0), (3, 0), (0, 1), (0, 2)] * (
                end == start + 1
            )
            windows = [
                (a, b) for a, b in windows if start >= a and end + b <= len(tokens)
            ]
            patterns = {
                (*normalized[start - a : start], None, *normalized[end : end + b])
                for a, b in windows
            }
            slots += [(" ".join(tokens[start:end]), patterns)] * (end - start <= 4)
    pattern_counts = Counter(pattern for _, patterns in slots for pattern in patterns)
    value_counts = Counter(value for value, _ in slots)
    slots = [
        (value, patterns)
        for value, patterns in slots
        if "@" not in value or " " not in value
    ]
    value_scores = {value: 1.0 for value, _ in slots if "@" in value}
    values_by_pattern = defaultdict(list)
    for value, patterns in slots:
        for pattern in patterns:
            values_by_pattern[pattern].append(value)
    for _ in range(rounds):
        pattern_scores, candidates = {}, defaultdict(list)
        for pattern, values in values_by_pattern.items():
            confidence = sum(value_scores.get(value, 0) for value in set(values)) / (
                len(set(values)) + 2
            )
            if (
                confidence >= 0.8
                and 20 * sum(v in value_scores for v in values)
                >= pattern_counts[pattern]
            ):
                pattern_scores[pattern] = confidence
        for value, patterns in slots:
            if value not in value_scores and patterns & pattern_scores.keys():
                candidates[value].append(
                    max(pattern_scores.get(pattern, 0) for pattern in patterns)
                )
        value_scores |= {
            v: max(scores)
            for v, scores in candidates.items()
            if 20 * len(scores) >= value_counts[v]
        }
    return {value for value in value_scores if "@" not in value}
