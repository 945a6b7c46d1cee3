"""Minimal pure-Python reference implementations used to verify the Spark algorithms."""

import math
import re
from collections import Counter

from evenshelf.functions.text import STOP_WORDS


def terms(text, stop_words=STOP_WORDS):
    tokens = (token.lower() for token in re.findall("[A-Za-z0-9_]+", text or ""))
    return [token for token in tokens if token not in stop_words]


def strip(raw_bytes, start_markers, end_markers):
    if raw_bytes is None:
        return None, False, False
    lines = re.split("\r\n|\r|\n", raw_bytes.decode("utf-8", "replace"))
    if lines[-1] == "":
        lines.pop()
    body = None
    for line in lines:
        if body is None:
            body = [] if line.startswith(start_markers) else None
        elif line.startswith(end_markers):
            return " ".join(body), True, True
        else:
            body.append(line)
    return " ".join(body or []), body is not None, False


def tf_idf(texts, k=500):
    """Map each key in ``texts`` to its top ``k`` terms and TF-IDF weights, highest weight first."""
    term_counts = {key: Counter(terms(text)) for key, text in texts.items()}
    doc_freq = Counter(term for counts in term_counts.values() for term in counts)
    index = {}
    for key, counts in term_counts.items():
        weights = {
            t: n / counts.total() * math.log(len(term_counts) / (1 + doc_freq[t]))
            for t, n in counts.items()
        }
        index[key] = dict(
            sorted(weights.items(), key=lambda item: (-round(item[1], 12), item[0]))[:k]
        )
    return index


def ranking(index, query):
    """Score every key in the index against the query and return (key, score) pairs, highest first."""
    query_terms = terms(query)
    scores = {
        key: sum(weights.get(term, 0) for term in query_terms)
        for key, weights in index.items()
    }
    return sorted(scores.items(), key=lambda item: (-round(item[1], 9), item[0]))


def pack(weights, capacity=None, max_bins=None, loads=(0,)):
    """Run first-fit bin packing and return each weight's bin assignment and the final bin loads."""
    loads, assignments = list(loads), []
    for weight in weights:
        capacity = weight if capacity is None else capacity
        candidate_bins = [
            bin_id for bin_id, load in enumerate(loads) if load + weight <= capacity
        ]
        if candidate_bins:
            target_bin = candidate_bins[0]
        elif len(loads) != max_bins:
            target_bin = len(loads)
            loads.append(0)
        else:
            target_bin = max(
                bin_id for bin_id, load in enumerate(loads) if load == min(loads)
            )
        loads[target_bin] += weight
        assignments.append(target_bin)
    return assignments, loads


def minimize_bin_capacity(weights, n_bins):
    weights = sorted(weights, reverse=True)
    lower_bound = low = max(weights[0], -(-sum(weights) // n_bins))
    high = 2 * low
    while low < high:
        mid = (low + high) // 2
        if len(pack(weights, mid)[1]) <= n_bins:
            high = mid
        else:
            low = mid + 1
    loads = pack(weights, high)[1]
    return lower_bound, high, len(loads), max(loads)


def rebalance_bins(weights, assignments, n_bins):
    """Return the bin assignments once no move from the heaviest to the lightest bin improves balance."""
    assignments = dict(assignments)
    while True:
        loads = [
            sum(weights[key] for key in assignments if assignments[key] == bin_id)
            for bin_id in range(n_bins)
        ]
        heaviest_bin = loads.index(max(loads))
        lightest_bin = n_bins - 1 - loads[::-1].index(min(loads))
        load_gap = max(loads) - min(loads)
        movable_keys = [
            key
            for key in assignments
            if assignments[key] == heaviest_bin and 0 < weights[key] < load_gap
        ]
        if not movable_keys:
            return assignments
        assignments[min(movable_keys, key=lambda key: (-weights[key], key))] = (
            lightest_bin
        )
