"""Suffix array construction and detection of substrings shared across token streams."""

import numpy as np

from riskledger.llm.arrays import run_start_mask


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, using prefix doubling.

    Each pass sorts only the groups of suffixes that are still tied (Larsson and Sadakane, "Faster
    suffix sorting", 2007).
    """
    num_tokens = len(tokens)
    order = np.argsort(tokens)
    ranks = np.zeros(
        num_tokens + 1, np.int64
    )  # Rank 0 is reserved for the empty suffix.
    tied = np.arange(num_tokens)
    keys = tokens[order]
    prefix_length = 1
    while len(tied):
        is_group_start = run_start_mask(keys)
        ranks[order[tied]] = (
            np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        starts = order[tied]
        keys = (
            ranks[starts] * (num_tokens + 1)
            + ranks[np.minimum(starts + prefix_length, num_tokens)]
        )
        key_order = np.argsort(keys)
        order[tied], keys, prefix_length = (
            starts[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return order


def sorted_ngrams(
    tokens: np.ndarray, stream_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of all n-grams of ``length`` tokens, with equal n-grams adjacent.

    N-grams never cross stream boundaries. The second array flags those equal to the previous one.
    """
    order = suffix_array(tokens)
    order = order[order <= len(tokens) - length]
    order = order[stream_ids[order] == stream_ids[order + length - 1]]
    matches = np.arange(1, len(order))
    for offset in reversed(range(length)):
        matches = matches[
            tokens[order[matches] + offset] == tokens[order[matches - 1] + offset]
        ]
    equals_previous = np.zeros(len(order), bool)
    equals_previous[matches] = True
    return order, equals_previous


def max_covering_counts(
    num_tokens: int, starts: np.ndarray, counts: np.ndarray, length: int
) -> np.ndarray:
    """Return the maximum count among the n-grams covering each token, defaulting to 1."""
    max_counts = np.ones(num_tokens, np.int64)
    for offset in range(length):
        max_counts[starts + offset] = np.maximum(max_counts[starts + offset], counts)
    return max_counts


def max_owner_counts(
    tokens: np.ndarray,
    owner_ids: np.ndarray,
    min_length: int,
    stream_ids: np.ndarray | None = None,
) -> np.ndarray:
    """For each token, return the maximum number of owners sharing a substring that covers it.

    Only substrings of at least ``min_length`` tokens count. ``owner_ids`` holds each token's
    zero-based owner ID. Substrings never cross the boundaries in ``stream_ids``; by default, a new
    stream starts wherever the owner changes. Tokens outside any shared substring have a count of 1.
    """
    stream_ids = (
        np.cumsum(run_start_mask(owner_ids)) if stream_ids is None else stream_ids
    )
    order, equals_previous = sorted_ngrams(tokens, stream_ids, min_length)
    duplicate_indices = np.flatnonzero(equals_previous | np.roll(equals_previous, -1))
    group_ids = np.cumsum(~equals_previous[duplicate_indices])
    starts = order[duplicate_indices]

    num_owners = owner_ids.max(initial=0) + 1
    pair_keys = np.sort(group_ids * num_owners + owner_ids[starts])
    owner_counts = np.bincount(pair_keys[run_start_mask(pair_keys)] // num_owners)[
        group_ids
    ]
    return max_covering_counts(len(tokens), starts, owner_counts, min_length)
