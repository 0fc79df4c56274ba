"""Finds duplicate passages across pages using a suffix array over their concatenated tokens."""

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array by prefix doubling, sorted by the first ``depth`` tokens and then by position.

    Also returns an interval id for each suffix. Suffixes with the same first ``depth`` tokens share an id.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while step := min(prefix_length, depth - prefix_length):
        shifted_ranks = np.zeros_like(ranks)
        shifted_ranks[: max(len(ranks) - step, 0)] = ranks[step:]
        sort_keys = ranks * (ranks.max(initial=0) + 1) + shifted_ranks
        order = np.argsort(sort_keys)
        ranks[order] = np.cumsum(_run_start_mask(sort_keys[order]))
        prefix_length += step
    interval_ids, suffixes = np.divmod(
        np.sort(ranks * len(ranks) + np.arange(len(ranks))), len(ranks)
    )
    return suffixes, interval_ids


class PassageIndex:
    """An index of the distinct ``length``-token passages in a set of pages, numbered in suffix array order.

    ``page_ids`` maps each token to its page and must be non-decreasing. Longer duplicate passages consist of
    overlapping ``length``-token duplicates, so suffixes only need to be compared up to ``length`` tokens.
    """

    def __init__(self, tokens: np.ndarray, page_ids: np.ndarray, length: int):
        suffixes, interval_ids = build_suffix_array(tokens, length)
        is_within_page = passage_start_mask(page_ids, length)[suffixes]
        is_first_occurrence = _run_start_mask(interval_ids[is_within_page])
        self.starts = suffixes[is_within_page]
        self.first_starts = self.starts[is_first_occurrence]
        self.numbers = np.cumsum(is_first_occurrence) - 1
        self._pages = page_ids[self.starts]
        self._first_on_page = is_first_occurrence | _run_start_mask(self._pages)

    def pages_among(self, page_mask: np.ndarray) -> np.ndarray:
        """Count the distinct pages containing each passage, among those selected by ``page_mask``."""
        return np.bincount(
            self.numbers[self._first_on_page & page_mask[self._pages]],
            minlength=len(self.first_starts),
        )


def passage_start_mask(page_ids: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions where a ``length``-token passage can start without crossing a page boundary."""
    return page_ids == np.append(page_ids, [-1] * length)[length - 1 : -1]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=-1) != 0
