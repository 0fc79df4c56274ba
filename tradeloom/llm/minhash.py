"""Word shingling and MinHash half keys for tensored locality-sensitive hashing (LSH)."""

from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash

from tradeloom.llm.batches import lengths_to_offsets
from tradeloom.llm.hashes import combine_hashes, hash_words

SKETCH_SCHEMA = "n_shingles bigint, digest binary, halves array<bigint>"
SHINGLE_SET_SCHEMA = "shingles array<bigint>, parity array<bigint>"

PARITY_BITS = 2048

# Number of shingles hashed per vectorised step.
_BLOCK_SIZE = 2048


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings for matching texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` consecutive words. A half key combines ``half_key_hashes`` MinHashes, and each
    pair of half keys forms the key of one LSH table (Andoni and Indyk, E2LSH), so m half keys give m * (m - 1) / 2
    tables. m is the smallest value for which the false negative rate at the threshold is at most ``miss_rate``.
    """

    percent: int = 80
    shingle_words: int = 5
    half_key_hashes: int = 4
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "percent must be from 1 to 100, and miss_rate between 0 and 1"
            )

    @cached_property
    def half_keys(self) -> int:
        p_match = (self.percent / 100) ** self.half_key_hashes
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** (m - 1) * (1 - p_match + m * p_match) <= self.miss_rate
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes, ignoring ASCII case. Short non-blank texts yield one."""
        word_hashes = hash_words(text.lower().split())
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.sort(
            combine_hashes(
                word_hashes[i : len(word_hashes) - width + 1 + i] for i in range(width)
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def shingle_sets(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingles and parity bitmap. A bit is set if an odd number of shingles hash to it."""
        sets = [self.shingles(text) for text in texts.cast(pa.binary()).to_pylist()]
        bit_indices = (
            (hashes >> np.uint64(32)).view(np.int64) % PARITY_BITS for hashes in sets
        )
        parities = [
            np.packbits(np.bincount(idx, minlength=PARITY_BITS) % 2).view(np.uint64)
            for idx in bit_indices
        ]
        return pa.StructArray.from_arrays(
            [_to_list_array(sets), _to_list_array(parities)], ["shingles", "parity"]
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit digest and half keys of each text's shingle set."""
        sets = [self.shingles(text) for text in texts.cast(pa.binary()).to_pylist()]
        min_hashes = np.stack([self._min_hashes(hashes) for hashes in sets]).reshape(
            -1, self.half_key_hashes
        )
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(
                xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets
            ),
            "halves": _to_list_array(
                combine_hashes(min_hashes.T).reshape(len(sets), -1)
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _min_hashes(self, shingles: np.ndarray) -> np.ndarray:
        signature = np.full(len(self._multipliers), 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), _BLOCK_SIZE):
            signature = np.minimum(
                signature,
                (self._multipliers * shingles[start : start + _BLOCK_SIZE]).min(axis=1),
            )
        return signature

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One odd multiplier per hash function, since multiplying by an odd number permutes the 64-bit values."""
        hash_indices = range(self.half_keys * self.half_key_hashes)
        return np.array(
            [
                [xxhash.xxh3_64_intdigest(b"%d" % i, self.seed) | 1]
                for i in hash_indices
            ],
            np.uint64,
        )


def _to_list_array(hashes) -> pa.ListArray:
    offsets = lengths_to_offsets(list(map(len, hashes))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(hashes).view(np.int64))
