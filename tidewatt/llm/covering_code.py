"""A covering code of radius 1 for 32-bit words: the Hamming code of length 31 plus one free bit.

A word's syndrome is the XOR of the positions of its set bits. The 2^27 words with syndrome 0 are the
codewords. Any other word becomes a codeword by flipping the bit at the position given by its syndrome.
"""

from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np

from tidewatt.llm.arrays import lengths_to_offsets, concat_ranges

WORD_BITS = 32
COVERING_RADIUS = 1


def syndromes(words: np.ndarray) -> np.ndarray:
    positions = np.arange(WORD_BITS, dtype=np.uint32)
    return np.bitwise_xor.reduce((words[:, None] >> positions & 1) * positions, axis=1)


def nearest_codewords(words: np.ndarray) -> np.ndarray:
    """Decode each word to its codeword within the covering radius."""
    error_bit = syndromes(words)
    return np.where(error_bit == 0, words, words ^ (np.uint32(1) << error_bit))


class CodewordEnumerator:
    """Enumerates the codewords within ``radius`` bits of a word, using XOR masks indexed by syndrome."""

    def __init__(self, radius: int) -> None:
        syndrome_table = sorted(
            (reduce(xor, positions, 0), sum(1 << position for position in positions))
            for weight in range(radius + 1)
            for positions in combinations(range(WORD_BITS), weight)
        )
        self._flips = np.array([mask for _, mask in syndrome_table], dtype=np.uint32)
        self._counts = np.bincount(
            [syndrome for syndrome, _ in syndrome_table], minlength=WORD_BITS
        )
        self.mean_size = len(syndrome_table) / WORD_BITS

    def around(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and the codewords within the radius of each word."""
        syndrome = syndromes(words)
        counts = self._counts[syndrome]
        word_idx = np.repeat(np.arange(len(words)), counts)
        return (
            word_idx,
            words[word_idx]
            ^ self._flips[
                concat_ranges(lengths_to_offsets(self._counts)[syndrome], counts)
            ],
        )
