"""Multi-pattern glob matching with the bit-parallel Shift-And algorithm.

Each glob is assigned a range of bits: one for its start state and one for every character it must
consume. A set bit means that state is active after the input read so far. The ranges of all globs
are packed into an array of 64-bit words, so one shift and two masks per character advance them all
(Navarro and Raffinot, "Flexible Pattern Matching in Strings", 2002). There is no backtracking:
matching time is linear in the text length for any set of globs.
"""

from collections.abc import Sequence

import numpy as np

NO_MATCH = -1
MAX_MASK_BYTES = 64 * 2**20

_MAX_STATE_WORDS = 2**16
_ONE = np.uint64(1)


class GlobAutomaton:
    """Full-string glob matcher where ``?`` matches any character and ``*`` any sequence.

    Neither wildcard matches ``separator``. The masks are sent to every executor, so glob sets that
    need more than ``MAX_MASK_BYTES`` are rejected.
    """

    def __init__(self, globs: Sequence[str], separator: str):
        alphabet = sorted({separator, *"".join(globs)})
        char_to_symbol = {char: symbol for symbol, char in enumerate(alphabet, 1)}
        num_words = sum(len(glob) - glob.count("*") + 1 for glob in globs) // 64 + 1
        if (len(alphabet) + 1) * num_words * 8 > MAX_MASK_BYTES:
            raise ValueError(
                "too many globs for one automaton; apply them in several passes"
            )

        # Symbol 0 represents all characters outside the alphabet.
        self._symbols = np.zeros(ord(alphabet[-1]) + 2, np.int32)
        self._symbols[[ord(char) for char in alphabet]] = list(char_to_symbol.values())
        self._barrier = char_to_symbol[separator]
        self._enters = np.zeros((len(alphabet) + 1, num_words), np.uint64)
        self._starts, self._loops, self._ends, any_char_mask = np.zeros(
            (4, num_words), np.uint64
        )

        bit, end_bits = -1, []
        for glob in globs:
            bit += 1
            _set_bit(self._starts, bit)
            for char in glob:
                if char == "*":
                    _set_bit(self._loops, bit)
                    continue
                bit += 1
                literal_mask = self._enters[char_to_symbol[char]]
                _set_bit(any_char_mask if char == "?" else literal_mask, bit)
            _set_bit(self._ends, bit)
            end_bits.append(bit)
        self._enters[np.arange(len(self._enters)) != self._barrier] |= any_char_mask
        self._end_bits = np.array(end_bits, np.int64)

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each text, or ``NO_MATCH``."""
        matches = np.empty(len(texts), np.int32)
        longest_first = np.argsort([-len(text) for text in texts])
        batch_size = max(1, _MAX_STATE_WORDS // len(self._starts))
        for start in range(0, len(texts), batch_size):
            batch_indices = longest_first[start : start + batch_size]
            matches[batch_indices] = self._lowest_end(
                self._run([texts[index] for index in batch_indices])
            )
        return matches

    def _run(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the final states in one vectorized pass. ``texts`` must be sorted longest first."""
        lengths = np.array([len(text) for text in texts])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        symbols = self._symbols.take(code_points, mode="clip")
        offsets = np.cumsum(lengths) - lengths
        states = np.tile(self._starts, (len(texts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            symbol = symbols[offsets[:num_active] + position]
            shifted = state << _ONE
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state &= self._loops
            state[symbol == self._barrier] = 0
            state |= shifted & self._enters[symbol]
        return states

    def _lowest_end(self, states: np.ndarray) -> np.ndarray:
        accepting = states & self._ends
        word_index = (accepting != 0).argmax(axis=1)
        word = accepting[np.arange(len(accepting)), word_index]
        bit = word_index * 64 + np.bitwise_count(~word & (word - _ONE))
        return np.where(word != 0, np.searchsorted(self._end_bits, bit), NO_MATCH)


def _set_bit(mask: np.ndarray, bit: int) -> None:
    mask[bit // 64] |= _ONE << np.uint64(bit % 64)
