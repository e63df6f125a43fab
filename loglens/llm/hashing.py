"""64-bit hashes of the words of a text, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PIECE = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_ODD = np.uint64(0x9E3779B97F4A7C15)
_OF_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)

#: Bytes of words that white space (space and 0x09 to 0x0D) separates.
BETWEEN_SPACES = np.ones(256, bool)
BETWEEN_SPACES[[32, 9, 10, 11, 12, 13]] = False
#: Bytes of words made of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def _pieces(text: bytes, in_word: np.ndarray) -> Iterator[np.ndarray]:
    """``text`` in pieces of about a megabyte that end between words."""
    data, start = np.frombuffer(text, np.uint8), 0
    while start < data.size:
        end = start + _PIECE
        while end < data.size:
            gaps = np.flatnonzero(~in_word[data[end:end + _PIECE]])
            if gaps.size:
                end += int(gaps[0])
                break
            end += _PIECE
        yield data[start:end]
        start = end


def word_hashes(text: bytes, in_word: np.ndarray = BETWEEN_SPACES) -> np.ndarray:
    """One hash per word of ``text``, in order; ``in_word`` flags word bytes."""
    found = []
    for data in _pieces(text, in_word):
        inside = in_word[data]
        edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
        lengths = edges[1::2] - edges[::2]
        if not lengths.size:
            continue
        begins = np.cumsum(lengths) - lengths
        offsets = np.arange(begins[-1] + lengths[-1]) - np.repeat(begins, lengths)
        powers = np.cumprod(np.full(lengths.max(), _ODD))
        found.append(mix(np.add.reduceat(_OF_BYTE[data[inside]] * powers[offsets], begins)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def window_hashes(words: np.ndarray, size: int, gap: int = 0) -> np.ndarray:
    """Hashes of ``size`` consecutive words, or of words ``gap`` apart."""
    step, count = gap + 1, len(words) - (size - 1) * (gap + 1)
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, np.uint64(size * 31 + gap))
    for k in range(size):
        total = mix(total * _ODD + words[k * step:k * step + count])
    return total
