"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

import numpy as np

# White space parts words: the space and the five ASCII controls from tab to carriage return.
_VISIBLE = np.ones(256, dtype=bool)
_VISIBLE[[32, *range(9, 14)]] = False
_BYTES = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class HashedWords:
    """``hashes`` of the words of all ``texts`` in order, and the ``counts`` of each text.

    A-Z count as lower case. ``last_two`` has each word's last two bytes.
    """

    def __init__(self, texts: list[str | None]):
        encoded = [(t or "").encode().lower() for t in texts]
        data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
        at = np.flatnonzero(_VISIBLE[data])
        first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        sizes = np.diff(np.append(first, len(at)))
        powers = np.cumprod(np.full(int(sizes.max(initial=1)), _STEP), dtype=np.uint64)
        place = np.arange(len(at)) - np.repeat(first, sizes)
        letters = _BYTES[data[at]] * powers[place]
        sums = np.add.reduceat(letters, first) if len(first) else np.zeros(0, np.uint64)
        self.hashes = mix(sums + sizes.astype(np.uint64))
        ends = np.cumsum([len(e) + 1 for e in encoded])
        self.counts = np.bincount(np.searchsorted(ends, at[first], "right"), minlength=len(texts))
        last = at[first + sizes - 1]
        self.last_two = data[last].astype(np.int64) * 256 + np.where(sizes > 1, data[last - 1], 0)
