"""Static range asymmetric numeral systems over many interleaved lanes.

One frequency table serves many blocks. Within a block, neighbouring ids belong
to neighbouring lanes, each with a 64-bit state of its own, so that one array
operation codes an id of every lane.
"""

from __future__ import annotations

import numpy as np

SCALE = 22  # frequencies sum to 2**SCALE
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SHIFT = np.uint64(SCALE)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids and their frequencies, each at least 1, scaled to sum to ``2**SCALE``."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) >= 1 << SCALE:
        raise ValueError("more different ids than the frequency scale holds")
    spare = (1 << SCALE) - len(symbols)
    scaled = 1 + (counts * (spare / max(1, counts.sum()))).astype(np.int64)
    if len(symbols):
        scaled[np.argmax(scaled)] += (1 << SCALE) - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def encode(ranks: np.ndarray, freqs: np.ndarray, starts: np.ndarray, lanes: int) -> bytes:
    """Codes a block of symbol ranks; ``starts`` are the running sums of ``freqs``."""
    state = np.full(lanes, _LOW, np.uint64)
    out = []
    for at in range((len(ranks) - 1) // lanes * lanes, -1, -lanes):
        row = ranks[at : at + lanes]
        own, freq = state[: len(row)], freqs[row]
        full = own >= freq << np.uint64(63 - SCALE)
        if full.any():
            out.append(own[full].astype(np.uint32))
            own = np.where(full, own >> _WORD, own)
        whole, rest = np.divmod(own, freq)
        state[: len(row)] = (whole << _SHIFT) + rest + starts[row]
    words = np.concatenate(out[::-1]) if out else np.zeros(0, np.uint32)
    return state.astype("<u8").tobytes() + words.astype("<u4").tobytes()


def decode(data: bytes, n: int, freqs: np.ndarray, starts: np.ndarray, slots: np.ndarray, lanes: int) -> np.ndarray:
    """The ``n`` symbol ranks of a block; ``slots`` has the rank of every value below ``2**SCALE``."""
    state = np.frombuffer(data, "<u8", lanes).astype(np.uint64)
    words = np.frombuffer(data, "<u4", offset=8 * lanes)
    ranks, at = np.empty(n, np.uint32), 0
    for first in range(0, n, lanes):
        own = state[: min(lanes, n - first)]
        slot = own & np.uint64((1 << SCALE) - 1)
        row = slots[slot]
        ranks[first : first + len(own)] = row
        own = freqs[row] * (own >> _SHIFT) + slot - starts[row]
        low = own < _LOW
        if count := int(np.count_nonzero(low)):
            own[low] = own[low] << _WORD | words[at : at + count]
            at += count
        state[: len(own)] = own
    if at != len(words) or (state != _LOW).any():
        raise ValueError("a block's coded ids don't end where they should")
    return ranks
