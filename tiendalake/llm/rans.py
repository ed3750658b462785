"""Range asymmetric numeral systems with static frequencies, many states side by side.

A state is a 64-bit integer that absorbs symbols; a symbol of frequency f out
of 2^k makes it grow by the factor 2^k / f, which is the symbol's cost in bits.
When a state would grow too large, its low 32 bits move to the output.  Symbol
i belongs to state ``i % LANES``, so numpy advances all states at once.
"""

from __future__ import annotations

import numpy as np

LANES = 4096
LOW = np.uint64(1 << 31)
W = np.uint64(32)


def table_bits(symbols: int) -> int:
    """Bits of the frequency total: enough for every symbol and fine steps."""
    return max(12, min(24, int(symbols).bit_length() + 4))


def scaled(counts: np.ndarray, bits: int) -> np.ndarray:
    """Frequencies that sum to ``2**bits``, none of a counted symbol zero."""
    total = 1 << bits
    freq = np.maximum(1, counts.astype(np.float64) * total / max(1, counts.sum())).astype(np.int64)
    freq[counts == 0] = 0
    while (over := int(freq.sum()) - total) > 0:
        large = np.flatnonzero(freq > 1)
        cut = np.minimum(freq[large] - 1, -(-over * freq[large] // int(freq[large].sum())))
        past = np.cumsum(cut) - over
        freq[large] -= np.maximum(0, cut - np.maximum(0, past))
    if over and len(freq):
        freq[freq.argmax()] -= over
    return freq


def encode(symbols: np.ndarray, freq: np.ndarray, bits: int) -> bytes:
    """The symbols as final states followed by 32-bit words in reading order."""
    f = freq.astype(np.uint64)
    before = np.cumsum(f) - f
    shift, grow = np.uint64(bits), np.uint64(63 - bits)
    state, out = np.full(LANES, LOW, np.uint64), []
    for step in range(-(-len(symbols) // LANES) - 1, -1, -1):
        row = symbols[step * LANES : (step + 1) * LANES]
        x, own = state[: len(row)], f[row]
        full = x >= own << grow
        out.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x[full] >>= W
        whole = x // own
        x[:] = (whole << shift) + (x - whole * own) + before[row]
    return state.astype("<u8").tobytes() + (np.concatenate(out[::-1]).tobytes() if out else b"")


class Decoder:
    """Decodes blocks that share one frequency table."""

    def __init__(self, freq: np.ndarray, bits: int):
        self.freq, self.bits = freq.astype(np.uint64), bits
        self.before = np.cumsum(self.freq) - self.freq
        self.symbol = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)

    def decode(self, data: bytes, count: int) -> np.ndarray:
        state = np.frombuffer(data, "<u8", LANES).astype(np.uint64)
        words = np.frombuffer(data, "<u4", offset=8 * LANES)
        shift, mask, at = np.uint64(self.bits), np.uint64((1 << self.bits) - 1), 0
        out = np.empty(count, np.uint32)
        for low in range(0, count, LANES):
            x = state[: min(LANES, count - low)]
            slot = x & mask
            found = self.symbol[slot]
            out[low : low + len(x)] = found
            x[:] = self.freq[found] * (x >> shift) + slot - self.before[found]
            empty = np.flatnonzero(x < LOW)
            x[empty] = x[empty] << W | words[at : at + len(empty)]
            at += len(empty)
        return out
