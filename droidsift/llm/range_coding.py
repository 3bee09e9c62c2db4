"""Range asymmetric numeral coding of id streams with one shared frequency table.

A stripe holds up to LANES * STEPS ids, cut into LANES blocks of consecutive ids. Every
block has a coder state of its own, and all blocks advance together, one id at a time, so
numpy works on whole rows of states. A state that grows too large first passes 32 bits to
the stripe's stream; the decoder takes them back in reverse order. The states at the end
of encoding are the decoder's starting point, so each stripe can be decoded by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 1024
STEPS = 1024
# Frequencies add up to 2 ** SCALE_BITS.
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)


@dataclass
class FrequencyTable:
    """Scaled frequency and first slot of every id; ids that never occur have none."""

    frequency: np.ndarray
    first: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Scale counts to the fixed total, leaving every id that occurs at least one slot."""
        total = 1 << SCALE_BITS
        used = np.count_nonzero(counts)
        if used > total:
            raise ValueError(f"{used} different ids need more than {total} slots")
        scaled = np.zeros(len(counts), np.int64)
        if used:
            share = counts / counts.sum() * (total - used)
            scaled = np.floor(share).astype(np.int64) + (counts > 0)
            rest = total - int(scaled.sum())
            scaled[np.argsort(share - np.floor(share), kind="stable")[::-1][:rest]] += 1
        return cls(scaled.astype(np.uint64), (np.cumsum(scaled) - scaled).astype(np.uint64))

    def ids_of_slots(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))


def _steps(count: int) -> int:
    """Ids in each block of a stripe of `count` ids; the last block may have fewer."""
    return -(-count // LANES)


def encode_stripe(ids: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    """States and stream of a stripe of at most LANES * STEPS ids."""
    steps = _steps(len(ids))
    states = np.full(LANES, _LOW, np.uint64)
    sent = []
    for step in range(steps - 1, -1, -1):
        symbols = ids[step::steps]
        state = states[: len(symbols)]
        frequency = table.frequency[symbols]
        full = state >= (frequency << np.uint64(63 - SCALE_BITS))
        sent.append(state[full].astype(np.uint32))
        state = np.where(full, state >> _WORD, state)
        quotient, rest = np.divmod(state, frequency)
        states[: len(symbols)] = (quotient << _SCALE) + rest + table.first[symbols]
    return states, np.concatenate([*sent[::-1], np.zeros(0, np.uint32)])


def decode_stripe(
    count: int, states: np.ndarray, stream: np.ndarray, table: FrequencyTable, ids_of_slots: np.ndarray
) -> np.ndarray:
    """The `count` ids of a stripe."""
    steps = _steps(count)
    states = states.copy()
    ids = np.zeros(count, np.uint32)
    at = 0
    for step in range(steps):
        place = ids[step::steps]
        state = states[: len(place)]
        slots = state & np.uint64((1 << SCALE_BITS) - 1)
        symbols = ids_of_slots[slots]
        place[:] = symbols
        state = table.frequency[symbols] * (state >> _SCALE) + slots - table.first[symbols]
        short = state < _LOW
        taken = int(short.sum())
        state[short] = (state[short] << _WORD) | stream[at : at + taken]
        states[: len(symbols)] = state
        at += taken
    return ids
