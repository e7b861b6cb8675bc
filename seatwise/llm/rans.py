"""Range asymmetric numeral coding of token ids in independent blocks, in numpy.

All blocks of a segment share one table of frequencies, which add up to 2**SCALE. A block is coded by
``LANES`` interleaved coders whose 32-bit words go to one stream. Its directory entry is a checkpoint:
where its words start and the coders' states, which is all that decoding needs. So blocks can be decoded
in any order, and here they are all coded and decoded side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SCALE = 20
LANES = 32
BLOCK = 16384
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(SCALE)


@dataclass
class Coded:
    """A coded segment: symbols with their frequencies, states (blocks, lanes), word counts and words."""

    symbols: np.ndarray
    frequencies: np.ndarray
    states: np.ndarray
    counts: np.ndarray
    words: np.ndarray


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their frequencies out of 2**SCALE, each at least one."""
    symbols, counts = np.unique(ids, return_counts=True)
    free = (1 << SCALE) - symbols.size
    if free < 0:
        raise ValueError(f"a segment can hold {1 << SCALE} distinct ids")
    frequencies = 1 + counts * free // ids.size
    frequencies[counts.argmax()] += (1 << SCALE) - frequencies.sum()
    return symbols, frequencies


def _shape(size: int) -> tuple[int, int]:
    """Blocks and steps per lane for so many ids."""
    blocks = max(1, -(-size // BLOCK))
    return blocks, -(-size // (blocks * LANES))


def encode(ids: np.ndarray) -> Coded:
    """Code at least one id. The last block is filled up with the most frequent one."""
    symbols, frequencies = frequency_table(ids)
    blocks, steps = _shape(ids.size)
    at = np.full(blocks * steps * LANES, frequencies.argmax(), np.int64)
    at[:ids.size] = np.searchsorted(symbols, ids)
    at = at.reshape(blocks, steps, LANES)
    freq = frequencies.astype(np.uint64)
    start = np.cumsum(freq) - freq
    states = np.full((blocks, LANES), _LOW)
    words, used = np.zeros((steps, blocks, LANES), np.uint32), np.zeros((steps, blocks, LANES), bool)
    for step in range(steps - 1, -1, -1):
        f, s = freq[at[:, step]], start[at[:, step]]
        full = states >= (f << np.uint64(63 - SCALE))
        words[step], used[step] = states.astype(np.uint32), full
        states = np.where(full, states >> _WORD, states)
        whole = states // f
        states = (whole << _BITS) + (states - whole * f) + s
    used = used.transpose(1, 0, 2)
    return Coded(symbols, frequencies, states, used.sum(axis=(1, 2)), words.transpose(1, 0, 2)[used])


def decode(coded: Coded, size: int) -> np.ndarray:
    """The ``size`` ids of a segment."""
    blocks, steps = _shape(size)
    freq = coded.frequencies.astype(np.uint64)
    start = np.cumsum(freq) - freq
    slots = np.repeat(np.arange(freq.size, dtype=np.int32), coded.frequencies)
    if slots.size != 1 << SCALE or coded.states.shape != (blocks, LANES) or coded.counts.sum() != coded.words.size:
        raise ValueError("damaged segment: table, directory and words do not fit together")
    words = np.append(coded.words, np.zeros(LANES, np.uint32)).astype(np.uint64)
    at = (np.cumsum(coded.counts) - coded.counts)[:, None]
    states, out = coded.states.copy(), np.empty((blocks, steps, LANES), np.int32)
    for step in range(steps):
        slot = states & np.uint64((1 << SCALE) - 1)
        symbol = slots[slot.astype(np.int64)]
        out[:, step] = symbol
        states = freq[symbol] * (states >> _BITS) + slot - start[symbol]
        short = states < _LOW
        nth = np.cumsum(short, axis=1)
        states = np.where(short, (states << _WORD) | words[np.minimum(at + nth - 1, words.size - 1)], states)
        at = at + nth[:, -1:]
    return coded.symbols[out.reshape(-1)[:size]]
