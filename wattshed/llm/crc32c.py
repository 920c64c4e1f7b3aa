"""Vectorized CRC-32C over batches of byte strings.

CRCs are linear: the CRC of a concatenation is the CRC of the first part, shifted by the length of the
second, XOR the CRC of the second. This allows a pairwise reduction of the 32-bit words of all strings, using
lookup tables, until one word per string remains. The number of passes is logarithmic in the maximum length.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from wattshed.llm.ragged import RaggedArray, lengths_to_offsets

# The bit-reflected Castagnoli polynomial, and the constant used to mask checksums in record files.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

_ALL_ONES = 0xFFFFFFFF


@cache
def _init_prefix() -> np.ndarray:
    """Return the four-byte prefix that advances a zeroed register to the standard all-ones initial value."""
    register = _ALL_ONES
    for _ in range(32):
        register = (register ^ POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
    return np.frombuffer(register.to_bytes(4, "little"), np.uint8)


@cache
def _shift_tables(level: int) -> np.ndarray:
    """Build the lookup tables that advance a register's low and high 16 bits over 2^level zero words."""
    if level:
        return _shift_registers(_shift_tables(level - 1), level - 1)
    registers = np.arange(2**16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    for _ in range(32):
        registers = registers >> 1 ^ (registers & 1) * np.uint32(POLYNOMIAL)
    return registers


def _shift_registers(registers: np.ndarray, level: int) -> np.ndarray:
    low_table, high_table = _shift_tables(level)
    return low_table[registers & 0xFFFF] ^ high_table[registers >> 16]


def crc32c(strings: RaggedArray) -> np.ndarray:
    """Return each byte string's checksum. Zero padding goes before the init prefix, where it has no effect."""
    prefix_lengths = 4 + -strings.lengths % 4
    prefixes = np.tile(np.pad(_init_prefix(), (4, 0)), (len(strings), 1))[
        np.arange(8) >= 8 - prefix_lengths[:, None]
    ]
    words = np.insert(
        strings.values, np.repeat(strings.offsets[:-1], prefix_lengths), prefixes
    ).view("<u4")
    counts = (strings.lengths + prefix_lengths) // 4
    level = 0
    while len(words) > len(counts):
        words = np.insert(words, lengths_to_offsets(counts)[:-1][counts % 2 == 1], 0)
        words = _shift_registers(words[::2], level) ^ words[1::2]
        counts = (counts + 1) // 2
        level = level + 1
    return _shift_registers(words, 0) ^ np.uint32(_ALL_ONES)


def masked_crc32c(strings: RaggedArray) -> np.ndarray:
    """Return masked (rotated and offset) checksums, which stay reliable for data with embedded checksums."""
    checksums = crc32c(strings)
    return (checksums >> 15 | checksums << 17) + np.uint32(MASK_DELTA)
