"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017) that is built and merged in bulk."""

import struct
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from haulhouse.llm.ragged import find_run_starts

_MAX_LOAD_FACTOR = 0.95
_HEADER = struct.Struct("<BBBQ")


@dataclass(frozen=True)
class CountingQuotientFilter:
    """An exact multiset of fingerprints that are ``bits`` bits wide.

    A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored.
    Remainders with the same quotient form a sorted run, which starts at the home slot or at the first
    slot after earlier runs. ``occupied`` flags the quotients that have a run and ``run_ends`` flags the
    last slot of each run, so the k-th set bit in one corresponds to the k-th in the other. Each used
    slot has a counter, so a fingerprint takes one slot regardless of how often it occurs.
    """

    bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> Self:
        """Build a filter from unsigned 64-bit values below ``2 ** bits``."""
        return cls._lay_out(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merge(cls, filters: Iterable[Self]) -> Self:
        """Merge one or more filters by summing their counts, equivalent to building from their combined input.

        Each filter lists its fingerprints in order, so this is a merge of sorted runs. Resizing is
        lossless: a larger table moves bits from the remainders to the quotients.
        """
        filters = list(filters)
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        starts = find_run_starts(fingerprints[order])
        return cls._lay_out(
            fingerprints[order[starts]],
            np.add.reduceat(counts[order], starts),
            filters[0].bits,
        )

    @classmethod
    def _lay_out(
        cls, sorted_fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> Self:
        quotient_bits = min(
            max(int(len(sorted_fingerprints) / _MAX_LOAD_FACTOR).bit_length(), 1), bits
        )
        remainder_bits = bits - quotient_bits
        quotients = (sorted_fingerprints >> remainder_bits).astype(np.int64)
        rank = np.arange(len(sorted_fingerprints))
        slots = np.maximum.accumulate(quotients - rank) + rank
        num_slots = int(slots.max(initial=0)) + 1

        cqf = cls(
            bits,
            np.zeros(1 << quotient_bits, bool),
            np.zeros(num_slots, bool),
            np.zeros(num_slots, np.uint64),
            np.zeros(num_slots, np.int64),
        )
        cqf.occupied[quotients] = True
        cqf.run_ends[slots[np.diff(quotients, append=-1) != 0]] = True
        cqf.remainders[slots] = sorted_fingerprints & np.uint64(
            (1 << remainder_bits) - 1
        )
        cqf.counts[slots] = counts
        return cqf

    @property
    def remainder_bits(self) -> int:
        """The bit width of a stored remainder."""
        return self.bits - (len(self.occupied).bit_length() - 1)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        is_used = self.counts > 0
        run_indices = np.cumsum(self.run_ends) - self.run_ends
        quotients = np.flatnonzero(self.occupied)[run_indices[is_used]].astype(
            np.uint64
        )
        return (
            quotients << self.remainder_bits | self.remainders[is_used],
            self.counts[is_used],
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, the bit vectors, and the used slots' remainders and counts at minimal byte width."""
        is_used = self.counts > 0
        count_bits = int(self.counts.max()).bit_length()
        return b"".join(
            [
                _HEADER.pack(self.bits, self.remainder_bits, count_bits, len(is_used)),
                np.packbits(
                    np.concatenate([self.occupied, self.run_ends, is_used])
                ).tobytes(),
                _pack_values(self.remainders[is_used], self.remainder_bits),
                _pack_values(self.counts[is_used], count_bits),
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a filter written by ``to_bytes``."""
        bits, remainder_bits, count_bits, num_slots = _HEADER.unpack_from(data)
        num_quotients = 1 << bits - remainder_bits
        flags, payload = np.split(
            np.frombuffer(data, np.uint8, offset=_HEADER.size),
            [_bits_to_bytes(num_quotients + 2 * num_slots)],
        )
        occupied, run_ends, is_used, _ = np.split(
            np.unpackbits(flags).view(bool), num_quotients + num_slots * np.arange(3)
        )
        num_entries = int(is_used.sum())
        packed_remainders, packed_counts = np.split(
            payload, [num_entries * _bits_to_bytes(remainder_bits)]
        )

        cqf = cls(
            bits,
            occupied,
            run_ends,
            np.zeros(num_slots, np.uint64),
            np.zeros(num_slots, np.int64),
        )
        cqf.remainders[is_used] = _unpack_values(
            packed_remainders, num_entries, remainder_bits
        )
        cqf.counts[is_used] = _unpack_values(packed_counts, num_entries, count_bits)
        return cqf


def _bits_to_bytes(bits: int) -> int:
    return -(-bits // 8)


def _pack_values(values: np.ndarray, bits: int) -> bytes:
    return (
        values.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : _bits_to_bytes(bits)]
        .tobytes()
    )


def _unpack_values(packed: np.ndarray, num_entries: int, bits: int) -> np.ndarray:
    padded = np.zeros((num_entries, 8), np.uint8)
    padded[:, : _bits_to_bytes(bits)] = packed.reshape(
        num_entries, _bits_to_bytes(bits)
    )
    return padded.view("<u8").ravel()
