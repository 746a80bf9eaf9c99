"""Groups of similar token sets, each stored as the union of its tokens and a token-by-member bit matrix."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np

from ordermart.llm.union_find import union_pairs
from ordermart.llm.words import distinct_sorted

# Number of token rows to unpack from the bit matrix at a time.
_TOKEN_BATCH_SIZE = 8192


@dataclass(frozen=True)
class TokenGroup:
    """A group of token sets: sorted ``tokens``, member set ``sizes`` and packed membership ``bits`` per token."""

    tokens: np.ndarray
    sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, token_sets: Sequence[np.ndarray]) -> "TokenGroup":
        tokens = distinct_sorted(np.concatenate(token_sets))
        bits = np.zeros((len(tokens), ceil(len(token_sets) / 8)), np.uint8)
        for member, token_set in enumerate(token_sets):
            bits[np.searchsorted(tokens, token_set), member // 8] |= 128 >> member % 8
        return cls(
            tokens,
            np.array([len(token_set) for token_set in token_sets], np.int64),
            bits,
        )

    def to_bytes(self) -> bytes:
        int_fields = np.concatenate(
            [[len(self.sizes), len(self.tokens)], self.sizes, self.tokens]
        )
        return int_fields.astype("<i8").tobytes() + self.bits.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenGroup":
        num_members, num_tokens = np.frombuffer(data, "<i8", 2)
        int_fields = np.frombuffer(data, "<i8", 2 + num_members + num_tokens)
        bits = np.frombuffer(data, np.uint8, offset=int_fields.nbytes).reshape(
            num_tokens, -1
        )
        return cls(int_fields[2 + num_members :], int_fields[2 : 2 + num_members], bits)

    def connected_parts(self, threshold: Fraction) -> list[np.ndarray]:
        """Split the members into connected components, linking pairs that meet the Jaccard threshold."""
        shared_rows = np.flatnonzero(np.bitwise_count(self.bits).sum(axis=1) > 1)
        overlaps = sum(
            (block.T @ block).astype(np.int64) for block in self._unpacked(shared_rows)
        )
        roots = np.arange(len(self.sizes))
        union_pairs(
            roots,
            *np.nonzero(
                _meets_jaccard_threshold(
                    overlaps, self.sizes[:, None], self.sizes, threshold
                )
            )
        )
        return [np.flatnonzero(roots == root) for root in distinct_sorted(roots)]

    def leading_tokens(
        self, frequencies: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's prefix-filter bounds: the minimum member size and the maximum size of a matching set.

        The bounds assume the token is the rarest one a pair shares. Rarer tokens then cannot add to the overlap,
        which limits the size of a match. The maximum is 0 for a token outside every member's prefix.
        """
        order = np.argsort(frequencies, kind="stable")
        min_member_sizes = np.full(len(order), self.sizes.max())
        max_match_sizes = np.zeros(len(order), np.int64)
        for member, size in enumerate(self.sizes.tolist()):
            overlaps = np.arange(size, ceil(threshold * size) - 1, -1)
            prefix = order[self.bits[order, member // 8] & (128 >> member % 8) > 0][
                : len(overlaps)
            ]
            match_sizes = (
                overlaps
                * (threshold.numerator + threshold.denominator)
                // threshold.numerator
                - size
            )
            min_member_sizes[prefix] = np.minimum(min_member_sizes[prefix], size)
            max_match_sizes[prefix] = np.maximum(max_match_sizes[prefix], match_sizes)
        return min_member_sizes, max_match_sizes

    def links_into(self, target: "TokenGroup", threshold: Fraction) -> bool:
        """Return whether any member meets the Jaccard threshold with any member of ``target``.

        A member's overlap with the target's token union is an upper bound on its overlap with each target member,
        so exact overlaps are computed only for candidates whose bound can meet the threshold.
        """
        _, self_rows, target_rows = np.intersect1d(
            self.tokens, target.tokens, assume_unique=True, return_indices=True
        )
        bounds = sum(
            block.sum(axis=0).astype(np.int64) for block in self._unpacked(self_rows)
        )
        candidates = np.flatnonzero(
            _meets_jaccard_threshold(
                bounds, self.sizes, np.maximum(bounds, target.sizes.min()), threshold
            )
        )
        if not len(candidates):
            return False
        blocks = zip(
            self._unpacked(self_rows), target._unpacked(target_rows), strict=True
        )
        overlaps = sum(
            (left[:, candidates].T @ right).astype(np.int64) for left, right in blocks
        )
        return bool(
            _meets_jaccard_threshold(
                overlaps, self.sizes[candidates, None], target.sizes, threshold
            ).any()
        )

    def _unpacked(self, row_indices: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(row_indices), _TOKEN_BATCH_SIZE):
            packed = self.bits[row_indices[start : start + _TOKEN_BATCH_SIZE]]
            yield np.unpackbits(packed, axis=1, count=len(self.sizes)).astype(
                np.float32
            )


def _meets_jaccard_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )
