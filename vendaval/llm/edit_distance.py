"""Vectorized edit distance threshold checks for batches of string pairs."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vendaval.llm.batches import counts_to_offsets

_FIRST_BAND, _WIDENING = 254, 8
# Total band bits per batch, and the number of cells compared before pairs are pruned.
_STEP_BITS, _STEP_CELLS = 2**17, 2**21
_FEWEST_COLUMNS, _MOST_COLUMNS = 48, 512
# Characters compared per step of the common prefix/suffix scan: total, and minimum per pair.
_SHARED_CHARS, _FEWEST_SHARED = 2**17, 8
# At this many bits or more, an array of machine words is faster than a single big integer.
_ARRAY_BITS = 2**13


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of `texts` and the length of each text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return codes, np.fromiter(map(len, texts), np.int64, len(texts))


def compact_codes(codes: np.ndarray) -> np.ndarray:
    """Re-encode `codes` in the smallest dtype that fits, reserving its maximum as a sentinel."""
    is_non_ascii = codes >= 128
    alphabet, indices = np.unique(codes[is_non_ascii], return_inverse=True)
    encoded = codes.astype(np.min_scalar_type(128 + len(alphabet)))
    encoded[is_non_ascii] = 128 + indices
    return encoded


def within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Check whether the Levenshtein distance is at most `limit`."""
    codes, lengths = to_code_points([left, right])
    return bool(
        pairs_within_edit_distance(
            codes, counts_to_offsets(lengths), *np.array([[0], [1], [limit]])
        )[0]
    )


def pairs_within_edit_distance(
    codes: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Vectorized `within_edit_distance` on index pairs; string n starts at `offsets[n]` in `codes`.

    Common prefixes and suffixes need no edits and are skipped. Narrow bands are tried first, so the
    cost for long strings depends on their actual distance rather than on the limit.
    """
    pairs = np.stack([left, right])
    starts, ends = offsets[pairs], offsets[pairs + 1]
    starts += _shared(codes, starts, (ends - starts).min(axis=0), 1)
    ends -= _shared(codes, ends - 1, (ends - starts).min(axis=0), -1)
    num_rows, num_cols = ends - starts
    length_diffs = abs(num_rows - num_cols)
    within_limit = np.maximum(num_rows, num_cols) <= limits
    is_active = ~within_limit & (length_diffs <= limits)
    band_limit = _FIRST_BAND
    while is_active.any():
        capped_limits = np.minimum(limits, band_limit)
        band_widths = np.where(
            is_active & (length_diffs <= band_limit),
            16 << np.frexp((capped_limits + 1) // 16)[1],
            0,
        )
        for bits in np.unique(band_widths[band_widths > 0]).tolist():
            pair_indices = np.flatnonzero(band_widths == bits)
            batch_size = max(_STEP_BITS // bits, 1)
            pair_indices = pair_indices[np.argsort(num_cols[pair_indices])]
            for batch in np.split(
                pair_indices, range(batch_size, len(pair_indices), batch_size)
            ):
                spans = starts[:, batch], ends[:, batch]
                within_limit[batch] = _verify_banded_myers(
                    codes, *spans, capped_limits[batch], bits
                )
        is_active &= ~within_limit & (limits > band_limit)
        band_limit = (band_limit + 2) * _WIDENING - 2
    return within_limit


def _shared(
    codes: np.ndarray, positions: np.ndarray, max_lengths: np.ndarray, direction: int
) -> np.ndarray:
    """Return each pair's common prefix or suffix length from `positions`, up to `max_lengths`."""
    match_lengths = max_lengths.copy()
    active = np.flatnonzero(max_lengths)
    num_compared = 0
    while len(active):
        chunk_size = max(
            min(_SHARED_CHARS // len(active), num_compared), _FEWEST_SHARED
        )
        offsets = direction * np.arange(num_compared, num_compared + chunk_size)
        mismatches = np.not_equal(
            *codes.take(positions[:, active, None] + offsets, mode="clip")
        )
        has_mismatch = mismatches.any(axis=1)
        match_lengths[active[has_mismatch]] = num_compared + mismatches[
            has_mismatch
        ].argmax(axis=1)
        num_compared += chunk_size
        active = active[~has_mismatch & (num_compared < max_lengths[active])]
    return np.minimum(match_lengths, max_lengths)


def _verify_banded_myers(
    codes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    limits: np.ndarray,
    bits: int,
) -> np.ndarray:
    """Run Myers' bit-parallel algorithm on bands of `bits` - 1 diagonals (Hyyrö, 2003).

    Each band is centered between the diagonals of the first and last cells, so it needs only one
    more diagonal than the limit. All bands are updated together, separated by a guard bit. Values
    on the last cell's diagonal never decrease, so a pair is pruned once it exceeds its limit.
    """
    (left_starts, right_starts), (num_rows, num_cols) = starts, ends - starts
    length_diffs = num_rows - num_cols
    upper_diagonals = (bits - 2 - length_diffs) // 2
    distance = abs(length_diffs)
    target_byte, target_bit = np.divmod(upper_diagonals + length_diffs, 8)
    target_mask = (1 << target_bit).astype(np.uint8)
    in_band = np.arange(bits) < bits - 1
    is_upper = np.arange(bits) < upper_diagonals[:, None]
    state = np.packbits(
        [in_band | is_upper, in_band & ~is_upper, is_upper], 2, "little"
    )

    active = np.arange(len(left_starts))
    col_offset = 0
    while len(active):
        chunk_size = min(
            max(_STEP_CELLS // (len(active) * bits), _FEWEST_COLUMNS), _MOST_COLUMNS
        )
        # Start with small chunks: unrelated strings exceed the limit within about one band width.
        chunk_size = min(chunk_size, max(col_offset, bits))
        col_indices = np.arange(
            col_offset, min(col_offset + chunk_size, num_cols[active].max() + 1)
        )
        row_indices = np.arange(col_offset, col_indices[-1] + bits)[:, None]
        left_codes = codes.take(
            row_indices + (left_starts[active] - upper_diagonals[active]), mode="clip"
        )
        if col_offset < bits:
            left_codes[row_indices < upper_diagonals[active]] = np.iinfo(
                left_codes.dtype
            ).max
        right_codes = codes.take(
            right_starts[active] + col_indices[:, None], mode="clip"
        )
        diag_zero_masks, state = _advanced(
            state, _build_match_masks(left_codes, right_codes)
        )

        diag_zero_bytes = diag_zero_masks[
            :, np.arange(len(active)), target_byte[active]
        ]
        costs = (diag_zero_bytes & target_mask[active] == 0) & (
            col_indices[:, None] < num_cols[active]
        )
        distance[active] += costs.sum(axis=0, dtype=np.uint16)
        col_offset += len(col_indices)
        is_active = (col_offset < num_cols[active]) & (
            distance[active] <= limits[active]
        )
        state = state[:, is_active]
        active = active[is_active]
    return distance <= limits


def _build_match_masks(left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
    """Build a bitmask per column and pair that marks the diagonals where the characters match."""
    diagonals = sliding_window_view(left_codes.ravel(), right_codes.size)[
        :: right_codes.shape[1]
    ]
    packed = np.zeros((len(diagonals) // 8, right_codes.size), np.uint8)
    for bit in reversed(range(8)):
        packed += packed
        packed += (diagonals[bit::8] == right_codes.ravel()).view(np.uint8)
    return np.stack(packed, axis=1).reshape(*right_codes.shape, -1)


def _advanced(state: np.ndarray, equals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply the Myers recurrence to `state` for each column of match masks in `equals`.

    Return each column's zero diagonal delta (D0) mask and the updated state. D0 marks the cells
    that cost no more than the previous cell on their diagonal.
    """
    packed = np.ascontiguousarray(np.concatenate([state, equals]))
    row_bytes = packed[0].size
    word_bytes = packed.shape[2]
    if use_word_array := word_bytes <= 8 and 8 * row_bytes >= _ARRAY_BITS:
        bit_vectors = packed.view(f"<u{word_bytes}")[:, :, 0]
    else:
        bit_vectors = [
            int.from_bytes(row, "little")
            for row in packed.ravel().view(f"V{row_bytes}").tolist()
        ]

    (band_mask, vert_pos, vert_neg), diag_zero_masks = bit_vectors[:3], []
    for match_mask in bit_vectors[3:]:
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        shifted = diag_zero >> 1 & band_mask
        vert_pos = diag_zero & vert_pos | band_mask ^ (shifted | horiz_pos)
        vert_neg = shifted & horiz_pos
        diag_zero_masks.append(diag_zero)

    bit_vectors = [band_mask, vert_pos, vert_neg, *diag_zero_masks]
    data = b"".join(
        bit_vectors
        if use_word_array
        else [n.to_bytes(row_bytes, "little") for n in bit_vectors]
    )
    packed = np.frombuffer(data, np.uint8).reshape(packed.shape)
    return packed[3:], packed[:3]
