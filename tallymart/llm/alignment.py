"""Banded edit distance (Ukkonen, 1985), computed with a bit-parallel algorithm (Hyyrö, 2003)."""

from collections import Counter
from collections.abc import Hashable, Sequence

Words = Sequence[Hashable]

_INITIAL_BAND_WIDTH = 256


def max_edit_distance(longer_length, min_similarity: float):
    """Return the largest edit count with ``1 - edits / longer_length >= min_similarity``. Also accepts arrays."""
    return ((1 - min_similarity) * longer_length + 1e-9) // 1


def are_similar(a: Words, b: Words, min_similarity: float) -> bool:
    """Return whether the edit similarity is at least ``min_similarity``, widening the band only as needed."""
    longer_length = max(len(a), len(b))
    max_distance = int(max_edit_distance(longer_length, min_similarity))
    unmatched_count = longer_length - (Counter(a) & Counter(b)).total()
    if unmatched_count > max_distance:
        return False
    band_width = max(_INITIAL_BAND_WIDTH, 2 * unmatched_count)
    while banded_distance(a, b, min(band_width, max_distance)) is None:
        if band_width >= max_distance:
            return False
        band_width *= 4
    return True


def banded_distance(a: Words, b: Words, max_distance: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_distance``.

    The band slides down the longer sequence. Its current column is stored as two bit vectors, marking the cells
    with a delta of +1 and -1 from the cell above. The distance is accumulated along the final diagonal only.
    """
    rows, columns = (a, b) if len(a) >= len(b) else (b, a)
    distance = len(rows) - len(columns)
    if distance > max_distance:
        return None
    margin = (max_distance - distance) // 2
    lookahead = distance + margin
    final_diagonal_bit = 1 << lookahead
    bottom_cell_bit = 1 << lookahead + margin
    band_mask = 2 * bottom_cell_bit - 1
    vertical_pos = band_mask >> margin << margin
    vertical_neg = 0
    match_masks: dict[Hashable, tuple[int, int]] = {}

    for step in range(lookahead + len(columns)):
        if step < len(rows):
            last_seen, bits = match_masks.get(rows[step], (step, 0))
            match_masks[rows[step]] = step, bits >> step - last_seen | bottom_cell_bit
        if step < lookahead:
            continue
        last_seen, bits = match_masks.get(columns[step - lookahead], (step, 0))
        matches = bits >> step - last_seen
        diagonal_zero = (
            ((matches & vertical_pos) + vertical_pos) ^ vertical_pos
            | matches
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & final_diagonal_bit:
            distance += 1
            if distance > max_distance:
                return None
        horizontal_pos = vertical_neg | band_mask ^ (diagonal_zero | vertical_pos)
        vertical_pos = diagonal_zero & vertical_pos | band_mask ^ (
            diagonal_zero >> 1 | horizontal_pos
        )
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return distance
