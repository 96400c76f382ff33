"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): encodes 32-bit integers in one to four bytes each.

Lengths are stored separately from the data. Each control byte holds four two-bit length codes, with the
first integer's in the lowest bits, so a whole stream can be decoded by table lookup on its control bytes.
"""

import numpy as np

# Maps each control byte to a mask of the stored bytes among the 16 bytes of its four little-endian integers.
_BYTE_MASKS = np.array(
    [
        [index % 4 <= (control >> index // 4 * 2) & 3 for index in range(16)]
        for control in range(256)
    ]
)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode values as control bytes and data bytes, zero-padding the last group of four."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return (
        control.tobytes(),
        padded.view(np.uint8).take(_data_byte_positions(control)).tobytes(),
    )


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[_data_byte_positions(np.frombuffer(control, np.uint8))] = np.frombuffer(
        data, np.uint8
    )
    return decoded.view("<u4")[:count]


def _data_byte_positions(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
