"""Byte-aligned variable-length encoding with separate control bytes (Stream VByte; Lemire, Kurz and Rupp, 2018).

Each value takes one to four little-endian data bytes. One control byte stores the lengths of four values,
two bits each, least significant first, so the decoder can use a lookup table instead of testing every byte.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables indexed by control byte: the byte length, offset in the group and bit mask of its four values.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_STORED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    return -(-count // 4)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values as control bytes and data bytes. The last group of four is zero-padded."""
    groups = np.zeros((control_size(len(values)), 4), "<u4")
    groups.ravel()[: len(values)] = values
    extra_bytes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    return control, np.compress(
        _STORED_BYTES.take(control, axis=0).ravel(), groups.view(np.uint8)
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` values. Raise ValueError if the control bytes do not match `count` or the data length."""
    group_sizes = _GROUP_BYTES[control]
    if len(control) != control_size(count) or group_sizes.sum() != len(data):
        raise ValueError("control bytes and data bytes do not belong together")
    uint32_view = np.ndarray(
        len(data) + 1, "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
    )
    offsets = _STARTS.take(control, axis=0)
    offsets += (np.cumsum(group_sizes) - group_sizes)[:, None]
    return (uint32_view[offsets.ravel()] & _MASKS.take(control, axis=0).ravel())[:count]
