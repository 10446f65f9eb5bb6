"""A plain-Python reading of framed Avro messages, one message at a time.

It follows the Avro binary encoding (zigzag varints, little-endian floats) and
the registry framing (byte 0, 4-byte big-endian schema id) directly with
``struct``, sharing no code with the Arrow-batch codec it checks.
"""

from __future__ import annotations

import struct


def _varint(buf: bytes, i: int, max_bytes: int):
    shift, acc = 0, 0
    for k in range(max_bytes):
        if i >= len(buf):
            return None, i
        b = buf[i]
        i += 1
        acc |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return (acc >> 1) ^ -(acc & 1), i
    return None, i


def decode(frame: bytes | None, registry: dict[int, list[tuple[str, str]]],
           wanted: list[str]) -> tuple[str, dict]:
    """``(outcome, values)`` for one framed message; values are empty on failure."""
    if frame is None:
        return "null_value", {}
    if len(frame) >= 1 and frame[0] != 0:
        return "bad_magic", {}
    if len(frame) < 5:
        return "truncated", {}
    schema_id = struct.unpack(">I", frame[1:5])[0]
    if schema_id not in registry:
        return "unknown_schema", {}
    i, values = 5, {}
    for name, t in registry[schema_id]:
        if t in ("int", "long"):
            v, i = _varint(frame, i, 5 if t == "int" else 10)
            if v is None or (t == "int" and not -2**31 <= v < 2**31):
                return "truncated", {}
        elif t == "float":
            if i + 4 > len(frame):
                return "truncated", {}
            v, i = struct.unpack("<f", frame[i:i + 4])[0], i + 4
        elif t == "double":
            if i + 8 > len(frame):
                return "truncated", {}
            v, i = struct.unpack("<d", frame[i:i + 8])[0], i + 8
        else:
            raise ValueError(t)
        values[name] = v
    if i != len(frame):
        return "truncated", {}
    return "ok", {k: values.get(k) for k in wanted}


def zigzag_varint(v: int) -> bytes:
    z = (v << 1) ^ (v >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)
