"""A small PNG reader for 8-bit images, used inside Spark tasks.

Stored images are PNG whatever their file extension says. This reader returns
a grayscale matrix and whether the source had colour channels, and raises
``ValueError`` for anything that does not decode completely: bytes that are
not a PNG, truncated data, bad chunk checksums or a short pixel stream.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Channels per pixel for each PNG colour type.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _unfilter(raw: memoryview, height: int, stride: int, bpp: int) -> np.ndarray:
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    kinds = rows[:, 0]
    data = rows[:, 1:]
    if not kinds.any():
        return data
    if kinds.max() > 4:
        raise ValueError(f"bad PNG filter type {kinds.max()}")
    # A pixel depends on those to its left, above and between the two, so all
    # pixels of one diagonal can be restored at once. The border stands for zeros.
    width = stride // bpp
    pixels = data.reshape(height, width, bpp).astype(np.int32)
    out = np.zeros((height + 1, width + 1, bpp), dtype=np.int32)
    for d in range(height + width - 1):
        r = np.arange(max(0, d - width + 1), min(height, d + 1))
        c = d - r
        left, up, between = out[r + 1, c], out[r, c + 1], out[r, c]
        by_left, by_up, by_between = abs(up - between), abs(left - between), abs(left + up - 2 * between)
        nearest = np.where((by_left <= by_up) & (by_left <= by_between), left,
                           np.where(by_up <= by_between, up, between))
        guess = np.choose(kinds[r][:, None], [0, left, up, (left + up) >> 1, nearest])
        out[r + 1, c + 1] = (pixels[r, c] + guess) & 0xFF
    return out[1:, 1:].reshape(height, stride).astype(np.uint8)


def decode_png_gray(content: bytes) -> tuple[np.ndarray, bool]:
    """Decode PNG bytes to an ``(h, w)`` uint8 gray matrix.

    Colour is reduced with round(0.299 R + 0.587 G + 0.114 B); alpha is
    ignored. Returns the matrix and whether the source had colour. Any
    malformed input raises ``ValueError``.
    """
    return _guarded(content, pixels=True)


def png_shape(content: bytes) -> tuple[int, int, bool]:
    """Height, width and colour of a PNG that decodes completely.

    The pixel stream is inflated and its length checked, exactly as for
    decoding, but not unfiltered or converted to gray.
    """
    return _guarded(content, pixels=False)


def _guarded(content: bytes, pixels: bool):
    try:
        return _decode(content, pixels)
    except ValueError:
        raise
    except (struct.error, IndexError, KeyError, TypeError, zlib.error, OverflowError) as exc:
        raise ValueError(f"corrupt PNG: {exc}") from None


def _decode(content: bytes, pixels: bool = True):
    if content is None or len(content) < 8 or bytes(content[:8]) != SIGNATURE:
        raise ValueError("not a PNG image")
    buf = memoryview(content)
    pos, end = 8, len(content)
    header = None
    palette = None
    idat = []
    seen_end = False
    while pos < end:
        if pos + 8 > end:
            raise ValueError("truncated PNG chunk header")
        length, = struct.unpack(">I", buf[pos:pos + 4])
        kind = bytes(buf[pos + 4:pos + 8])
        body_end = pos + 8 + length
        if body_end + 4 > end:
            raise ValueError("truncated PNG chunk")
        body = buf[pos + 8:body_end]
        crc, = struct.unpack(">I", buf[body_end:body_end + 4])
        if zlib.crc32(body, zlib.crc32(kind)) & 0xFFFFFFFF != crc:
            raise ValueError("PNG chunk checksum mismatch")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(bytes(body))
        elif kind == b"IEND":
            seen_end = True
            break
        pos = body_end + 4
    if header is None or not seen_end or not idat:
        raise ValueError("incomplete PNG")
    width, height, depth, color, _, _, interlace = header
    if width == 0 or height == 0:
        raise ValueError("empty PNG")
    if depth != 8 or color not in _CHANNELS:
        raise ValueError(f"unsupported PNG format (depth {depth}, colour type {color})")
    if interlace:
        raise ValueError("interlaced PNG is not supported")
    channels = _CHANNELS[color]
    stride = width * channels
    expected = height * (stride + 1)
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat), expected + 1)
    except zlib.error as exc:
        raise ValueError(f"corrupt PNG data: {exc}") from None
    if not inflater.eof or len(raw) != expected:
        raise ValueError("PNG pixel data is incomplete")
    if color == 3 and palette is None:
        raise ValueError("palette PNG without PLTE")
    if not pixels:
        return height, width, color in (2, 3, 6)
    px = _unfilter(memoryview(raw), height, stride, channels).reshape(height, width, channels)
    if color == 3:
        if palette is None:
            raise ValueError("palette PNG without PLTE")
        px = palette[np.minimum(px[..., 0], len(palette) - 1)]
        channels = 3
    if channels in (1, 2):
        return np.ascontiguousarray(px[..., 0]), False
    rgb = px[..., :3].astype(np.float64)
    gray = np.floor(0.299 * rgb[..., 0] + 0.587 * rgb[..., 1] + 0.114 * rgb[..., 2] + 0.5)
    return np.clip(gray, 0, 255).astype(np.uint8), True


def encode_png_gray(gray: np.ndarray) -> bytes:
    """Encode an ``(h, w)`` uint8 matrix as an 8-bit grayscale PNG."""
    gray = np.ascontiguousarray(gray, dtype=np.uint8)
    h, w = gray.shape
    raw = np.zeros((h, w + 1), dtype=np.uint8)
    raw[:, 1:] = gray

    def chunk(kind: bytes, body: bytes) -> bytes:
        return (struct.pack(">I", len(body)) + kind + body
                + struct.pack(">I", zlib.crc32(body, zlib.crc32(kind)) & 0xFFFFFFFF))

    return (SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw.tobytes(), 6)) + chunk(b"IEND", b""))
