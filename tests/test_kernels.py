"""NumPy kernels: CTC loss against path enumeration, gradients, PNG and pixels."""

import itertools
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest

from glyphline.operators import image_math as im
from glyphline.operators.ctc_math import ctc_loss_and_grad, ctc_neg_log_likelihood, softmax
from glyphline.operators.png import decode_png_gray, encode_png_gray

FRAMES = np.array([[[0.6, 0.1, 0.3], [0.2, 0.3, 0.5], [0.1, 0.7, 0.2]]])


def brute_force(y, label, blank):
    total = 0.0
    T, C = y.shape
    for path in itertools.product(range(C), repeat=T):
        merged = [k for k, _ in itertools.groupby(path) if k != blank]
        if merged == list(label):
            total += np.prod([y[t, path[t]] for t in range(T)])
    return -np.log(total) if total > 0 else np.inf


@pytest.mark.parametrize("label,expected", [([0, 1], 0.697155), ([1], 1.500584), ([0], 2.047943),
                                            ([0, 0], 3.506558), ([], 3.506558)])
def test_loss_of_three_frames(label, expected):
    got = ctc_neg_log_likelihood(FRAMES, np.array([label]).reshape(1, -1), 2)[0]
    assert got == pytest.approx(expected, abs=1e-6)


def test_label_needing_more_frames_is_infeasible():
    assert np.isinf(ctc_neg_log_likelihood(FRAMES, np.array([[0, 0, 1]]), 2)[0])


def test_loss_matches_enumeration_on_random_scores():
    rng = np.random.default_rng(7)
    y = softmax(rng.normal(size=(6, 5, 4)))
    labels = np.array([[0, 1], [1, 1], [2, 0], [0, 0], [2, 2], [1, 0]])
    got = ctc_neg_log_likelihood(y, labels, 3)
    want = [brute_force(y[i], labels[i], 3) for i in range(6)]
    np.testing.assert_allclose(got, want, rtol=1e-9)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    z = rng.normal(size=(3, 6, 4))
    labels = np.array([[0, 1, 1], [2, 0, 1], [1, 2, 2]])
    _, grad, ok = ctc_loss_and_grad(softmax(z), labels, 3)
    assert ok.all()
    num = np.zeros_like(z)
    eps = 1e-6
    for idx in np.ndindex(z.shape):
        up, down = z.copy(), z.copy()
        up[idx] += eps
        down[idx] -= eps
        num[idx] = (ctc_neg_log_likelihood(softmax(up), labels, 3).sum()
                    - ctc_neg_log_likelihood(softmax(down), labels, 3).sum()) / (2 * eps)
    np.testing.assert_allclose(grad, num, atol=1e-6)


def _png(width, height, color, rows, filter_type=0):
    raw = b"".join(bytes([filter_type]) + bytes(r) for r in rows)

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(body, zlib.crc32(kind)))
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, color, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_gray_png_keeps_values():
    gray, color = decode_png_gray(_png(4, 1, 0, [[0, 64, 128, 255]]))
    assert not color
    assert gray.tolist() == [[0, 64, 128, 255]]


def test_rgb_png_uses_luma_weights():
    gray, color = decode_png_gray(_png(1, 1, 2, [[100, 150, 200]]))
    assert color
    assert gray[0, 0] == int(np.floor(0.299 * 100 + 0.587 * 150 + 0.114 * 200 + 0.5))


def test_sub_and_up_filters():
    # Row 0 uses the Sub filter (deltas 10, 10, 10), row 1 the Up filter (+1 on each byte).
    raw = bytes([1, 10, 10, 10]) + bytes([2, 1, 1, 1])
    body = struct.pack(">IIBBBBB", 3, 2, 8, 0, 0, 0, 0)

    def chunk(kind, b):
        return struct.pack(">I", len(b)) + kind + b + struct.pack(">I", zlib.crc32(b, zlib.crc32(kind)))
    png = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", body) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
    gray, _ = decode_png_gray(png)
    assert gray.tolist() == [[10, 20, 30], [11, 21, 31]]


@pytest.mark.parametrize("blob", [b"", b"not an image at all", None])
def test_non_images_raise(blob):
    with pytest.raises(ValueError):
        decode_png_gray(blob)


def test_cut_short_png_raises():
    png = encode_png_gray(np.arange(64, dtype=np.uint8).reshape(8, 8))
    with pytest.raises(ValueError):
        decode_png_gray(png[: len(png) // 2])


def test_encode_decode_round_trip():
    img = (np.arange(35 * 17) % 256).astype(np.uint8).reshape(17, 35)
    assert (decode_png_gray(encode_png_gray(img))[0] == img).all()


def test_resize_cases():
    assert im.resize_bilinear(np.array([[0, 100]]), 4, 1).tolist() == [[0, 25, 75, 100]]
    assert im.resize_bilinear(np.array([[0, 100, 200, 250]]), 2, 1).tolist() == [[50, 225]]
    up = im.resize_bilinear(np.array([[0, 1]]), 4, 1)
    assert up.tolist() == [[0, 0.25, 0.75, 1]]
    assert im.round_half_up(up).tolist() == [[0, 0, 1, 1]]


def test_normalize_and_layout():
    np.testing.assert_allclose(im.normalize(np.array([0, 51, 255])), [-1, -0.6, 1], atol=1e-6)
    assert im.width_major(np.array([[1, 2, 3], [4, 5, 6]])).tolist() == [1, 4, 2, 5, 3, 6]
    padded = im.pad_right(np.ones((64, 128)), 1280)
    assert padded.shape == (64, 1280) and padded[:, 128:].sum() == 0


def test_malformed_headers_raise_value_error():
    good = encode_png_gray(np.zeros((4, 4), dtype=np.uint8))
    short_header = good[:8] + struct.pack(">I", 5) + b"IHDR" + b"\x00" * 5 + struct.pack(">I", zlib.crc32(b"\x00" * 5, zlib.crc32(b"IHDR")))
    with pytest.raises(ValueError):
        decode_png_gray(short_header + good[33:])
    with pytest.raises(ValueError):
        decode_png_gray(good[:-12])  # no end chunk


def test_shape_only_reading_agrees_with_decoding():
    from glyphline.operators.png import png_shape
    img = (np.arange(12 * 7) % 256).astype(np.uint8).reshape(7, 12)
    png = encode_png_gray(img)
    assert png_shape(png) == (7, 12, False)
    assert png_shape(_png(1, 1, 2, [[1, 2, 3]])) == (1, 1, True)
    with pytest.raises(ValueError):
        png_shape(png[:-20])


def test_large_images_leave_in_smaller_batches():
    from glyphline.operators.images import PixelSpec, _kernel
    from glyphline.operators.png import encode_png_gray
    large, small = (encode_png_gray(np.full((side, side), 7, np.uint8)) for side in (1500, 4))
    batch = pa.RecordBatch.from_pydict({"path": list("abcde"), "content": [large, large, small, None, small]})
    out = list(_kernel(["path"], "content", PixelSpec(), None)(iter([batch])))
    assert [b.column("path").to_pylist() for b in out] == [["a"], ["b"], ["c", "d", "e"]]
    assert [w for b in out for w in b.column("width").to_pylist()] == [1500, 1500, 4, None, 4]
    assert [e is None for b in out for e in b.column("error").to_pylist()] == [True, True, True, False, True]
    assert out[2].column("pixels")[0].as_py() == [7.0] * 16
