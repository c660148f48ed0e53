"""Alphabets, sizes and code tables of the plate and word recognisers.

Class ids are 0-based positions in an alphabet string; the CTC blank is the
class right after the last position. Alphabets are never deduplicated, because
that would shift class ids: a character's id is its first position.
"""

from __future__ import annotations

import string

# Plate alphabet: syllable keys, region letters A-P and Z, then digits (ids 0-40).
PLATE_ALPHABET = "adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789"
PLATE_BLANK = len(PLATE_ALPHABET)
PLATE_CLASSES = PLATE_BLANK + 1

# Folder under which image files are stored as <collection>/<split>/...
STORE_ROOT = "/data/ocr/"

# Model geometry shared by both recognisers.
IMAGE_WIDTH = 128
IMAGE_HEIGHT = 64
DOWNSAMPLE = 4
FRAMES = IMAGE_WIDTH // DOWNSAMPLE          # 32 time frames
SKIP_FRAMES = 2                             # the first two frames are ignored
USABLE_FRAMES = FRAMES - SKIP_FRAMES        # 30
INPUT_LENGTH = USABLE_FRAMES
LABEL_WIDTH = 9                             # plate labels have up to 9 characters
TRAIN_BATCH = 32
VALIDATION_BATCH = 2

# Word canvas: 64 px of width per character, up to 20 characters.
CANVAS_CELL = 64
CANVAS_CHARS = 20
CANVAS_WIDTH = CANVAS_CELL * CANVAS_CHARS   # 1280

# Region names for plate letters A to P, in order; Z means "no region".
REGION_NAMES = [
    "서울", "경기", "인천", "강원", "충남", "대전", "충북", "부산",
    "울산", "대구", "경북", "경남", "전남", "광주", "전북", "제주",
]
REGION_LETTERS = "ABCDEFGHIJKLMNOP"

# Syllable codes are Korean keyboard strokes: an initial consonant key and a vowel key.
# Values are the Unicode jamo indices used by the syllable formula below.
SYLLABLE_INITIALS = {"r": 0, "s": 2, "e": 3, "f": 5, "a": 6, "q": 7, "t": 9, "d": 11, "w": 12}
SYLLABLE_VOWELS = {"k": 0, "j": 4, "h": 8, "n": 13}
EXTRA_SYLLABLE_CODES = {"gj": (18, 4)}


def hangul_syllable(initial: int, vowel: int) -> str:
    """Precomposed Hangul syllable without a final consonant."""
    return chr(0xAC00 + (initial * 21 + vowel) * 28)


def region_map() -> dict[str, str]:
    """Plate region letter -> region name followed by one space."""
    return {letter: name + " " for letter, name in zip(REGION_LETTERS, REGION_NAMES)}


def syllable_map() -> dict[str, str]:
    """Two-letter syllable code -> Hangul syllable (37 entries)."""
    codes = {
        i + v: hangul_syllable(iv, vv)
        for i, iv in SYLLABLE_INITIALS.items()
        for v, vv in SYLLABLE_VOWELS.items()
    }
    for code, (iv, vv) in EXTRA_SYLLABLE_CODES.items():
        codes[code] = hangul_syllable(iv, vv)
    return codes


def text_alphabet() -> str:
    """An alphabet for short texts where no trained model's table of classes is at hand.

    ASCII letters, digits, the punctuation that appears in word labels, the
    space (a real class, distinct from the blank) and every precomposed Hangul
    syllable. A trained model brings its own alphabet; pass it instead.
    """
    hangul = "".join(chr(c) for c in range(0xAC00, 0xD7A4))
    return string.ascii_letters + string.digits + "!#$%&+-?@~" + " " + hangul
