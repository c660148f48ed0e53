"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library.

Byte-level tokenizers cut a text into letters, digits, signs and white space
before they look up tokens, and no token crosses such a cut. So a text is cut
here at those places that are certain, each distinct piece is encoded once, and
its ids are reused wherever it occurs. Other tokenizers encode every text whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from glyphline.llm.text_codes import run_codes, text_bytes, text_slices, worker_memory

#: Distinct pieces whose ids a task keeps (about 30 bytes each); beyond that it starts afresh.
KEPT_PIECES = 300_000

# Kinds of bytes. Signs exclude the apostrophe, which can join letters ('s), and
# the signs of added tokens such as <|endoftext|>. Bytes that may begin a white
# space character of more than one byte (C2, E1, E2, E3) are of no known kind.
_LETTER, _SIGN, _SOLID = np.zeros((3, 256), bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SIGN[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = True
_SOLID[33:] = True
_SOLID[[0x3C, 0xC2, 0xE1, 0xE2, 0xE3]] = False

#: A space or nothing, then letters only: always one piece for the model's own vocabulary.
_WORD = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies write a byte as the character of its number, and bytes
# without a visible character as those from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def _piece_starts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where a text can be cut: before a space and a solid byte, between letters and signs, around a lone line feed."""
    cut = np.zeros(len(raw) + 1, bool)
    if len(raw) > 1:
        left, right = raw[:-1], raw[1:]
        cut[:-2] = (left == 32) & _SOLID[right]
        cut[1:-1] |= (_LETTER[left] & _SIGN[right]) | (_SIGN[left] & _LETTER[right])
        lone = np.flatnonzero((raw[1:-1] == 10) & _SOLID[raw[:-2]] & (raw[:-2] < 128) & _SOLID[raw[2:]]) + 1
        cut[lone] = cut[lone + 1] = True
        closing = bounds[1:][bounds[1:] > 0] - 1  # the last byte of a text says nothing about the next text
        cut[closing] &= (raw[closing] != 32) & (raw[closing] != 10)
    cut[bounds] = True
    return np.flatnonzero(cut[:-1])


class TextEncoder:
    """Encodes Arrow arrays of texts; ``tokenizer_file`` is read where the object is made."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        split = self.tokenizer.pre_tokenizer
        self.by_piece = (isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
                         and self.tokenizer.normalizer is None
                         and all(t.content.startswith("<") and not t.lstrip and not t.rstrip
                                 for t in self.tokenizer.get_added_tokens_decoder().values()))
        self._forget()

    def _forget(self) -> None:
        self.codes = np.zeros(0, np.uint64)  # ascending, with the place of each piece's ids
        self.place = np.zeros((2, 0), np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _piece_ids(self, pieces: list[str]) -> list[list[int]]:
        model = self.tokenizer.model
        found: list = [None] * len(pieces)
        rest = []
        for i, p in enumerate(pieces):
            if _WORD.fullmatch(p):
                found[i] = [t.id for t in model.tokenize(p.encode().decode("latin-1").translate(_HIDDEN))]
            else:
                rest.append(i)
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest],
                                                               add_special_tokens=False), strict=True):
            found[i] = e.ids
        return found

    def _learn(self, codes: np.ndarray, pieces: list[str]) -> None:
        """Keep the ids of pieces not met before; ``codes`` are their hashes in ascending order."""
        found = self._piece_ids(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        total = self.used + int(lengths.sum())
        while len(self.ids) < total:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:total] = np.fromiter((i for x in found for i in x), np.uint32, total - self.used)
        at = np.searchsorted(self.codes, codes)
        self.place = np.insert(self.place, at, [self.used + np.cumsum(lengths) - lengths, lengths], axis=1)
        self.codes = np.insert(self.codes, at, codes)
        self.used = total

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids start and end; NULL has none."""
        if not self.by_piece:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                [t or "" for t in texts.to_pylist()], add_special_tokens=False)]
            return (np.fromiter((i for x in found for i in x), np.uint32), np.cumsum([0, *map(len, found)]))
        raw, bounds = text_bytes(texts)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        starts = _piece_starts(raw, bounds)
        ends = np.append(starts[1:], len(raw))
        codes = run_codes(raw, starts, ends)
        order = np.argsort(codes)
        ranked = codes[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        distinct, first = ranked[new], order[new]
        if len(self.codes) > KEPT_PIECES:
            self._forget()
        at = np.searchsorted(self.codes, distinct)
        unknown = np.ones(len(distinct), bool)
        inside = at < len(self.codes)
        unknown[inside] = self.codes[at[inside]] != distinct[inside]
        if unknown.any():
            data = raw.tobytes()
            self._learn(distinct[unknown], [data[a:b].decode() for a, b in zip(
                starts[first[unknown]].tolist(), ends[first[unknown]].tolist(), strict=True)])
        which = np.empty(len(codes), np.int64)
        which[order] = np.searchsorted(self.codes, distinct)[np.cumsum(new) - 1]
        begin, lengths = self.place[:, which]
        closes = np.cumsum(lengths)
        ids = self.ids[np.repeat(begin - closes + lengths, lengths) + np.arange(closes[-1])]
        return ids, np.append(0, closes)[np.searchsorted(starts, bounds)]


def encoded_texts(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int,
                  column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches, each with the ids of its texts (every text closed by ``end_id``) and their bounds.

    The encoder stays with the Python worker, so the next task finds the pieces of the last one.
    """
    kept = worker_memory().setdefault("encoders", {})
    if tokenizer_file not in kept:
        kept[tokenizer_file] = TextEncoder(tokenizer_file)
    encoder = kept[tokenizer_file]
    for batch in batches:
        for part in text_slices(batch, column):
            ids, bounds = encoder.encode(part.column(column))
            yield part, np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
