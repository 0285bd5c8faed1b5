"""Token ids of whole text columns.

A byte-level BPE never joins text across the start of white space, so a text is
cut there and each distinct piece is encoded once. That gives the ids of the
whole text at a fraction of the work.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

TOKENIZER_FILE = "byte_bpe_50k.json"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_BYTES = 6_000_000

#: White space beyond ASCII; texts that hold some are encoded in one piece.
_WIDE_SPACE = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the 50k byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@dataclass
class Encoded:
    """The ids of several texts on end.

    ``offsets`` has where each text starts, and where the last ends. ``cuts`` are
    the places inside texts where a sentence or line ends.
    """

    ids: np.ndarray
    offsets: np.ndarray
    cuts: np.ndarray


class TextEncoder:
    """Encodes batches of texts with the vocabulary of a ``tokenizers`` byte-level BPE file.

    The strings of special tokens stand for their tokens, or for plain text if ``special`` is false.
    """

    def __init__(self, path: str, special: bool = True) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _bytes_of_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        self.vocabulary = 1 + max([*ranks.values(), *added.values()])
        self._bpe = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added if special else {})
        self.byte_length = np.zeros(self.vocabulary, np.int64)
        for piece, i in [*ranks.items(), *((t.encode(), i) for t, i in added.items())]:
            self.byte_length[i] = len(piece)

    def _encode_pieces(self, pieces: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces on end, and how many each has.

        Pieces that start with white space and end without it are encoded as one
        text, whose ids are dealt out by their bytes; the few others one by one.
        """
        at = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
        full = at[1:] > at[:-1]
        plain = full.copy()
        plain[full] = _blank(data[at[:-1][full]]) & ~_blank(data[at[1:][full] - 1])
        size = np.zeros(len(pieces), np.int64)
        together = pieces.filter(pa.array(plain))
        piece_ends = np.cumsum(np.diff(at)[plain])
        text = bytes(together.buffers()[2] or b"")[: piece_ends[-1] if len(piece_ends) else 0].decode()
        ids = self._bpe.encode_to_numpy(text, allowed_special="all")
        id_ends = np.cumsum(self.byte_length[ids])
        size[plain] = np.diff(np.searchsorted(id_ends, piece_ends, side="right"), prepend=0)
        alone = [self._bpe.encode_to_numpy(p, allowed_special="all") for p in pieces.filter(pa.array(~plain)).to_pylist()]
        size[~plain] = [len(x) for x in alone]
        # put both kinds back in the order of the pieces
        flat = np.zeros(size.sum(), np.uint32)
        is_plain = np.repeat(plain, size)
        flat[is_plain] = ids
        flat[~is_plain] = np.concatenate([*alone, np.zeros(0, np.uint32)])
        return flat, size

    def encode(self, texts: pa.Array, end_id: int) -> Encoded:
        """The ids of all texts, each followed by ``end_id``; NULL is an empty text."""
        texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2] or pa.py_buffer(b"")
        data = np.frombuffer(buffer, np.uint8)
        blank = _blank(data)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = blank[1:] & ~blank[:-1]
        for k in np.flatnonzero(np.asarray(pc.match_substring_regex(texts, _WIDE_SPACE))):
            is_start[at[k] : at[k + 1]] = False
        is_start[: at[0]] = is_start[at[-1] :] = False
        is_start[at] = True
        bounds = np.flatnonzero(is_start)
        first = np.searchsorted(bounds, at)

        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), buffer).dictionary_encode()
        codes = np.asarray(pieces.indices)
        flat, sizes = self._encode_pieces(pieces.dictionary)

        # each piece's ids are copied from those of its distinct form
        size = sizes[codes]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        source = (np.cumsum(sizes) - sizes)[codes] - (ends - size)
        ids = flat[np.repeat(source, size) + np.arange(total)]

        piece_at = np.concatenate([[0], ends])
        offsets = piece_at[first]
        inner = bounds[1:-1]
        ended = np.isin(data[inner - 1], np.frombuffer(b".!?", np.uint8)) | (data[inner] == 10)
        cuts = piece_at[1:-1][ended]
        text_of_cut = np.searchsorted(offsets, cuts, side="right") - 1
        inside = cuts > offsets[text_of_cut]
        return Encoded(
            np.insert(ids, offsets[1:], end_id).astype(np.uint32),
            offsets + np.arange(len(offsets)),
            (cuts + text_of_cut)[inside],
        )


def _blank(data: np.ndarray) -> np.ndarray:
    return ((data >= 9) & (data <= 13)) | (data == 32)


def _bytes_of_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(path: str, special: bool = True) -> TextEncoder:
    """The encoder for ``path``, loaded once per Python process."""
    return TextEncoder(path, special)


def small_batches(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that the texts in ``column`` take about ``max_bytes`` at most; a longer text stands alone."""
    for batch in batches:
        size = np.cumsum(np.asarray(pc.binary_length(batch.column(column)).fill_null(0), np.int64))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
