"""Token ids of whole batches of texts from a tokenizer file.

Byte-pair encoding works on pieces that never run past the white space before a word, or
from letters into digits or punctuation. A batch is therefore cut there, each distinct
piece is encoded once, and the ids are laid out again with numpy. The result equals
encoding the texts.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from droidsift.llm.words import Texts

# Pieces remembered between batches; the memory for them is bounded by starting over.
MAX_PIECES = 1_000_000

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
# Letters, digits and other signs; pieces end where the kind changes. White space,
# apostrophes (which begin short endings), bars and brackets (which are part of special
# tokens) and bytes outside ASCII have no kind.
_KIND = np.zeros(256, np.uint8)
_KIND[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_KIND[[*b"0123456789"]] = 2
_KIND[[*b'!"#$%&()*+,-./:;=?@[]^_`{}~']] = 3


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes slices of texts; `special_as_text` reads special tokens as ordinary text."""

    def __init__(self, definition: str, special_as_text: bool = False, max_pieces: int = MAX_PIECES):
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._ids: dict[str, bytes] = {}
        self._max_pieces = max_pieces

    def id_bytes(self, *more: int) -> int:
        """Bytes that any id needs, `more` ids included: 2 or 4."""
        return 2 if max(self._tokenizer.get_vocab_size(), *(i + 1 for i in more)) <= 1 << 16 else 4

    def forget(self) -> None:
        """Free the remembered pieces, as between tasks of a worker that may next do other work."""
        self._ids.clear()

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        if len(self._ids) > self._max_pieces:
            self._ids.clear()
        new = [piece for piece in pieces if piece not in self._ids]
        for piece, encoding in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self._ids[piece] = array("I", encoding.ids).tobytes()
        return [self._ids[piece] for piece in pieces]

    def encode(self, texts: Texts, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and each text's bounds in it.

        `end_id`, if given, follows the ids of every text.
        """
        cuts = _piece_starts(texts)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(texts.data))
        coded = pieces.dictionary_encode()
        parts = self._encoded(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        flat = np.frombuffer(b"".join(parts), np.uint32)
        which = coded.indices.to_numpy()
        counts = sizes[which]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        begin = (np.cumsum(sizes) - sizes)[which]
        ids = flat[np.repeat(begin - (ends - counts), counts) + np.arange(total)]
        bounds = np.concatenate([[0], ends])[np.searchsorted(cuts, texts.offsets)]
        if end_id is not None:
            ids = np.insert(ids, bounds[1:], np.uint32(end_id))
            bounds = bounds + np.arange(len(bounds))
        return ids, bounds


def _piece_starts(texts: Texts) -> np.ndarray:
    data = texts.data
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        before, here = data[:-1], data[1:]
        cut[1:-1] = ((here == 32) | (here == 10)) & ~_WHITE[before]
        # White space outside ASCII ends in these byte patterns; no cut behind them.
        cut[2:-1] &= data[:-2] != 0xC2
        cut[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        left, right = _KIND[before], _KIND[here]
        cut[1:-1] |= (left != right) & (left > 0) & (right > 0)
    cut[texts.offsets] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=4)
def text_encoder(definition: str, special_as_text: bool = False, max_pieces: int = MAX_PIECES) -> TextEncoder:
    """One encoder for each Python worker, kept between tasks."""
    return TextEncoder(definition, special_as_text, max_pieces)


def read_definition(path: str) -> str:
    """The tokenizer file's content, which tasks receive instead of a local path."""
    with open(path, encoding="utf-8") as file:
        return file.read()
