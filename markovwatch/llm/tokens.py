"""Exact tokenisation of whole texts with a cache of their pieces.

Words repeat, so each distinct piece of text is tokenised once per worker and
a text's ids are the joined ids of its pieces. Texts are only cut where the
tokenizer itself always starts anew: before white space, and after a run of
Latin letters that ends at an ASCII sign. Texts with rarer white space or the
name of a special token, and tokenizers that join words, are encoded in one piece.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_RARE_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_SPACE, _LETTER, _SIGN = (np.isin(np.arange(256), [*values]) for values in (
    b" \n\t\r", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", set(range(0x21, 0x7F)) - set(range(65, 91)) - set(range(97, 123))))
#: Characters of text whose pieces are looked up together.
GROUP = 1 << 21
_PROBE = "One two,  three's\n\n four-5 six. "


def piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces begin in UTF-8 bytes; ``texts`` are the places where non-empty texts begin."""
    space = _SPACE[data]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[texts] = True
    # The letters from A-grave to y-diaeresis are the byte C3 and one more, but for the signs of multiplication and division.
    letter = _LETTER[data]
    latin = np.flatnonzero(data[:-1] == 0xC3)
    latin = latin[~np.isin(data[latin + 1], (0x97, 0xB7))]
    letter[latin] = letter[latin + 1] = True
    word = ~space
    word[1:] &= space[:-1]
    word[texts] = ~space[texts]
    other = np.append(np.flatnonzero(~letter), len(data))
    first = np.flatnonzero(word)
    stop = other[np.searchsorted(other, first)]  # the end of the letters that a word begins with
    inside = stop < np.append(texts, len(data))[np.searchsorted(texts, first, "right")]
    stop = stop[inside & (stop > first)]
    begins[stop[_SIGN[data[stop]]]] = True
    return np.flatnonzero(begins)


class TextEncoder:
    """Turns texts into token ids: little-endian unsigned 32-bit integers.

    Ids are those that the tokenizer gives by itself, so the name of a special token in
    a text is that token. Pieces are kept in two generations of about ``cache_size``. When the newer
    one is full, it becomes the older one, so pieces in use outlast the change.
    """

    def __init__(self, tokenizer_file: str, cache_size: int = 200_000) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = {token.content: number for number, token in self._tokenizer.get_added_tokens_decoder().items()}
        self._cache_size = cache_size
        self._cache: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._by_piece = True
        self._by_piece = list(self._group([_PROBE])) == self.whole([_PROBE])

    def whole(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that are tokenised in one piece each."""
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (f.ids for f in found)]

    def _apart(self, pieces: list[str]) -> list[bytes]:
        """Ids of single pieces. A special token between them keeps them apart, so many go through the tokenizer at once."""
        if not self._special:
            return self.whole(pieces)
        name, number = next(iter(self._special.items()))
        found = []
        for ids in self.whole([f"{name.join(pieces[i:i + 100])}{name}" for i in range(0, len(pieces), 100)]):
            ends = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == number)).tolist()
            found += [ids[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends)]
        return found

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text, in order; a null text has none."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        """Encodes some texts; each distinct piece is looked up once, and those not met before are tokenised together."""
        alone = [not self._by_piece or bool(_RARE_SPACE.search(t)) or any(name in t for name in self._special) for t in texts]
        whole = iter(self.whole([t for t, one in zip(texts, alone) if one]))
        cut = self._joined([t for t, one in zip(texts, alone) if not one])
        for one in alone:
            yield next(whole) if one else next(cut)

    def _joined(self, texts: list[str]) -> Iterator[bytes]:
        parts = [t.encode() for t in texts]
        ends = np.cumsum([0, *map(len, parts)])
        data = np.frombuffer(b"".join(parts), "u1")
        if not len(data):
            return iter([b""] * len(texts))
        starts = piece_starts(data, np.unique(ends[:-1][np.diff(ends) > 0]))
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype("<i4")), pa.py_buffer(data)).dictionary_encode()
        codes, ids = pieces.indices.to_numpy(), self._lookup(pieces.dictionary.to_pylist())
        lengths = np.fromiter(map(len, ids), "i8", len(ids)) // 4
        before = np.cumsum(lengths) - lengths  # of each distinct piece in ``known``
        known, counts = np.frombuffer(b"".join(ids), "<u4"), lengths[codes]
        after = np.cumsum(counts)
        found = known[np.repeat(before[codes] - after + counts, counts) + np.arange(after[-1])].tobytes()
        bounds = (4 * np.append(0, after)[np.searchsorted(starts, ends)]).tolist()
        return (found[a:b] for a, b in zip(bounds, bounds[1:]))

    def _lookup(self, pieces: list[str]) -> list[bytes]:
        if len(self._cache) > self._cache_size:
            self._older, self._cache = self._cache, {}
        found = list(map(self._cache.get, pieces))
        missing = [piece for piece, ids in zip(pieces, found) if ids is None]
        if not missing:
            return found
        self._cache.update((piece, self._older[piece]) for piece in missing if piece in self._older)
        new = [piece for piece in missing if piece not in self._cache]
        self._cache.update(zip(new, self._apart(new)))
        return list(map(self._cache.__getitem__, pieces))


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, shared by all its tasks."""
    return TextEncoder(tokenizer_file)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of a text; 0 for null."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = text_encoder(tokenizer_file).encode
        for texts in batches:
            yield pd.Series([len(ids) // 4 for ids in encode(texts)], dtype="int64")

    return count(text)
