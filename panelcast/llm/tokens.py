"""Token ids of whole texts, each distinct piece of text encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from panelcast.llm.words import byte_table

#: Pieces that a worker remembers, and the longest that it does.
REMEMBERED = 500_000
LONGEST = 48

# Odd white space, contractions, accents and digits: what could tie neighbouring pieces together.
_PROBE = "It's 12 o'clock,  two\n\n lines\t– déjà vu 😀 (end).  a.b,c'd x2-y_3  z 　w I'll (or 'we've') go!? "
_LETTERS = byte_table("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_PUNCTUATION = byte_table("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
#: Pieces that need no splitting.
_PLAIN_WORD = re.compile(rb"( ?)([A-Za-z]+)")
#: ASCII white space, and the bytes that lead a character which may be white space.
_BLANK = byte_table(" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f")
_BLANK[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where pieces may begin: at a single space between other characters, and at a mark after a letter."""
    before, after = np.roll(data, 1), np.roll(data, -1)
    lead = np.where(before < 0x80, before, np.roll(data, 2))  # of a character of two bytes; those of longer ones are not known
    word = (data == 0x20) & ~_BLANK[after] & ~_BLANK[lead] & ((before < 0x80) | (lead >= 0xC0))
    return word | (_PUNCTUATION[data] & _LETTERS[before])


class TextEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.

    Tokenizers that split texts into words before merging give a piece between
    two such splits the same ids wherever it stands, so texts are cut into
    pieces and only new pieces are encoded: words of plain letters go straight
    to the tokenizer's model, and all others together through its splitting,
    in one call with a special token between them.  A probe text checks this for the given file; a
    tokenizer that ties pieces together encodes whole texts instead.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        added = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.names = [name.encode() for name in added]
        self.between = next(iter(added.items()), None)
        # What the model sees of a word with and without a space before it, and whether in lower case.
        seen = {lead: self._split(lead.decode() + "aB") for lead in (b" ", b"")}
        self.leads = {lead: (words[0][:-2], words[0].endswith("ab")) for lead, words in seen.items() if len(words) == 1}
        self.cut = self.between is not None
        probe = [_PROBE, _PROBE.replace("  ", " "), _PROBE[::-1]]
        self.cut = self.cut and all(np.array_equal(a, b) for a, b in zip(self._by_pieces(probe), map(self._whole, probe)))
        self.known.clear()

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _split(self, text: str) -> list[str]:
        """The words of a text as the tokenizer hands them to its model."""
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

    def _plain_word(self, piece: bytes) -> bytes | None:
        """Ids of a piece made of plain letters; none for any other piece."""
        word = _PLAIN_WORD.fullmatch(piece)
        if word is None or word[1] not in self.leads:
            return None
        lead, lower = self.leads[word[1]]
        return array("I", [t.id for t in self.tokenizer.model.tokenize(lead + (word[2].lower() if lower else word[2]).decode())]).tobytes()

    def _learn(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each of the given pieces, as little-endian unsigned 32-bit integers."""
        ids = list(map(self.known.get, pieces))
        unknown = [i for i, found in enumerate(ids) if found is None]
        for i in unknown:
            ids[i] = self._plain_word(pieces[i])
        new = [i for i in unknown if ids[i] is None]
        if new:
            name, mark = self.between
            joined = self._whole(name.join([pieces[i].decode() for i in new]))
            ends = np.flatnonzero(np.append(joined, mark) == mark).tolist()
            data, start = joined.tobytes(), 0
            for i, end in zip(new, ends, strict=True):
                ids[i], start = data[4 * start:4 * end], end + 1
        for i in unknown:
            if len(pieces[i]) <= LONGEST and len(self.known) < REMEMBERED:
                self.known[pieces[i]] = ids[i]
        return ids

    def _by_pieces(self, texts: list[str]) -> list[np.ndarray]:
        encoded = [text.encode() for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        ends = np.cumsum([0, *map(len, encoded)])
        starts = _cuts(data)
        starts[ends[:-1][np.diff(ends) > 0]] = True
        starts = np.append(np.flatnonzero(starts), len(data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        ids = self._learn(pieces.dictionary.to_pylist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, begins = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(lengths) - lengths
        code = pieces.indices.to_numpy()
        n = lengths[code]
        placed = np.concatenate([[0], np.cumsum(n)])
        tokens = flat[np.repeat(begins[code] - placed[:-1], n) + np.arange(placed[-1])]
        return np.split(tokens, placed[np.searchsorted(starts, ends[1:-1])])

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; null has none."""
        texts = [text or "" for text in texts]
        if not self.cut:
            return [self._whole(text) for text in texts]
        # The name of a special token takes part in splitting, so texts that hold one are encoded whole.
        special = {i for i, text in enumerate(texts) if any(name.decode() in text for name in self.names)}
        ids = self._by_pieces(["" if i in special else text for i, text in enumerate(texts)]) if texts else []
        return [self._whole(texts[i]) if i in special else own for i, own in enumerate(ids)]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker and file, so that its pieces outlive a task."""
    return TextEncoder(path)
