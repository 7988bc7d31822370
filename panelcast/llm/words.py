"""Word rules shared by the corpus operators: words are runs of anything but ASCII white space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; null counts none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without_white_space(text: Column) -> Column:
    """The text with every ASCII white-space character removed; null gives the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def byte_table(*groups: str) -> np.ndarray:
    """True at the codes of the given ASCII characters."""
    table = np.zeros(256, bool)
    table[np.frombuffer("".join(groups).encode("ascii"), np.uint8)] = True
    return table


def lowered(data: bytes) -> np.ndarray:
    """The bytes of a UTF-8 text with A-Z in lower case."""
    return np.frombuffer(data.lower(), np.uint8)


def runs(data: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All maximal runs of the bytes marked ``inside``, as binary strings, and where each starts."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])]), edges[::2]
