"""Words of text columns as numpy arrays, and the map that feeds them.

Python operators of this package get whole texts as Arrow batches, cut into
chunks of about a megabyte so that memory does not depend on the batch size,
and work on byte arrays instead of Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CHUNK_BYTES = 1_000_000

_BYTES = np.arange(256)
#: Everything but ASCII white space: bytes 9 to 13 and 32.
NOT_SPACE = ~(((_BYTES >= 9) & (_BYTES <= 13)) | (_BYTES == 32))
#: ASCII letters and digits and every byte of a non-ASCII character.
LETTERS = np.array([chr(b).isalnum() or b >= 128 for b in _BYTES])
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

# A word's hash is a polynomial in random 64-bit values of its lower-cased bytes.
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _power(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if not _powers or len(_powers["up"]) < size:
        n = max(size, CHUNK_BYTES * 5 // 4)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors)
    return _powers["up"][:size], _powers["down"][:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the offset of each row; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


class Words:
    """Words of the rows of a text column, in order.

    ``start`` and ``end`` are byte positions in ``data``, ``row`` the row of
    each word and ``bounds`` the words of each row as positions in these
    arrays.  Upper and lower case A-Z count as equal in hashes.
    """

    def __init__(self, column: pa.Array, inside: np.ndarray = NOT_SPACE):
        self.data, self.offsets = text_bytes(column)
        within = inside[self.data]
        first, last = within.copy(), within.copy()
        first[1:] &= ~within[:-1]
        last[:-1] &= ~within[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(within))]
        first[cuts] = within[cuts]
        last[cuts - 1] = within[cuts - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.start, self.offsets)
        self.row = np.repeat(np.arange(len(column)), np.diff(self.bounds))
        up, self._down = _power(len(within) + 1)
        self._sums = np.zeros(len(within) + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * up[:-1], out=self._sums[1:])

    def hash(self, most: int | None = None) -> np.ndarray:
        """64-bit hash of each word, or of its first ``most`` bytes."""
        end = self.end if most is None else np.minimum(self.end, self.start + most)
        return mix((self._sums[end] - self._sums[self.start]) * self._down[self.start])


def run_hashes(h: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on, as far as there are so many."""
    size = max(0, len(h) - length + 1)
    key = h[:size].copy()
    for ahead in range(1, length):
        key = key * np.uint64(0x9E3779B97F4A7C15) + h[ahead:ahead + size]
    return key


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of about ``size`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def words_by_chunk(texts: pa.Array, inside: np.ndarray = NOT_SPACE) -> Iterator[tuple[int, Words]]:
    """Words of a long column, a chunk at a time, with the chunk's first row."""
    row = 0
    for part in chunks(pa.record_batch([texts], ["text"]), "text"):
        yield row, Words(part.column(0), inside)
        row += len(part)


def map_text(
    docs: DataFrame, added: str, compute: Callable[[pa.Array], list], column: str = "text"
) -> DataFrame:
    """Add columns computed from whole texts.

    ``added`` names the new columns as a DDL string, ``compute`` returns their
    values for a chunk of texts.  Input columns of the same names are replaced.
    """
    new = T.StructType.fromDDL(added)
    kept = [f for f in docs.schema if f.name not in new.names]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, column):
                values = [v if isinstance(v, pa.Array) else pa.array(v) for v in compute(part.column(column))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(n) for n in names] + values, names=names + new.names
                )

    return docs.mapInArrow(run, T.StructType(kept + list(new)))
