"""Handing texts to numpy inside tasks, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from celeiro.llm.corpus import text_or_empty
from celeiro.runtime import with_bounded_batches

# Small enough for a block's working arrays to stay in the processor's cache.
BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 512

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE, _LETTER, _MARK = range(3)
_BYTE_CLASSES = np.array(
    [
        _SPACE if b <= 32 else _LETTER if b >= 128 or chr(b).isalnum() else _MARK
        for b in range(256)
    ],
    np.uint8,
)


def map_text_batches(
    rows: DataFrame, compute: Callable[[pa.Array], Sequence], columns: str
) -> DataFrame:
    """Replace ``text`` by the ``columns`` that ``compute`` gives for a few texts at a time.

    Null texts arrive as empty ones. The other columns of ``rows`` pass through.
    """
    others = rows.drop("text")
    schema = StructType([*others.schema, *StructType.fromDDL(columns)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                [*batch.columns[:-1], *compute(batch["text"])], schema.names
            )

    texts = rows.select(*others.columns, text_or_empty().alias("text"))
    return with_bounded_batches(texts).mapInArrow(run, schema)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose ``text`` fits one block. A longer text is alone in its run."""
    for batch in batches:
        _, offsets = flatten_bytes(batch["text"])
        row = 0
        while row < len(batch):
            fitting = (
                np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right") - 1 - row
            )
            count = min(max(int(fitting), 1), BLOCK_ROWS)
            yield batch.slice(row, count)
            row += count


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, uncopied, and the offsets at which the values meet."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``flat_bytes`` of a small batch. A text that is alone in it comes block by block."""
    data, offsets = flatten_bytes(texts)
    if len(texts) > 1:
        yield data, offsets
        return
    for start in range(0, len(data), BLOCK_BYTES):
        block = data[start : start + BLOCK_BYTES]
        yield block, np.array([0, len(block)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``arange(start, start + count)`` for each pair, end to end."""
    ends = counts.cumsum()
    return (starts + counts - ends).repeat(counts) + np.arange(
        ends[-1] if len(ends) else 0
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal values."""
    is_edge = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_edge[1:-1])
    edges = is_edge.nonzero()[0]
    return edges[:-1], edges[1:] - edges[:-1]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """64-bit hashes as indices into a table of ``2 ** n_bits`` entries."""
    return (hashes >> np.uint64(64 - n_bits)).view(np.int64)


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` adjacent symbols, built by doubling the windows."""
    hashes, covered = symbols.astype(np.uint64), 1
    while covered < length:
        step = min(covered, length - covered)
        longer = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, covered, 1 << 64))
        longer += hashes[step:]
        hashes, covered = longer, covered + step
    hashes *= np.uint64(_HASH_MULTIPLIER)
    return hashes


class TokenizedBlock:
    """The runs of letters and digits, and the runs of punctuation, in a block of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        kinds = _BYTE_CLASSES.take(data)
        is_edge = np.ones(len(data) + 1, bool)
        is_edge[1:-1] = kinds[1:] != kinds[:-1]
        is_edge[offsets] = True
        edges = np.flatnonzero(is_edge)
        tokens = np.flatnonzero(kinds[edges[:-1]] != _SPACE)
        self._starts = edges[tokens]
        self.lengths = edges[tokens + 1] - self._starts
        self.per_text = np.diff(np.searchsorted(self._starts, offsets))
        self.text_no = np.repeat(np.arange(len(self.per_text)), self.per_text)

        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_powers(_HASH_MULTIPLIER, len(data)) * data, out=self._sums[1:])
        self._rebase = _powers(pow(_HASH_MULTIPLIER, -1, 1 << 64), len(data))[
            self._starts
        ]

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """A hash of each token, or of its stem of at most so many bytes."""
        lengths = (
            self.lengths if stem_bytes is None else np.minimum(self.lengths, stem_bytes)
        )
        polynomial = (
            self._sums[self._starts + lengths] - self._sums[self._starts]
        ) * self._rebase
        return splitmix64(polynomial + np.uint64(stem_bytes or 0))


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
