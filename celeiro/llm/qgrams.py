"""Approximate substring matching against known texts: a q-gram filter, then banded alignment.

One edit changes at most q of a passage's q-grams. A match of n characters with k edits therefore
shares at least n - q + 1 - kq of them with the original (the q-gram lemma), on at most k + 1
adjacent diagonals of the alignment matrix. Bands of twice that width, overlapping by half, cover
every such range of diagonals. Only bands that reach the q-gram threshold are aligned (Rasmussen,
Stoye and Myers, 2006).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from celeiro.llm.arrays import (
    BLOCK_BYTES,
    concat_ranges,
    find_runs,
    top_bits,
    window_hashes,
)

# Separator sentinels outside the Unicode range. They differ so that separators never match.
_ITEM_GAP, _TEXT_GAP = 0x110000, 0x110001
_SPACE = ord(" ")
_HIT_BATCH_SIZE = 1 << 19
_ALIGNMENT_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds that define an approximate match of an item.

    Items are split into probes of ``probe_chars`` characters that start every ``stride``
    characters; a shorter item is a single probe. A match may differ from its probe by ``edit_rate``
    insertions, deletions and substitutions per character. Items shorter than ``min_chars`` are
    skipped, since any text may contain them by chance. A ``stride`` above 1 is faster, but only
    guarantees finding matches of at least ``probe_chars + stride - 1`` characters.
    """

    probe_chars: int = 50
    stride: int = 1
    edit_rate: float = 0.06
    gram_chars: int = 8
    min_chars: int = 24

    def __post_init__(self) -> None:
        if not self.gram_chars <= self.min_chars <= self.probe_chars:
            raise ValueError("min_chars must lie between gram_chars and probe_chars")
        if self.budget(np.array(self.probe_chars)) < int(
            self.probe_chars * self.edit_rate
        ):
            raise ValueError(
                "a copy would keep too few q-grams: use shorter ones or fewer edits"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the edit budget per probe length, capped so at least q q-grams stay intact."""
        max_edits = np.maximum((lengths + 1) // self.gram_chars - 2, 0)
        return np.minimum((lengths * self.edit_rate).astype(np.int64), max_edits)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match within the budget shares with its probe."""
        return lengths - self.gram_chars + 1 - self.budget(lengths) * self.gram_chars


def build_normalization_table() -> np.ndarray:
    """Map each code point below 65,536 to its lowercase form if alphanumeric, else to a space."""
    return np.array(
        [ord(c.lower()[0] if c.isalnum() else " ") for c in map(chr, range(1 << 16))],
        "u4",
    )


class NormalizedTexts:
    """Concatenated, lowercased texts with each non-alphanumeric run collapsed to one space."""

    def __init__(
        self, texts: Sequence[str], table: np.ndarray, mark: int, gap: int
    ) -> None:
        padding = " " * gap
        raw = np.frombuffer(
            padding.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self._raw_starts = np.cumsum([gap, *(len(text) + gap for text in texts)])
        symbols = np.where(raw < len(table), table.take(raw, mode="clip"), raw)
        symbols[concat_ranges(self._raw_starts - gap, np.full(len(texts) + 1, gap))] = (
            mark
        )
        is_space = symbols == _SPACE
        dropped = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
        self.symbols = np.delete(symbols, dropped)
        starts = self._raw_starts - np.searchsorted(dropped, self._raw_starts)
        self.starts = starts[:-1]
        self.ends = starts[1:] - gap
        self._drops = dropped - np.arange(len(dropped))

    def original(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions in ``symbols`` back to code-point offsets in the original texts."""
        positions = np.clip(positions, self.starts[text_idx], self.ends[text_idx])
        n_dropped = np.searchsorted(self._drops, positions, "right")
        return positions + n_dropped - self._raw_starts[text_idx]


class ProbeIndex:
    """The probes of a set of items, with a hash index from each q-gram to its positions."""

    def __init__(self, items: Sequence[str], tolerance: MatchTolerance) -> None:
        self._q = tolerance.gram_chars
        self._longest = tolerance.probe_chars
        self._step = int(tolerance.budget(np.array(self._longest))) + 1
        self._table = build_normalization_table()
        normalized = NormalizedTexts(items, self._table, _ITEM_GAP, self._longest)
        self._symbols = normalized.symbols

        starts = normalized.starts + (self._symbols[normalized.starts] == _SPACE)
        ends = normalized.ends - (self._symbols[normalized.ends - 1] == _SPACE)
        max_offset = np.maximum(ends - starts - self._longest, 0)
        n_probes = np.where(
            ends - starts < tolerance.min_chars,
            0,
            -(-max_offset // tolerance.stride) + 1,
        )
        self._item = np.arange(len(items)).repeat(n_probes)
        offsets = np.minimum(
            concat_ranges(0, n_probes) * tolerance.stride, max_offset[self._item]
        )
        self._start = starts[self._item] + offsets
        self._length = (ends - starts - max_offset)[self._item]
        self._last_gram = self._start + self._length - self._q
        self._budget = tolerance.budget(self._length)
        self._needed = tolerance.shared_grams(self._length)

        lengths = np.where(n_probes > 0, ends - starts, self._q - 1)
        positions = concat_ranges(starts, lengths - self._q + 1)
        self._needed_at = np.ones(len(self._symbols), np.int16)
        min_hits = tolerance.shared_grams(np.minimum(lengths, self._longest))
        self._needed_at[positions] = min_hits.repeat(lengths - self._q + 1)
        hashes = window_hashes(self._symbols, self._q)[positions]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._positions = positions[order]
        self._slot_bits = len(positions).bit_length() + 3
        occupancy = np.bincount(
            top_bits(hashes, self._slot_bits), minlength=1 << self._slot_bits
        )
        self._is_used = occupancy > 0
        self._slot_starts = np.append(0, occupancy.cumsum()).astype(np.int32)

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Return matches as rows of (text index, item index, start, end, minimum probe edits).

        Overlapping matches of the same item's probes are merged into one span.
        """
        # Separate texts widely enough that no band can span two of them.
        margin = self._longest + 4 * self._step
        normalized = NormalizedTexts(texts, self._table, _TEXT_GAP, margin)
        matches = [np.empty((0, 4), np.int64)]
        for text_pos, item_pos in self._hits(normalized.symbols, margin):
            for diagonals, probes in self._candidates(text_pos, item_pos):
                matches.append(
                    _merge_overlapping_spans(
                        self._align(normalized.symbols, diagonals, probes)
                    )
                )
        item, start, end, edits = _merge_overlapping_spans(np.concatenate(matches)).T
        text_idx = np.searchsorted(normalized.starts, (start + end) // 2, "right") - 1
        spans = [normalized.original(text_idx, bound) for bound in (start, end)]
        return np.column_stack([text_idx, item, *spans, edits])

    def _hits(
        self, symbols: np.ndarray, overlap: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text and item positions of matching q-grams, in chunks that share ``overlap``."""
        for offset in range(0, len(symbols), 2 * BLOCK_BYTES):
            hashes = window_hashes(
                symbols[offset : offset + 2 * BLOCK_BYTES + overlap], self._q
            )
            slots = top_bits(hashes, self._slot_bits)
            positions = np.flatnonzero(self._is_used.take(slots))
            entry_starts = self._slot_starts[slots[positions]]
            counts = self._slot_starts[slots[positions] + 1] - entry_starts
            for start, count in zip(*find_runs(counts.cumsum() // _HIT_BATCH_SIZE)):
                chunk = slice(start, start + count + overlap)
                entries = concat_ranges(entry_starts[chunk], counts[chunk])
                text_pos = positions[chunk].repeat(counts[chunk])
                is_equal = self._hashes[entries] == hashes[text_pos]
                yield offset + text_pos[is_equal], self._positions[entries[is_equal]]

    def _candidates(
        self, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the lowest diagonal and probe of each band meeting the probe's q-gram threshold."""
        n_symbols = len(self._symbols)
        keys = (text_pos - item_pos) // self._step * n_symbols + item_pos
        keys = np.sort(np.concatenate([keys, keys - n_symbols]))

        # Find runs with enough hits within one probe length, then count the hits of each probe
        # whose first hit starts such a run.
        last_hit_idx = np.arange(len(keys)) + self._needed_at[keys % n_symbols] - 1
        run_starts = np.flatnonzero(
            (keys.take(last_hit_idx, mode="clip") - keys < self._longest)
            & (last_hit_idx < len(keys))
        )
        bands, first_hits = np.divmod(keys[run_starts], n_symbols)
        prev_hits = np.where(
            run_starts > 0, keys[run_starts - 1] - bands * n_symbols, -1
        )
        first_probes = np.maximum(
            np.searchsorted(self._last_gram, first_hits),
            np.searchsorted(self._start, prev_hits, "right"),
        )
        n_probes = np.maximum(
            np.searchsorted(self._start, first_hits, "right") - first_probes, 0
        )
        bands = bands.repeat(n_probes)
        probes = concat_ranges(first_probes, n_probes)
        run_ends = np.searchsorted(
            keys, bands * n_symbols + self._last_gram[probes], "right"
        )
        candidates = np.flatnonzero(
            run_ends - run_starts.repeat(n_probes) >= self._needed[probes]
        )
        for offset in range(0, len(candidates), _ALIGNMENT_BATCH_SIZE):
            batch = candidates[offset : offset + _ALIGNMENT_BATCH_SIZE]
            yield bands[batch] * self._step, probes[batch]

    def _align(
        self, symbols: np.ndarray, diagonals: np.ndarray, probes: np.ndarray
    ) -> np.ndarray:
        """Return (item, start, end, edits) rows for probes that align in their band within budget.

        The computation is vectorized across bands, one probe character at a time. Each cell encodes
        its edit count times the band width, plus the diagonal on which its alignment started.
        """
        width = 2 * self._step
        starts = self._start[probes]
        lengths = self._length[probes]
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        text_starts = starts + diagonals
        pattern = self._symbols[starts + np.arange(self._longest)[:, None]]
        window = symbols.take(
            text_starts + np.arange(self._longest + width)[:, None], mode="clip"
        )
        cells = band_offsets.repeat(len(probes), axis=1)
        final_cells = np.empty_like(cells)
        for row in range(lengths.max()):
            is_mismatch = window[row : row + width] != pattern[row]
            prev_cells = cells
            cells = cells + is_mismatch * np.int32(width)
            np.minimum(cells[:-1], prev_cells[1:] + width, out=cells[:-1])
            cells = (
                np.minimum.accumulate(cells - band_offsets * width)
                + band_offsets * width
            )
            np.copyto(final_cells, cells, where=lengths == row + 1)
        edits, start_offsets = np.divmod(final_cells.min(axis=0), width)
        ends = text_starts + lengths + final_cells.argmin(axis=0)
        alignments = np.column_stack(
            [self._item[probes], text_starts + start_offsets, ends, edits]
        )
        return alignments[edits <= self._budget[probes]]


def _merge_overlapping_spans(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping (item, start, end, edits) rows per item, keeping the minimum edit count."""
    if not len(matches):
        return matches
    item, start, end, edits = matches[np.lexsort((matches[:, 1], matches[:, 0]))].T
    max_end = np.maximum.accumulate((item << 32) + end)
    group_starts = np.flatnonzero(
        np.append(True, ((item << 32) + start)[1:] > max_end[:-1])
    )
    merged = [
        np.maximum.reduceat(end, group_starts),
        np.minimum.reduceat(edits, group_starts),
    ]
    return np.column_stack([item[group_starts], start[group_starts], *merged])
