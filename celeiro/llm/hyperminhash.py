"""HyperMinHash sketches of shingle sets (Yu and Weber, 2020).

Shingle hashes are partitioned into buckets, and each bucket stores its minimum hash as a compact
float: the number of leading zeros and the bits after the first set bit. This takes 16 bits instead
of MinHash's 64. The trade-off is occasional register collisions, which the estimator corrects for.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash

from celeiro.llm.arrays import (
    flatten_bytes,
    splitmix64,
    find_runs,
    top_bits,
    window_hashes,
)

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_BUCKETS = 1 << BUCKET_BITS
EMPTY_REGISTER = 0

# Number of hash bits used after the bucket index; small enough for a double to represent exactly.
_VALUE_BITS = 52


def sketch(texts: pa.Array, shingle_words: int) -> list[pa.Array]:
    """Return each text's distinct shingle count, SHA-256 of its normalized words, and registers."""
    sizes, digests = [], []
    minima = np.zeros((len(texts), N_BUCKETS), np.uint64)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        # On bytes, lower() and split() only recognize ASCII letters and whitespace.
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingles = np.sort(
            splitmix64(window_hashes(hashes, min(shingle_words, len(words))))
        )
        buckets = top_bits(shingles, BUCKET_BITS)
        min_indices, _ = find_runs(buckets)
        minima[row, buckets[min_indices]] = shingles[min_indices] | np.uint64(1)
        sizes.append(len(find_runs(shingles)[0]))
        digests.append(hashlib.sha256(b" ".join(words)).digest())
    return [
        pa.array(sizes),
        pa.array(digests),
        pa.array([r.tobytes() for r in compress(minima)]),
    ]


def compress(minima: np.ndarray) -> np.ndarray:
    """Encode minima as registers: the leading-zero count plus one, followed by the mantissa.

    A minimum of 0 is encoded as ``EMPTY_REGISTER``.
    """
    values = minima << np.uint64(BUCKET_BITS) >> np.uint64(64 - _VALUE_BITS)
    fractions, n_bits = np.frexp(np.maximum(values, 1).astype(np.float64))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = (_VALUE_BITS - n_bits + 1) << MANTISSA_BITS | mantissas
    return np.where(minima == 0, EMPTY_REGISTER, registers).astype(np.uint16)


def decode_registers(sketches: pa.Array) -> np.ndarray:
    """Deserialize sketches into a matrix with one row of registers per sketch."""
    return flatten_bytes(sketches)[0].view(np.uint16).reshape(-1, N_BUCKETS)


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate is at most ``miss_rate``.

    The rate is the probability that two sets with the given ``similarity`` share no band.
    """
    widths = range(1, N_BUCKETS + 1)
    return max(
        (r for r in widths if (1 - similarity**r) ** (N_BUCKETS // r) <= miss_rate),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of ``width`` registers to an LSH key. The sketched sets must be non-empty."""
    n_bands = N_BUCKETS // width
    bands = _densify(registers)[:, : n_bands * width].reshape(-1, n_bands, width)
    keys = splitmix64(np.arange(1, n_bands + 1))
    for offset in range(width):
        keys = splitmix64(keys + bands[:, :, offset])
    return keys.view(np.int64)


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and non-empty bucket count for each pair."""
    n_equal = ((left == right) & (left != EMPTY_REGISTER)).sum(axis=1)
    n_used = ((left != EMPTY_REGISTER) | (right != EMPTY_REGISTER)).sum(axis=1)
    collisions = expected_collisions(left_sizes, right_sizes)
    return np.maximum(n_equal - collisions, 0) / (n_used - collisions), n_used


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected register collisions between disjoint, non-empty sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. Two minima collide if they have
    the same exponent (power-of-two interval) and the same mantissa (equal-width step within it).
    """
    left_rate = left_sizes[:, None] / N_BUCKETS
    right_rate = right_sizes[:, None] / N_BUCKETS
    lower_bounds = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    total_rate = left_rate + right_rate
    overlap = (
        left_rate
        * right_rate
        / total_rate
        * (np.exp(-total_rate * lower_bounds) - np.exp(-2 * total_rate * lower_bounds))
    )
    return N_BUCKETS * (overlap * lower_bounds).sum(axis=1) / (1 << MANTISSA_BITS)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from a non-empty one, using a fixed random probe order per bucket.

    Without densification, short texts would match on all their empty buckets (Shrivastava, 2017).
    """
    probe_order = np.tile(np.arange(N_BUCKETS), (N_BUCKETS, 1))
    probe_order = np.random.default_rng(0).permuted(probe_order, axis=1)
    tagged = registers | np.arange(N_BUCKETS, dtype=np.uint32) << 16
    rows, buckets = np.nonzero(registers == EMPTY_REGISTER)
    for probes in probe_order.T:
        is_hit = registers[rows, probes[buckets]] != EMPTY_REGISTER
        tagged[rows[is_hit], buckets[is_hit]] = tagged[
            rows[is_hit], probes[buckets[is_hit]]
        ]
        rows, buckets = rows[~is_hit], buckets[~is_hit]
        if not len(rows):
            break
    return tagged
