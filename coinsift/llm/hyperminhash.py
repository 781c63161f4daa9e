"""HyperMinHash sketches (Yu and Weber, 2017): MinHash in 16 bits per bucket instead of 64.

The leading bits of a hash select its bucket. Each register encodes the bucket's minimum remainder
as a leading-zero count and a short mantissa, like a small floating-point number.
A register value of 0 marks an empty bucket.
"""

from __future__ import annotations

import numpy as np

from coinsift.llm.arrays import combine_hashes, mix_hashes, segment_ids

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 2**BUCKET_BITS

# Number of remainder bits used, chosen so that a double represents them exactly.
_REMAINDER_BITS = 52


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per segment of uniformly distributed 64-bit `hashes`."""
    buckets = segment_ids(offsets) * BUCKETS + (hashes >> (64 - BUCKET_BITS)).astype(
        np.int64
    )
    remainders = ((hashes & (2**_REMAINDER_BITS - 1)) + 0.5) / 2**_REMAINDER_BITS
    bucket_minima = np.ones((len(offsets) - 1) * BUCKETS)
    np.minimum.at(bucket_minima, buckets, remainders)
    fraction, exponent = np.frexp(bucket_minima)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return (
        ((1 - exponent) << MANTISSA_BITS | mantissa)
        .astype(np.uint16)
        .reshape(-1, BUCKETS)
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate register collisions between disjoint sets of `size` and each of `other_sizes`.

    A bucket's minimum is approximately exponential, with rate equal to the set size per bucket. Two
    minima collide if they share a quantisation bin, and bins within an octave have equal width.
    """
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    octaves = 2.0 ** -np.arange(1, _REMAINDER_BITS + 1)
    joint_survival = np.exp(-(rate + other_rates) * octaves)
    density = (
        rate * other_rates / (rate + other_rates) * (joint_survival - joint_survival**2)
    )
    return BUCKETS * density @ (octaves / 2**MANTISSA_BITS)


def meets_jaccard_threshold(
    bar: float,
    sketch: np.ndarray,
    size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of `other_sketches` with a collision-corrected Jaccard estimate >= `bar`."""
    matches = other_sketches == sketch
    both_empty = np.count_nonzero(matches & (sketch == 0), axis=1)
    margin = (
        np.count_nonzero(matches, axis=1) - both_empty - bar * (BUCKETS - both_empty)
    )
    # The correction only lowers an estimate, so skip those already below the threshold.
    is_candidate = margin >= 0
    margin[is_candidate] -= expected_collisions(size, other_sizes[is_candidate])
    return margin >= 0


def estimate_lower_bound(similarity: float, num_std_devs: float = 5) -> float:
    """Return a high-probability lower bound on the estimate for a pair's true `similarity`."""
    return (
        similarity
        - num_std_devs * np.sqrt(similarity * (1 - similarity) / BUCKETS)
        - 1 / BUCKETS
    )


def choose_band_width(similarity: float, miss_rate: float = 1e-5) -> int:
    """Return the widest LSH band with a false negative rate <= `miss_rate` at this `similarity`."""
    valid_widths = [
        w for w in range(1, 33) if (1 - similarity**w) ** (BUCKETS // w) <= miss_rate
    ]
    return max(valid_widths, default=1)


# A fixed pseudorandom probe sequence over all buckets, one per bucket.
_PROBE_ORDER = (
    mix_hashes(np.arange(BUCKETS**2, dtype=np.uint64))
    .reshape(BUCKETS, -1)
    .argsort(axis=0)
)
_PROBE_ORDER = _PROBE_ORDER.astype(np.min_scalar_type(BUCKETS - 1))


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its probe order (Shrivastava, 2017)."""
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in _PROBE_ORDER:
        densified[rows, buckets] = fill_values = registers[
            rows, source_buckets[buckets]
        ]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return densified


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band to a 64-bit key, densifying so short texts don't match on empty buckets."""
    num_bands = BUCKETS // width
    keys = np.broadcast_to(
        np.arange(1, num_bands + 1, dtype=np.uint64), (len(registers), num_bands)
    )
    for column in np.split(_densify(registers)[:, : num_bands * width], width, axis=1):
        keys = mix_hashes(combine_hashes(keys, column))
    return keys.view(np.int64)
