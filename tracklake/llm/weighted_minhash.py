"""Weighted MinHash signatures and LSH band keys using improved consistent weighted sampling (Ioffe, ICDM 2010).

The probability that two vectors produce the same sample equals their weighted Jaccard similarity.
"""

import numpy as np

from tracklake.llm.arrays import GOLDEN_GAMMA, mix64

_FEATURES_PER_BLOCK = 256


def _draw_uniforms(features: np.ndarray, num_samples: int) -> np.ndarray:
    """Draw six uniform values per feature and sample, seeded by the feature so they are consistent across vectors."""
    counters = np.arange(1, 3 * num_samples + 1, dtype=np.uint64) * GOLDEN_GAMMA
    bits = mix64(features[:, None] + counters).view(np.uint32) >> 9
    return (
        ((bits.astype(np.float32) + 0.5) / 2**23)
        .reshape(len(features), 6, num_samples)
        .swapaxes(0, 1)
    )


def weighted_samples(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return a hash of the selected feature and its quantised weight for each sample. Weights must be positive.

    If ``weights`` has multiple rows, they use the same random numbers and their samples are concatenated in order.
    """
    weights = np.atleast_2d(weights)
    min_keys = np.full((len(weights), num_samples), np.inf)
    hashes = np.zeros((len(weights), num_samples), np.uint64)
    rows, cols = np.indices(min_keys.shape, sparse=True)
    for start in range(0, len(features), _FEATURES_PER_BLOCK):
        block = slice(start, start + _FEATURES_PER_BLOCK)
        u = _draw_uniforms(features[block], num_samples)
        step = -np.log(u[0] * u[1])
        scale = -np.log(u[2] * u[3])
        shift = u[4]
        levels = np.floor(
            np.log(weights[:, block, None], dtype=np.float32) / step + shift
        )
        log_keys = np.log(scale) - step * (levels - shift + 1)
        min_idx = log_keys.argmin(axis=1)
        level_hashes = mix64(
            levels[rows, min_idx, cols].astype(np.int64).view(np.uint64)
        )
        hashes = np.where(
            log_keys[rows, min_idx, cols] < min_keys,
            features[block][min_idx] ^ level_hashes,
            hashes,
        )
        min_keys = np.minimum(min_keys, log_keys[rows, min_idx, cols])
    return hashes.ravel()


def band_keys(
    features: np.ndarray, weights: np.ndarray, num_bands: int, samples_per_band: int
) -> np.ndarray:
    """Return one signed 64-bit key per LSH band for each row of ``weights``. Different bands get different keys."""
    samples = weighted_samples(features, weights, num_bands * samples_per_band)
    salted_hashes = mix64(
        samples + np.arange(len(samples), dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted_hashes.reshape(-1, samples_per_band).sum(axis=1).view(np.int64)
