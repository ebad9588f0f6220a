"""Tests for the cost of routing rows to tree nodes and building node histograms, using synthetic data."""

import numpy as np
import pytest

from riskloom.kernels.trees import BinnedBlock, TreeSampler, NodeSplits, Sample

USED_BINS = np.array([2, 64, 1, 5, 2, 64, 11, 3, 2, 40])


@pytest.mark.parametrize(
    ("rows", "nodes", "most_scans"),
    [(60_000, 1, 3), (60_000, 5, 4), (30, 7, 10), (0, 2, 10)],
)
def test_joint_histograms_match_per_feature_sums(monkeypatch, rows, nodes, most_scans):
    rng = np.random.default_rng(6)
    scans = []
    original_bincount = np.bincount
    bins = rng.integers(USED_BINS[:, None], size=(10, rows)).astype(np.uint8)
    node_indices = rng.integers(nodes, size=rows)
    gradients, hessians = rng.integers(-64, 64, size=(2, rows)) / 64
    expected = np.zeros((3, nodes, 10, 64))
    for histogram, weights in zip(expected, (gradients, hessians, 1), strict=True):
        for feature, feature_bins in enumerate(bins):
            np.add.at(histogram, (node_indices, feature, feature_bins), weights)

    monkeypatch.setattr(
        np,
        "bincount",
        lambda indices, **kwargs: scans.append(indices)
        or original_bincount(indices, **kwargs),
    )
    sampler = TreeSampler(
        np.uint64(1), True, 1.0, np.arange(10), 10, 64, 1 / 64, USED_BINS
    )
    block = BinnedBlock(0, np.arange(rows), bins, None, None)
    sample = Sample(np.arange(rows), gradients + 1j * hessians)
    np.testing.assert_array_equal(
        sampler.histograms(block, sample, node_indices, np.arange(nodes)), expected
    )
    assert len(scans) <= most_scans


def test_routing_uses_one_lookup_per_level_below_root():
    lookups = []

    class SpyArray(np.ndarray):
        def take(self, indices):
            lookups.append(indices)
            return np.asarray(self).take(indices)

    splits = NodeSplits(
        np.array([0, 1, 0, 0, 0]),
        np.array([0, 0, 9, 9, 9]).view(SpyArray),
        np.array([1, 3, 2, 3, 4]),
    )
    assert splits.leaves(np.array([[0, 0, 1], [0, 1, 0]])).tolist() == [3, 4, 2]
    assert len(lookups) == 1


def test_trimmed_histograms_omit_unused_bins_and_round_trip():
    bins = (
        np.random.default_rng(6)
        .integers(USED_BINS[:, None], size=(10, 900))
        .astype(np.uint8)
    )
    sampler = TreeSampler(
        np.uint64(1), True, 1.0, np.array([0, 3, 5]), 3, 64, 1 / 64, USED_BINS
    )
    rows = np.arange(900)
    histograms = sampler.histograms(
        BinnedBlock(0, rows, bins, None, None),
        Sample(rows, rows + 1j),
        rows % 2,
        np.arange(2),
    )
    assert sampler.trimmed(histograms).shape == (3, 2, 2 + 5 + 64)
    np.testing.assert_array_equal(
        sampler.padded(sampler.trimmed(histograms)), histograms
    )
