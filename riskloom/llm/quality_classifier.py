"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.kernels.arrays import to_list_array
from riskloom.llm.columns import column, map_texts, with_struct_fields
from riskloom.llm.kernels.chains import (
    forward_backward,
    has_next,
    add_neighbor_features,
)
from riskloom.llm.kernels.line_features import FEATURES, extract_line_features
from riskloom.llm.kernels.texts import sizes_to_offsets, offsets_to_parent_indices
from riskloom.llm.workspace import Workspace
from riskloom.operators.logistic import MAX_STEPS, warn_unconverged
from riskloom.runtime import materialize_lookup
from riskloom.sources.files import read_json, write_json

OUTPUT_TYPES = {
    "score": "double",
    "line_numbers": "array<long>",
    "line_scores": "array<double>",
}
DOCUMENTS_PER_CHAIN = 2
# Without a floor on the scale, a near-constant feature could get a very large weight at little penalty.
MIN_SCALE = 0.2
TOLERANCE = 1e-6


@dataclass(frozen=True)
class LineCrf:
    """A fitted line-level CRF.

    `weights` holds the intercept and the coefficients for the features of a line and its two neighbors.
    `coupling` is the transition score for adjacent lines with the same label.
    """

    weights: list[float]
    coupling: float

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, asdict(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineCrf:
        return cls(**read_json(spark, path))

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add a quality `score` to each row, without a shuffle.

        The score is the length-weighted mean probability that the text's lines are good. `line_scores` holds the
        per-line probabilities and `line_numbers` the zero-based line positions. Blank lines are skipped, and a
        null or blank text scores 0. Long texts are not truncated, and duplicate rows get the same score. Empty
        input gives empty output. Existing columns with any of the three output names are overwritten.
        """
        weights = np.array(self.weights)
        coupling = self.coupling

        def score_batch(texts: pa.Array) -> pa.Array:
            lines = extract_line_features(texts)
            emissions = add_neighbor_features(lines.features, lines.offsets) @ weights
            marginals = forward_backward(emissions, coupling, lines.offsets).marginals
            doc_indices = offsets_to_parent_indices(lines.offsets)
            weighted_sums, total_lengths = (
                np.bincount(doc_indices, values, len(texts))
                for values in (marginals * lines.lengths, lines.lengths)
            )
            line_arrays = (
                pa.ListArray.from_arrays(lines.offsets, values)
                for values in (lines.numbers, marginals)
            )
            return pa.StructArray.from_arrays(
                [weighted_sums / total_lengths.clip(1), *line_arrays],
                list(OUTPUT_TYPES),
            )

        schema = ", ".join(map(" ".join, OUTPUT_TYPES.items()))
        return with_struct_fields(
            documents, map_texts(column(text), lambda: score_batch, schema)
        )


def _collect_training_sample(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Collect the labels and line features of labelled texts, in id hash order, up to the document and line limits."""

    def featurize_batch(batch: pa.Array) -> pa.Array:
        lines = extract_line_features(batch)
        return pa.ListArray.from_arrays(lines.offsets, to_list_array(lines.features))

    labels_by_id = (
        labels.filter("label IN (0, 1)").join(texts, "id", "left_semi").groupBy("id")
    )
    sampled_labels = (
        labels_by_id.agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_documents)
    )
    sample = (
        texts.join(materialize_lookup(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    with Workspace(texts.sparkSession, "line-features") as workspace:
        features = map_texts(
            F.col("text"), lambda: featurize_batch, "array<array<double>>"
        )
        featurized = workspace.stage(
            sample.select("id", "label", features.alias("lines"))
        )
        line_counts = featurized.select("id", F.size("lines").alias("size")).filter(
            F.col("size") <= max_lines
        )
        cumulative_lines = F.sum("size").over(Window.orderBy(F.xxhash64("id"), "id"))
        within_limit = line_counts.select(
            "id", cumulative_lines.alias("so_far")
        ).filter(F.col("so_far") <= max_lines)
        return (
            featurized.join(materialize_lookup(within_limit), "id")
            .toArrow()
            .sort_by("so_far")
        )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Minimize a smooth, strictly convex function with BFGS. `objective` returns the value and the gradient."""
    params = np.zeros(n_params)
    inv_hessian = np.eye(n_params)
    value, gradient = objective(params)
    for _ in range(MAX_STEPS):
        if np.abs(gradient).max() < TOLERANCE:
            return params
        step = -inv_hessian @ gradient
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        projection = np.eye(n_params) - np.outer(step, gradient_delta) / (
            step @ gradient_delta
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ gradient_delta
        )
        params, (value, gradient) = params + step, trial
    warn_unconverged("The line model", MAX_STEPS)
    return params


def _fit_chains(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float
) -> LineCrf:
    """Maximize the conditional log-likelihood of labelled chains, with an L2 penalty on the standardized weights."""
    design = add_neighbor_features(features, offsets)
    if not len(design):
        return LineCrf([0.0] * design.shape[1], 0.0)
    centers = np.append(0, design[:, 1:].mean(axis=0))
    scales = design.std(axis=0).clip(MIN_SCALE)
    design -= centers
    design /= scales
    agreements = (labels == np.roll(labels, -1))[has_next(offsets)].sum()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = design @ params[:-1]
        coupling = params[-1]
        posterior = forward_backward(emissions, coupling, offsets)
        loss = (
            posterior.log_partition
            - emissions @ labels
            - coupling * agreements
            + penalty * params @ params / 2
        )
        gradient = (
            np.append(
                (posterior.marginals - labels) @ design,
                posterior.agreements - agreements,
            )
            + penalty * params
        )
        return loss / len(design), gradient / len(design)

    *weights, coupling = _minimize(objective, design.shape[1] + 1)
    weights = weights / scales
    weights[0] -= weights @ centers
    return LineCrf(weights.tolist(), float(coupling))


def fit_line_crf(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 10_000,
    max_lines: int = 150_000,
    penalty: float = 1.0,
    id: str = "doc_id",
    text: str = "text",
) -> LineCrf:
    """Fit a line-level CRF on documents that `labels` marks as good (1) or bad (0), using text features only.

    Each line inherits its document's label. Documents are concatenated in pairs so that the model also sees
    transitions between good and bad lines. Training uses a deterministic sample of whole documents, limited to
    `max_documents` documents and `max_lines` lines in total.

    Other label values and null ids are ignored. Ids are deduplicated, and an id with both labels is treated as
    bad. If there are no labelled lines, the model gives every line a probability of 0.5.
    """
    texts = documents.select(column(id).alias("id"), column(text).alias("text"))
    doc_labels = labels.select(column(id).alias("id"), column(label).alias("label"))
    sample = _collect_training_sample(texts, doc_labels, max_documents, max_lines)
    line_counts = pc.list_value_length(sample["lines"]).to_numpy()
    features = (
        pc.list_flatten(sample["lines"], recursive=True)
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    offsets = np.append(
        sizes_to_offsets(line_counts)[:-1:DOCUMENTS_PER_CHAIN], len(features)
    )
    return _fit_chains(
        features,
        np.repeat(sample["label"].to_numpy(), line_counts).astype(float),
        offsets,
        penalty,
    )
