"""Fitted models produced by the learners. Each one scores a preprocessed `vector` column."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.functions.literals import double, quoted, texts
from riskloom.functions.numeric import sigmoid
from riskloom.kernels.arrays import groups, to_matrix
from riskloom.kernels.parcels import CompressedArray
from riskloom.kernels.perceptron import Perceptron
from riskloom.kernels.trees import NodeSplits, Tree, summed_predictions
from riskloom.operators.logistic import LogisticCurve
from riskloom.operators.rows import union_all
from riskloom.sources.files import read_json, write_json
from riskloom.sources.tables import read_table

METADATA_FILE = "predictor.json"
TREES_FILE = "trees.parquet"

# Approximate number of nodes per batch when the driver writes or reads trees.
NODES_PER_FILE = 400_000


class RoundMetrics(NamedTuple):
    """Train and validation AUC after one boosting round."""

    round_no: int
    train_auc: float
    validation_auc: float
    is_best: bool


class EpochMetrics(NamedTuple):
    """The learning rate used in one training epoch, and the loss and AUC after it."""

    pass_no: int
    learning_rate: float
    train_loss: float
    validation_loss: float
    train_auc: float
    validation_auc: float
    is_best: bool


def _with_output(
    rows: DataFrame,
    kernel: Callable[[np.ndarray], np.ndarray],
    output: str,
    output_col: str,
) -> DataFrame:
    """Apply `kernel` to batches of vectors to get `_raw`, then add the SQL expression `output` as `output_col`."""
    # Broadcast the model so that a large one is deserialized once per worker instead of once per task.
    broadcast_kernel = rows.sparkSession.sparkContext.broadcast(kernel)

    @F.arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        return pa.array(broadcast_kernel.value(to_matrix(vectors)))

    return rows.withColumn("_raw", predict("vector")).selectExpr(
        "* EXCEPT (_raw)", f"{output} AS {quoted(output_col)}"
    )


@dataclass(frozen=True)
class LinearPredictor:
    """A logistic regression model, evaluated as a native SQL expression."""

    curve: LogisticCurve
    tree_count = 0
    history = ()

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of default as `output_col`."""
        output = self.curve.probability(
            [f"vector[{index}]" for index in range(len(self.curve.coefficients))]
        )
        return rows.selectExpr("*", f"{output} AS {quoted(output_col)}")

    def save(self, spark: SparkSession, folder: str) -> None:
        write_json(spark, {"curve": asdict(self.curve)}, f"{folder}/{METADATA_FILE}")


def _portions(node_counts: Sequence[int]) -> list[np.ndarray]:
    """Split the tree indices into consecutive batches of about `NODES_PER_FILE` nodes."""
    return list(
        groups((np.cumsum(node_counts) - node_counts) // NODES_PER_FILE).values()
    )


def _compress_tree(tree: Tree) -> tuple[NodeSplits, CompressedArray]:
    """Keep only a tree's splits and leaf values and compress them, since broadcasts use driver heap memory."""
    is_leaf = tree.left == np.arange(len(tree.left))
    return NodeSplits(
        *map(CompressedArray, tree.routes(binned=False))
    ), CompressedArray(np.where(is_leaf, tree.value, 0))


def _broadcast_table(
    spark: SparkSession, rows: pa.RecordBatch
) -> tuple[DataFrame, Broadcast]:
    broadcast = spark.sparkContext.broadcast(rows)
    single_row_df = spark.range(1, numPartitions=1)
    schema = from_arrow_schema(rows.schema)
    return (
        single_row_df.mapInArrow(
            lambda batches: (broadcast.value for _ in batches), schema
        ),
        broadcast,
    )


@dataclass(frozen=True)
class _Ensemble:
    trees: Sequence[Tree]

    @property
    def tree_count(self) -> int:
        return len(self.trees)

    def _predict(self, rows: DataFrame, output: str, output_col: str) -> DataFrame:
        return _with_output(
            rows,
            partial(summed_predictions, list(map(_compress_tree, self.trees))),
            output,
            output_col,
        )

    def _tables(self, spark: SparkSession) -> Iterator[tuple[DataFrame, Broadcast]]:
        """Yield size-bounded DataFrames with one row of node arrays per tree, each with its backing broadcast.

        Local rows would be serialized with the task, forcing the driver heap to hold several full copies.
        """
        for batch in _portions([len(tree.node_no) for tree in self.trees]):
            arrays = {
                name: pa.array([getattr(self.trees[index], name) for index in batch])
                for name in Tree._fields
            }
            yield _broadcast_table(
                spark,
                pa.record_batch({"tree_no": batch.astype(np.int32) + 1, **arrays}),
            )

    def nodes(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return one row per node. Only splits have `feature`, `threshold` and `gain`; only leaves have `leaf_value`."""
        trees_df = union_all([batch_df for batch_df, _ in self._tables(spark)])
        nodes_df = trees_df.selectExpr(
            "tree_no", f"inline(arrays_zip({', '.join(Tree._fields)}))"
        )
        split_exprs = {
            "feature": f"{texts(features)}[feature]",
            "threshold": "threshold",
            "gain": "gain",
        }
        return nodes_df.selectExpr(
            "tree_no",
            "int(node_no) AS node_no",
            "row_count",
            "gradient",
            "cover",
            *(
                f"IF(gain > 0, {sql}, NULL) AS {name}"
                for name, sql in split_exprs.items()
            ),
            "IF(gain > 0, NULL, value) AS leaf_value",
        )

    def _save(self, spark: SparkSession, folder: str, description: dict) -> None:
        for batch_index, (batch_df, broadcast) in enumerate(self._tables(spark)):
            batch_df.write.parquet(
                f"{folder}/{TREES_FILE}", mode="append" if batch_index else "overwrite"
            )
            broadcast.destroy()
        write_json(spark, description, f"{folder}/{METADATA_FILE}")


@dataclass(frozen=True)
class BoostedPredictor(_Ensemble):
    """Boosted trees whose predictions are added to the base score `start`, giving log-odds of default if `logistic`.

    `history` covers every round that was run, and is only set on a model freshly fitted with validation data.
    """

    start: float
    logistic: bool
    history: Sequence[RoundMetrics] = ()

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`."""
        margin = f"{double(self.start)} + _raw"
        return self._predict(
            rows, sigmoid(margin) if self.logistic else margin, output_col
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self._save(
            spark, folder, {"boosted": {"start": self.start, "logistic": self.logistic}}
        )


@dataclass(frozen=True)
class ForestPredictor(_Ensemble):
    """A forest that averages the predictions of its trees."""

    history = ()

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`."""
        return self._predict(rows, f"_raw / {self.tree_count}", output_col)

    def save(self, spark: SparkSession, folder: str) -> None:
        self._save(spark, folder, {"forest": {"trees": self.tree_count}})


@dataclass(frozen=True)
class NetworkPredictor:
    """A perceptron with input scaling. `history` is only set on a model freshly fitted with validation data."""

    network: Perceptron
    history: Sequence[EpochMetrics] = ()
    tree_count = 0

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of default as `output_col`."""
        return _with_output(rows, self.network.log_odds, sigmoid("_raw"), output_col)

    def save(self, spark: SparkSession, folder: str) -> None:
        fields = {
            name: np.asarray(values).tolist()
            for name, values in asdict(self.network).items()
        }
        write_json(spark, {"network": fields}, f"{folder}/{METADATA_FILE}")


Predictor = LinearPredictor | BoostedPredictor | ForestPredictor | NetworkPredictor


def _load_trees(trees_df: DataFrame) -> Iterator[Tree]:
    tree_ids, node_counts = np.array(
        sorted(trees_df.selectExpr("tree_no", "size(node_no)").collect())
    ).T
    for batch in _portions(node_counts):
        arrow_table = trees_df.where(
            f"tree_no BETWEEN {tree_ids[batch[0]]} AND {tree_ids[batch[-1]]}"
        ).toArrow()
        for row in zip(
            *arrow_table.sort_by("tree_no").select(Tree._fields).columns, strict=True
        ):
            yield Tree(*(cell.values.to_numpy() for cell in row))


def load_predictor(spark: SparkSession, folder: str) -> Predictor:
    """Load the predictor saved in `folder`, inferring its type from the metadata."""
    metadata = read_json(spark, f"{folder}/{METADATA_FILE}")
    if "curve" in metadata:
        return LinearPredictor(LogisticCurve(**metadata["curve"]))
    if "network" in metadata:
        return NetworkPredictor(
            Perceptron(
                **{
                    name: np.array(values)
                    for name, values in metadata["network"].items()
                }
            )
        )
    trees = list(_load_trees(read_table(spark, f"{folder}/{TREES_FILE}")))
    return (
        BoostedPredictor(trees, **metadata["boosted"])
        if "boosted" in metadata
        else ForestPredictor(trees)
    )
