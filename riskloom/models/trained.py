"""Save and load trained models with their preprocessor, and expose them as a `Scorer`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import with_sql_columns, with_sql_columns_no_pushdown
from riskloom.functions.literals import quoted
from riskloom.functions.numeric import clip
from riskloom.models.learners import Learner
from riskloom.models.predictors import Predictor, load_predictor
from riskloom.models.preparation import Examples, Preprocessor
from riskloom.models.scorer import (
    OUTPUT_RANGES,
    TARGET_RANGES,
    TARGETS,
    weighted_mean_sql,
)
from riskloom.operators.calibration import calibrate
from riskloom.runtime import run_concurrently
from riskloom.sources.files import read_json, write_json

MANIFEST_FILE = "models.json"


@dataclass(frozen=True)
class EnsembleMember:
    """A model and its `weight` in the ensemble of models that predict the same target.

    A model trained on oversampled or reweighted classes overestimates risk. Its `calibration` curve
    maps predicted probabilities to observed default rates.
    """

    name: str
    predicts: str
    predictor: Predictor
    weight: float = 1.0
    calibration: IsotonicRegressionModel | None = None

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Save the model under `folder` and return its manifest entry."""
        self.predictor.save(spark, f"{folder}/{self.name}")
        if calibrated := self.calibration is not None:
            self.calibration.write().session(spark).overwrite().save(
                f"{folder}/{self.name}/calibration"
            )
        return {
            "name": self.name,
            "predicts": self.predicts,
            "weight": self.weight,
            "calibrated": calibrated,
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, entry: Mapping) -> EnsembleMember:
        model_path = f"{folder}/{entry['name']}"
        reader = IsotonicRegressionModel.read().session(spark)
        calibration = (
            reader.load(f"{model_path}/calibration")
            if entry.get("calibrated")
            else None
        )
        return cls(
            entry["name"],
            entry["predicts"],
            load_predictor(spark, model_path),
            entry["weight"],
            calibration,
        )


def fit_members(
    examples: Examples, target: str, learners: Mapping[str, Learner]
) -> list[EnsembleMember]:
    """Fit the named learners concurrently and return equally weighted ensemble members for `target`."""
    fit_tasks = [partial(learner.fit, examples) for learner in learners.values()]
    predictors = run_concurrently(examples.rows.sparkSession, *fit_tasks)
    return [
        EnsembleMember(name, target, predictor)
        for name, predictor in zip(learners, predictors, strict=True)
    ]


@dataclass(frozen=True)
class ModelSet:
    """Models that share one preprocessor, so that a loan's features are computed once for all of them."""

    preparation: Preprocessor
    members: Sequence[EnsembleMember]

    def with_codes(self, loans: DataFrame) -> DataFrame:
        return self.preparation.cleaner.with_codes(loans)

    def predict(self, loans: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
        """Score raw `loans`, adding one uncalibrated prediction column per model of `targets`, named after the model."""
        output_cols = [
            quoted(member.name) for member in self.members if member.predicts in targets
        ]
        if not output_cols:
            return loans
        loan_struct = f"struct({', '.join(map(quoted, loans.columns))}) AS _loan"
        prepared_df = self.preparation.transform(
            self.with_codes(loans).selectExpr("*", loan_struct), ["_loan"]
        )
        return self.predict_prepared(prepared_df, targets).selectExpr(
            "_loan.*", *output_cols
        )

    def predict_prepared(
        self, prepared_df: DataFrame, targets: Sequence[str] = TARGETS
    ) -> DataFrame:
        """Like `predict`, but for preprocessed loans. The prediction columns replace `vector`."""
        members = [member for member in self.members if member.predicts in targets]
        for member in members:
            prepared_df = member.predictor.predict(prepared_df, member.name)
        clip_exprs = {
            member.name: clip(quoted(member.name), *OUTPUT_RANGES[member.predicts])
            for member in members
        }
        return with_sql_columns(prepared_df, **clip_exprs).drop("vector")

    def with_weights(self, weights: Mapping[str, float]) -> ModelSet:
        """Return a copy with updated weights for the models named in `weights`."""
        return replace(
            self,
            members=[
                replace(m, weight=weights.get(m.name, m.weight)) for m in self.members
            ],
        )

    def with_calibrations(
        self, curves: Mapping[str, IsotonicRegressionModel]
    ) -> ModelSet:
        """Return a copy with updated calibrations for the models named in `curves`."""
        return replace(
            self,
            members=[
                replace(m, calibration=curves.get(m.name, m.calibration))
                for m in self.members
            ],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save all scoring artifacts. The manifest is written last and marks the set as complete."""
        save_tasks = [partial(member.save, spark, folder) for member in self.members]
        _, *entries = run_concurrently(
            spark,
            partial(self.preparation.save, spark, f"{folder}/preparation"),
            *save_tasks,
        )
        write_json(
            spark,
            {"features": self.preparation.features, "models": entries},
            f"{folder}/{MANIFEST_FILE}",
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ModelSet:
        entries = read_json(spark, f"{folder}/{MANIFEST_FILE}")["models"]
        load_tasks = [
            partial(EnsembleMember.load, spark, folder, entry) for entry in entries
        ]
        return cls(
            Preprocessor.load(spark, f"{folder}/preparation"),
            run_concurrently(spark, *load_tasks),
        )


@dataclass(frozen=True)
class TrainedModels:
    """A `Scorer` that blends, per target, the models of one or more separately trained sets.

    Each model's calibration is applied before blending, unless `calibrated` is False.
    """

    sets: Sequence[ModelSet]
    calibrated: bool = True

    def with_codes(self, loans: DataFrame) -> DataFrame:
        for model_set in self.sets:
            loans = model_set.with_codes(loans)
        return loans

    def _checked_members(self, targets: Sequence[str]) -> list[EnsembleMember]:
        members = [
            member
            for model_set in self.sets
            for member in model_set.members
            if member.predicts in targets
        ]
        names = [member.name for member in members]
        if len(set(names)) < len(names):
            raise ValueError(f"Blended models need different names, but got {names}")
        missing_targets = sorted(set(targets) - {member.predicts for member in members})
        if missing_targets:
            raise ValueError(f"None of the trained models predicts {missing_targets}")
        return members

    def score(self, loans: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
        self._checked_members(targets)
        for model_set in self.sets:
            loans = model_set.predict(loans, targets)
        return self.combine(loans, targets)

    def combine(self, loans: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
        """Replace the per-model columns added by `ModelSet.predict` with one blended column per target."""
        members = self._checked_members(targets)
        for member in members:
            if self.calibrated and member.calibration is not None:
                loans = calibrate(loans, member.calibration, member.name, member.name)
        weights = {
            target: {quoted(m.name): m.weight for m in members if m.predicts == target}
            for target in targets
        }
        blend_exprs = {
            target: clip(weighted_mean_sql(weights[target]), *TARGET_RANGES[target])
            for target in targets
        }
        return with_sql_columns_no_pushdown(loans, **blend_exprs).drop(
            *(member.name for member in members)
        )
