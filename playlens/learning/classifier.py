"""Scoring, saving and loading a model together with its input schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from playlens.errors import SchemaError, StorageError
from playlens.features.training_rows import MODEL_FEATURES
from playlens.functions.numeric import quoted
from playlens.functions.playtime import (
    PLAYTIME_CATEGORIES,
    build_indicator_formulas,
    indicator_name,
)
from playlens.learning.models import Model, model_from_dict
from playlens.sources.schemas import LABEL, get_present_columns, require_columns
from playlens.sources.stages import read_manifest, write_manifest

DECISION_THRESHOLD = 0.5
ENCODED_INPUTS_COLUMN = "_encoded_inputs"
ROW_COLUMNS = ("review_id", LABEL)


@dataclass(frozen=True)
class ModelInputs:
    """A model's ordered inputs: the features, followed by one indicator per playtime category in the vocabulary."""

    features: tuple[str, ...]
    vocabulary: tuple[str, ...]

    @classmethod
    def of(cls, training: DataFrame) -> ModelInputs:
        """Infer the inputs from a training table's columns. IDs and the label are always excluded."""
        category_by_indicator = {
            indicator_name(category): category for category in PLAYTIME_CATEGORIES
        }
        vocabulary = tuple(
            category_by_indicator[name]
            for name in training.columns
            if name in category_by_indicator
        )
        inputs = cls(tuple(get_present_columns(training, MODEL_FEATURES)), vocabulary)
        if not inputs.names:
            raise SchemaError(
                f"The training table has no model input. Columns found: {', '.join(training.columns)}."
            )
        return inputs

    @property
    def names(self) -> list[str]:
        return [*self.features, *map(indicator_name, self.vocabulary)]

    def encode(
        self, df: DataFrame, passthrough_columns: Sequence[str] = ROW_COLUMNS
    ) -> DataFrame:
        """Return the ``passthrough_columns`` and the inputs assembled into the array ``ENCODED_INPUTS_COLUMN``.

        True becomes 1; false, null and NaN become 0. Indicators are derived from ``playtime_category`` if present.
        Values are rounded to single precision because the low-order bits of a mean depend on summation order, and must
        not determine which side of a tree split it falls on.
        """
        formulas = {name: name for name in self.names}
        if "playtime_category" in df.columns:
            formulas |= build_indicator_formulas(self.vocabulary)
        require_columns(
            df.columns,
            [name for name in self.names if formulas[name] == name],
            "the model's inputs",
        )
        elements_sql = ", ".join(
            f"nanvl(coalesce(float({formula}), 0F), 0F)"
            for formula in formulas.values()
        )
        encoded_df = df.selectExpr(
            *map(quoted, passthrough_columns),
            f"CAST(array({elements_sql}) AS ARRAY<DOUBLE>) AS {ENCODED_INPUTS_COLUMN}",
        )
        # A generator expression starts a new method in Spark's generated code. Encoding and scoring in a single
        # method would exceed the JVM's JIT size limit and run ten times slower.
        return encoded_df.selectExpr("inline(array(struct(*)))")


@dataclass(frozen=True)
class Classifier:
    """Predicts whether a review recommends its game."""

    inputs: ModelInputs
    model: Model

    def score(
        self, df: DataFrame, passthrough_columns: Sequence[str] = ROW_COLUMNS
    ) -> DataFrame:
        """Return the ``passthrough_columns``, the positive-class ``probability`` and the ``predicted`` label."""
        probability_sql = f"{self.model.formula(ENCODED_INPUTS_COLUMN)} AS probability"
        scored_df = self.inputs.encode(df, passthrough_columns).selectExpr(
            *map(quoted, passthrough_columns), probability_sql
        )
        return scored_df.selectExpr(
            "*", f"probability > {DECISION_THRESHOLD} AS predicted"
        )

    def save(
        self, spark: SparkSession, path: str, metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Save the model, its ordered inputs and its vocabulary as a single manifest in the directory ``path``."""
        write_manifest(spark, path, {**(metadata or {}), **asdict(self)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a saved classifier. Its scores are identical to those of the original."""
        manifest = read_manifest(spark, path)
        try:
            inputs = ModelInputs(
                tuple(manifest["inputs"]["features"]),
                tuple(manifest["inputs"]["vocabulary"]),
            )
            return cls(inputs, model_from_dict(manifest["model"]))
        except (KeyError, TypeError) as error:
            raise StorageError(
                f"There is no readable model at {path}. Train one first."
            ) from error
