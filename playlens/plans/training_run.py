"""Pipeline of persisted stages from raw reviews to an evaluated model."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from playlens.features.activity import clean_with_buckets
from playlens.features.enrichment import ENRICHED_ENCODING, enrich
from playlens.features.training_rows import (
    MAX_TRAINING_ROWS,
    MODEL_FEATURES,
    ReviewProfile,
    TrainingSample,
    training_rows,
)
from playlens.functions.playtime import with_playtime_category
from playlens.learning.classifier import Classifier
from playlens.learning.evaluation import evaluate
from playlens.learning.modeling import FitSettings, ModelingWorkflow
from playlens.learning.selection import SelectionResult
from playlens.plans.merged import MERGED_TABLES, MergedTable
from playlens.plans.workspace import Workspace
from playlens.session import run_in_parallel
from playlens.sources.buckets import BucketSpec
from playlens.sources.scratch import scratch_scope
from playlens.sources.stages import (
    read_bucket_spec,
    read_manifest,
    read_lineage,
    read_stage,
    write_stage,
)

DATA_STAGES = ("filtered", "enriched", "training")
MODEL_STAGES = ("model", "evaluation")
STAGES = (*DATA_STAGES, *MODEL_STAGES)


class TrainingRun(Workspace):
    """A five-stage training pipeline whose stages exchange data through storage.

    Requesting a stage builds it and its dependencies, unless a complete version built from the same input files is
    already stored. If ``fit`` or ``max_training_rows`` is given, the stored settings must also match. Otherwise, the
    stored model is reused regardless of its training settings.

    Once updates have been merged in the output directory, the merged reviews and catalog become the inputs, and each
    new update batch invalidates the stages. A filtered stage written by a streaming job is read as is.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        fit: FitSettings | None = None,
        max_training_rows: int | None = None,
    ):
        super().__init__(spark, data_dir, output_dir)
        self.fit_settings = fit or FitSettings()
        self.max_training_rows = (
            MAX_TRAINING_ROWS if max_training_rows is None else max_training_rows
        )
        self.built: set[str] = set()
        # Set when this run builds the filtered stage and the training stage (from the enriched stage), respectively.
        self.n_raw_reviews: int | None = None
        self.enriched_census: ReviewProfile | None = None
        self._versions: dict[str, dict[str, str]] = {}
        self._takes_any_settings = fit is None and max_training_rows is None

    def table(self, name: str) -> DataFrame:
        """Return an input table, including any merged updates."""
        merged = self._merged(name)
        return merged.rows() if merged else self.export(name)

    def stage(self, name: str) -> DataFrame:
        """Read a stage, building it first if needed."""
        return read_stage(self.spark, self.ensure(name))

    def classifier(self) -> Classifier:
        """Load the saved model, training it first if needed."""
        return Classifier.load(self.spark, self.ensure("model"))

    def saved_model(self) -> tuple[Classifier, ModelingWorkflow]:
        """Load the saved model and its workflow for reporting. If no model exists, train one with a holdout set."""
        if read_manifest(self.spark, self.path("model")) is None:
            self.fit_settings = FitSettings(hold_out=True)
            self.fit()
        lineage = read_lineage(self.spark, self.path("model")) or {}
        self.max_training_rows = lineage.get(
            "max_training_rows", self.max_training_rows
        )
        modeling = ModelingWorkflow(
            self.stage("training"), FitSettings(**lineage.get("fit", {}))
        )
        return Classifier.load(self.spark, self.path("model")), modeling

    def feature_inputs(self) -> tuple[DataFrame, DataFrame]:
        """Return the filtered reviews and the game catalog. The catalog is validated before reviews are filtered."""
        _, games = self.tables("reviews", "games")
        return self.stage("filtered"), games

    def features(self, columns: Collection[str]) -> DataFrame:
        """Return enriched rows with at least ``columns``, computing only those if the stage is missing or stale."""
        if self.is_current("enriched"):
            return self.stage("enriched")
        return self.enrich(columns)

    def enrich(
        self, columns: Collection[str] | None = None, rank_error: float = 0.0
    ) -> DataFrame:
        """Recompute the enriched rows from the filtered stage."""
        filtered_df, games = self.feature_inputs()
        return enrich(
            filtered_df,
            games,
            columns,
            rank_error,
            read_bucket_spec(self.spark, self.path("filtered")),
        )

    @cached_property
    def model_features(self) -> DataFrame:
        """Enriched rows with the feature columns used by the classifier."""
        return self.features(MODEL_FEATURES)

    @cached_property
    def modeling(self) -> ModelingWorkflow:
        """The fitting and evaluation workflow for the stored training table."""
        return ModelingWorkflow(self.stage("training"), self.fit_settings)

    def is_current(self, name: str) -> bool:
        """Return whether a complete stage is stored and its lineage matches this run."""
        if name == "filtered" and self._streamed_batches():
            return True
        stored = read_lineage(self.spark, self.path(name))
        expected = self.origin(name)
        if stored is None:
            return False
        return (
            stored.get("inputs") == expected["inputs"]
            if self._takes_any_settings
            else stored == expected
        )

    def ensure(self, name: str) -> str:
        """Build a stage if it is missing or stale, and return its path."""
        if not self.is_current(name):
            self.rebuild(name)
        return self.path(name)

    def rebuild(self, name: str) -> None:
        """Build a stage from its upstream stage, overwriting any existing output."""
        builders = {
            "filtered": self._build_filtered,
            "enriched": self._build_enriched,
            "training": self._build_training,
            "model": self.fit,
            "evaluation": self._build_evaluation,
        }
        builders[name]()

    def fit(self) -> SelectionResult:
        """Build the model stage, overwriting any existing model, and return the model selection result."""
        selection = self.modeling.fit(self.path("model"), self.origin("model"))
        self.built.add("model")
        return selection

    def n_rows(self, name: str) -> int:
        """Return the row count of a stored stage or, for the model stage, the number of rows passed to the fit."""
        if name == "model":
            return read_manifest(self.spark, self.path(name))["n_rows"]
        return read_stage(self.spark, self.path(name)).count()

    def origin(self, name: str) -> dict[str, Any]:
        """Return a stage's lineage (input versions and settings) in the format stored in its manifest.

        Input versions are cached on first access, so rows that arrive during a run leave its stages stale.
        """
        lineage: dict[str, Any] = {"inputs": {}}
        for table in ["reviews"] if name == "filtered" else ["reviews", "games"]:
            if table not in self._versions:
                self._versions[table] = self._input_version(table)
            lineage["inputs"] |= self._versions[table]
        if name in ("training", *MODEL_STAGES):
            lineage["max_training_rows"] = self.max_training_rows
        if name in MODEL_STAGES:
            lineage["fit"] = asdict(self.fit_settings)
        return json.loads(json.dumps(lineage))

    def _build_filtered(self) -> None:
        with scratch_scope(self.spark):
            cleaned = clean_with_buckets(self.table("reviews"))
            self._write("filtered", cleaned.rows, cleaned.buckets)
        self.n_raw_reviews = cleaned.n_raw

    def _build_enriched(self) -> None:
        with scratch_scope(self.spark):
            self._write("enriched", self.enrich())

    def _build_training(self) -> None:
        if self.is_current("enriched"):
            enriched_df = self.stage("enriched")
            self.enriched_census = ReviewProfile.of(enriched_df)
            with scratch_scope(self.spark):
                self._write(
                    "training",
                    training_rows(
                        enriched_df, self.max_training_rows, census=self.enriched_census
                    ),
                )
            return
        filtered_df, _ = self.feature_inputs()
        sample, features = run_in_parallel(
            self.spark,
            lambda: TrainingSample.of(
                with_playtime_category(filtered_df), self.max_training_rows
            ),
            lambda: self.model_features,
        )
        self._write("training", sample.rows(features))

    def _build_evaluation(self) -> None:
        self._write(
            "evaluation",
            evaluate(self.classifier().score(self.modeling.evaluation_rows)),
        )

    def _write(
        self, name: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> None:
        encoding = ENRICHED_ENCODING if name == "enriched" else None
        write_stage(
            df,
            self.path(name),
            origin=self.origin(name),
            buckets=buckets,
            encoding=encoding,
        )
        self.built.add(name)

    def _merged(self, name: str) -> MergedTable | None:
        if (
            name in MERGED_TABLES
            and not self._is_scratch
            and (merged := MergedTable(self, name)).exists()
        ):
            return merged
        return None

    def _streamed_batches(self) -> int:
        return (read_manifest(self.spark, self.path("filtered")) or {}).get(
            "n_batches", 0
        )

    def _input_version(self, name: str) -> dict[str, str]:
        if name == "reviews" and (n_batches := self._streamed_batches()):
            return {name: f"{n_batches} batches"}
        merged = self._merged(name)
        return (
            {name: f"merge {merged.table.version()}"}
            if merged
            else self.fingerprints(name)
        )
