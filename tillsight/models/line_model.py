"""A fitted order line model, together with the preprocessing needed to score new rows."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.numbers import finite
from tillsight.models.ensembles import Algorithm
from tillsight.models.evaluation import with_residual
from tillsight.models.features import LineFeatures
from tillsight.models.trees import Ensemble
from tillsight.operators.columns import require_columns
from tillsight.operators.dates import with_calendar
from tillsight.operators.encoding import MAX_CATEGORIES, Encoder
from tillsight.operators.outliers import Fences, outlier_case
from tillsight.operators.splitting import TEST, TRAIN
from tillsight.runtime import create_small_table
from tillsight.sources import files
from tillsight.sources.journal import Journal

_LABEL_COLUMN = "_label"


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing: outlier capping to ``fences`` (if any), followed by imputation and encoding."""

    target: str
    fences: Fences
    encoder: Encoder

    @classmethod
    def fit(
        cls,
        features: LineFeatures,
        cap_outliers: bool = False,
        max_categories: int = MAX_CATEGORIES,
    ) -> "Preparation":
        """Fit outlier fences on all rows, and imputation values and categories on the Train split only."""
        fences = features.fit_fences() if cap_outliers else Fences({})
        train_df = fences.cap(features.train())
        return cls(
            features.target,
            fences,
            Encoder.fit(
                train_df, features.numeric, features.categorical, max_categories
            ),
        )

    @property
    def outlier_case(self) -> str:
        return outlier_case(bool(self.fences.bounds))

    def apply(self, df: DataFrame) -> DataFrame:
        """Cap and impute the features, and add the capped target as ``_label``. The target column is optional."""
        require_columns(df, self.encoder.inputs)
        missing_columns = [
            name
            for name in (self.target, *self.fences.bounds)
            if name not in df.columns
        ]
        capped_df = self.fences.cap(
            df.withColumns({name: F.lit(None) for name in missing_columns})
        )
        return self.encoder.fills.apply(capped_df).withColumn(
            _LABEL_COLUMN, finite(self.target)
        )


@dataclass(frozen=True)
class LineModel:
    """Predicts the target of an order line. If outliers are capped, it predicts the capped target."""

    name: str
    preparation: Preparation
    ensemble: Ensemble

    @classmethod
    def fit(
        cls,
        features: LineFeatures,
        algorithm: Algorithm,
        preparation: Preparation | None = None,
    ) -> "LineModel":
        """Fit on the Train split. Several models may share one ``preparation``; the default does not cap outliers."""
        return cls.fit_on(
            features.train(), algorithm, preparation or Preparation.fit(features)
        )

    @classmethod
    def fit_on(
        cls, train_df: DataFrame, algorithm: Algorithm, preparation: Preparation
    ) -> "LineModel":
        """Fit on any subset of a feature table whose rows have a non-null target."""
        line_count = train_df.count()
        if not line_count:
            raise ValueError(f"No training line has a finite {preparation.target}")
        if not preparation.encoder.inputs:
            raise ValueError("The training lines have no feature with a value")
        ensemble = algorithm.fit(
            preparation.apply(train_df), _LABEL_COLUMN, preparation.encoder, line_count
        )
        return cls(algorithm.name, preparation, ensemble)

    def predict(self, df: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
        """Score raw batch or streaming rows. Return the ``keep`` columns, ``actual``, ``predicted``, ``residual``."""
        return self.predict_features(with_calendar(df), keep)

    def predict_features(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Like ``predict``, for a DataFrame that already has the calendar columns."""
        staged_df = self._staged_predictions(df, keep, [self.ensemble.tree_count])
        return with_residual(staged_df.withColumn("predicted", F.col("predicted")[0]))

    def feature_importance(
        self, spark: SparkSession, n: int | None = None
    ) -> DataFrame:
        """Rank the encoded features by their share of the total error reduction, optionally keeping the top ``n``."""
        names = self.preparation.encoder.feature_names
        importances = zip(names, self.ensemble.importances(len(names)))
        ranked = sorted(importances, key=lambda item: (-item[1], item[0]))[:n]
        rows = (
            (self.name, feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, 1)
        )
        return create_small_table(
            spark, rows, "model string, feature string, importance double, position int"
        )

    def learning_curve(self, features: LineFeatures, step: int = 10) -> DataFrame:
        """Compute the Train and Test MSE of a boosted model after ``step``, ``2 * step``, ... trees.

        ``is_best`` marks the lowest test error, with ties broken in favor of fewer trees. All stages are
        evaluated in a single pass.
        """
        if not self.ensemble.is_boosted:
            raise ValueError("Only a boosted model has a learning curve")
        stages = [
            *range(step, self.ensemble.tree_count, step),
            self.ensemble.tree_count,
        ]
        staged_df = self._staged_predictions(features.split(), ["dataset"], stages)
        exploded_df = staged_df.select(
            "dataset", "actual", F.posexplode("predicted").alias("cut", "predicted")
        )
        mse_df = exploded_df.groupBy("dataset", "cut").agg(
            F.count("*"), F.avg((F.col("actual") - F.col("predicted")) ** 2)
        )
        counts = {TRAIN: 0, TEST: 0}
        errors = {TRAIN: {}, TEST: {}}
        for dataset, stage_index, count, mse in mse_df.collect():
            counts[dataset], errors[dataset][stages[stage_index]] = count, mse

        best = min(stages, key=lambda stage: errors[TEST].get(stage, 0.0))
        rows = (
            (
                n,
                counts[TRAIN],
                counts[TEST],
                errors[TRAIN].get(n),
                errors[TEST].get(n),
                n == best,
            )
            for n in stages
        )
        schema = "rounds int, train_lines bigint, test_lines bigint, train_mse double, test_mse double, is_best boolean"
        return create_small_table(features.table.sparkSession, rows, schema)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model. Any previous model in the same folder remains loadable until the write completes."""
        trees_dir = f"trees-{uuid.uuid4().hex}"
        self.ensemble.save(spark, files.join(folder, trees_dir))
        metadata = {
            "name": self.name,
            "target": self.preparation.target,
            "fences": self.preparation.fences.to_document(),
            "encoder": self.preparation.encoder.to_document(),
            "trees": trees_dir,
            "start": self.ensemble.start,
        }
        Journal(spark, folder).append(metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, metadata: dict | None = None
    ) -> "LineModel":
        """Load the latest model saved in ``folder``, or the version described by ``metadata``."""
        metadata = metadata or Journal(spark, folder).require_latest()
        fences = Fences.from_document(metadata["fences"])
        encoder = Encoder.from_document(metadata["encoder"])
        ensemble = Ensemble.load(
            spark, files.join(folder, metadata["trees"]), metadata["start"]
        )
        return cls(
            metadata["name"], Preparation(metadata["target"], fences, encoder), ensemble
        )

    def _staged_predictions(
        self, df: DataFrame, keep: Sequence[str], stages: Sequence[int]
    ) -> DataFrame:
        encoder = self.preparation.encoder
        encoded_df = encoder.compact(self.preparation.apply(df), [*keep, _LABEL_COLUMN])
        predicted = self.ensemble.predictions(df.sparkSession, encoder, stages)
        return (
            encoded_df.withColumn("predicted", predicted)
            .drop("features")
            .withColumnRenamed(_LABEL_COLUMN, "actual")
        )
