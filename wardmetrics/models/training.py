"""Shared workflow for predictive models: train on earlier years, save, load, score and evaluate."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    when,
)

from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.scratch import materialize

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.959964

# Clip probabilities this far from 0 and 1 to keep the log loss finite.
_EPSILON = 1e-9
# Minimum hash buckets per distinct value, so that fewer than 1 in 64 values has a collision.
_SLOTS_PER_VALUE = 64
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ModelSpec:
    """A ridge regression of ``label`` on categorical and numeric features; logistic if ``binary``.

    Attributes:
        categories: Categorical features, with one coefficient per value. Nulls and values unseen
            in training have no effect.
        numbers: Numeric features of roughly unit scale, with one coefficient each. Nulls are
            treated as 0.
        effect_size: Prior scale of the coefficients. It sets the regularisation strength, which
            shrinks rare values towards the average with little effect on common ones.
    """

    label: Column
    binary: bool
    categories: Mapping[str, Column]
    numbers: Mapping[str, Column] = field(default_factory=dict)
    effect_size: float = 1.0

    def inputs(self) -> list[Column]:
        """Return the label and feature columns, aliased to the names a fitted model expects."""
        return [
            self.label.cast("double").alias("label"),
            *[
                value.cast("string").alias(f"x_{name}")
                for name, value in self.categories.items()
            ],
            *[
                value.cast("double").alias(f"x_{name}")
                for name, value in self.numbers.items()
            ],
        ]

    def fit(self, examples: DataFrame, path: str) -> PipelineModel:
        """Fit on materialized ``inputs``, save to ``path`` and return the reloaded model."""
        feature_cols = [f"x_{name}" for name in [*self.categories, *self.numbers]]
        # As in Laplace smoothing, add two examples with null features, labelled 0 and 1. They keep
        # the fit well defined when the training set is empty or has only one label value.
        pseudo_examples = examples.sparkSession.range(2, numPartitions=1).toDF("label")
        examples = examples.select("label", *feature_cols).unionByName(
            pseudo_examples, allowMissingColumns=True
        )

        cardinalities = [approx_count_distinct(f"x_{name}") for name in self.categories]
        num_examples, *cardinalities = examples.agg(count("*"), *cardinalities).first()
        num_features = (
            1
            << (
                _SLOTS_PER_VALUE * (sum(cardinalities) + len(feature_cols))
            ).bit_length()
        )
        estimator_cls = LogisticRegression if self.binary else LinearRegression
        penalty = 1 / (num_examples * self.effect_size**2)
        stages = [
            FeatureHasher(
                inputCols=feature_cols, outputCol="features", numFeatures=num_features
            ),
            estimator_cls(regParam=penalty, standardization=False, tol=_TOLERANCE),
        ]
        Pipeline(stages=stages).fit(examples).write().overwrite().save(path)
        return PipelineModel.load(path)

    def predict(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        """Add ``predicted``: the probability or the expected value of the label."""
        predicted = col("prediction")
        if self.binary:
            probability = vector_to_array(col("probability"))[1]
            predicted = least(greatest(probability, lit(_EPSILON)), lit(1 - _EPSILON))
        return model.transform(examples).select(
            *examples.columns, predicted.alias("predicted")
        )

    def loss(self, predicted: Column) -> Column:
        """Return the log loss for a binary model, or the squared error otherwise."""
        label = col("label")
        if self.binary:
            return -log(when(label == 1, predicted).otherwise(1 - predicted))
        return (predicted - label) ** 2


def train_and_score(
    spec: ModelSpec,
    examples: DataFrame,
    training: Column,
    keep: list[str],
    output: OutputFolder,
    name: str,
) -> DataFrame:
    """Train on the rows matching ``training`` and score the held-out rows.

    Returns the ``keep`` columns and ``predicted``. The model is saved as ``<name>_model`` and
    reloaded to produce ``<name>_scores``. ``<name>_evaluation`` compares the mean loss with a
    baseline that always predicts the training mean.
    """
    examples = materialize(
        examples.select(*keep, *spec.inputs(), training.alias("training"))
    )
    train_count, train_mean = (
        examples.where("training").agg(count("*"), avg("label")).first()
    )
    model = spec.fit(examples.where("training"), output.path(f"{name}_model"))
    predictions = spec.predict(model, examples.where(~col("training")))
    scores = output.replace(
        f"{name}_scores", predictions.select(*keep, "label", "predicted")
    )

    evaluation = scores.agg(
        lit(train_count).cast("long").alias("training_examples"),
        count("*").alias("scored_examples"),
        avg("label").alias("mean_label"),
        avg("predicted").alias("mean_predicted"),
        avg(spec.loss(col("predicted"))).alias("loss"),
        avg(spec.loss(lit(train_mean))).alias("baseline_loss"),
    )
    output.replace(f"{name}_evaluation", evaluation)
    return scores.drop("label")
