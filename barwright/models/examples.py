"""Model interfaces and dataset preparation for training, evaluation and forecasting."""

from datetime import date
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.numbers import root_mean_square
from barwright.functions.text import first_matching_label
from barwright.operators.features import all_finite_or_null, label_bars
from barwright.schemas import FEATURES, LABEL, TRAINING_KEY

EXAMPLE_COLUMNS = (*TRAINING_KEY, "label_date", *FEATURES, LABEL)


class Model(Protocol):
    """A fitted model shared by all tickers."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `y_pred` to a DataFrame that contains the feature columns."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""


class Hyperparameters(Protocol):
    """A dataclass holding the hyperparameters of one model type."""

    model_name: ClassVar[str]


class Settings(Hyperparameters, Protocol):
    """Hyperparameters of a model shared by all tickers."""

    def fit(self, examples: DataFrame) -> Model:
        """Fit a model on all of `examples`, which must not be empty."""

    def load(self, spark: SparkSession, path: str) -> Model:
        """Load a saved model of this type."""


def finite_examples(bars: DataFrame) -> DataFrame:
    """Return the training examples with no NaN or infinite values, including `label_date`."""
    return split_examples(bars, None).drop("split")


def split_examples(bars: DataFrame, cutoff: date | None) -> DataFrame:
    """Build examples with a `split`: 'test' on or after `cutoff`, 'train' if labelled before it.

    The rest are 'purged': they predate the cutoff, but their label would leak the test period.
    Without a cutoff, all examples are 'train'.
    """
    return split_labelled(label_bars(bars), cutoff)


def split_labelled(labelled_bars: DataFrame, cutoff: date | None) -> DataFrame:
    """Assign splits as in `split_examples` to bars that already have features and labels."""
    examples = labelled_bars.filter(all_finite_or_null([*FEATURES, LABEL])).select(
        *EXAMPLE_COLUMNS
    )
    if cutoff is None:
        return examples.withColumn("split", F.lit("train"))
    split_conditions = {
        "test": F.col("asof_date") >= cutoff,
        "train": F.col("label_date") < cutoff,
    }
    return examples.withColumn(
        "split", first_matching_label(split_conditions, "purged")
    )


def in_split(*names: str) -> Column:
    """Check whether an example belongs to one of the named splits."""
    return F.col("split").isin(*names)


def can_forecast() -> Column:
    """Check that a bar has a previous close and no NaN or infinite features, as in training."""
    return F.isnotnull("lag_close_1") & all_finite_or_null(FEATURES)


def model_inputs() -> list[Column]:
    """Return the feature columns with nulls replaced by 0."""
    return [F.coalesce(name, F.lit(0.0)).alias(name) for name in FEATURES]


def rmse(model: Model, examples: DataFrame) -> float | None:
    """Return the model's root mean squared error on the examples, or None if there are none."""
    error = F.col("y_pred") - F.col(LABEL)
    return model.predict(examples).agg(root_mean_square(error)).first()[0]
