"""Low-cost approximate statistics for profiling forecast errors, training data and the feed."""

from pyspark.sql import DataFrame, SparkSession

from barwright.models.examples import split_examples
from barwright.operators.features import build_training_rows
from barwright.operators.scoring import scored_forecasts
from barwright.queries.scenario import TEST_CUTOFF
from barwright.schemas import FEATURES, LABEL
from barwright.sources.inputs import Inputs
