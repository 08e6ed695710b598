"""A model pooled across all provinces that predicts next quarter's unemployment rate.

Plain autoregression is sensitive to outliers such as misplaced decimal points. The model therefore
uses the median of the last four rates as a baseline, and a linear regression predicts the deviation
from it. The features are the quarter of the year and the four lags' clipped deviations from the median.
"""

import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.numbers import clamp
from quartermill.model import PROVINCE_KEY, PROVINCE_QUARTER_KEY
from quartermill.operators.forecast import PERCENTAGE_BOUNDS
from quartermill.operators.panel import QUARTERS_PER_YEAR, lag_quarters
from quartermill.sources.reports import Reports
from quartermill.storage import scratch_folder, stage

HOLDOUT_START = datetime.date(2023, 1, 1)

# Deviations from the rolling median are clipped to this many percentage points.
MAX_STEP_PP = 5.0

_LAGS = {f"rate_{lag}_back": lag for lag in range(1, QUARTERS_PER_YEAR + 1)}


def rate_examples(rates: DataFrame) -> DataFrame:
    """Add four calendar-quarter lags of the rate and their median, dropping rows with a missing lag."""
    lag_cols = {
        name: lag_quarters("unemployment_rate", n, PROVINCE_KEY)
        for name, n in _LAGS.items()
    }
    sorted_lags = F.sort_array(F.array(*_LAGS))
    return (
        rates.withColumns(lag_cols)
        .dropna(subset=list(_LAGS))
        .withColumn("median_rate", (sorted_lags[1] + sorted_lags[2]) / 2)
    )


def _step(rate: str) -> Column:
    return clamp(F.col(rate) - F.col("median_rate"), (-MAX_STEP_PP, MAX_STEP_PP))


def _with_features(examples: DataFrame) -> DataFrame:
    quarter_dummies = (
        (F.quarter("quarter_start") == quarter).cast("double") for quarter in (2, 3, 4)
    )
    return examples.withColumn(
        "features", array_to_vector(F.array(*map(_step, _LAGS), *quarter_dummies))
    )


def train_rate_model(examples: DataFrame, model_dir: str) -> None:
    """Fit the model in one pass over the examples and save it, overwriting any existing model."""
    training = _with_features(examples).withColumn("label", _step("unemployment_rate"))
    # A small ridge penalty keeps the fit well-defined on small training sets.
    model = LinearRegression(solver="normal", regParam=1e-3).fit(training)
    model.write().overwrite().save(model_dir)


def predict_rates(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_rate`` from a saved model, using only lag and calendar features."""
    scored = LinearRegressionModel.load(model_dir).transform(_with_features(examples))
    predicted = clamp(F.col("median_rate") + F.col("prediction"), PERCENTAGE_BOUNDS)
    return scored.withColumn("predicted_rate", predicted).drop("features", "prediction")


def pooled_rate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: datetime.date = HOLDOUT_START,
) -> DataFrame:
    """Train the pooled model on quarters before ``holdout_start`` and score the holdout set.

    The model is saved to ``output_dir/pooled_rate_model``. If the training set is empty, the
    prediction falls back to the previous quarter's rate.
    """
    examples = stage(rate_examples(Reports(spark, data_dir).rates()), "examples")
    is_holdout = F.col("quarter_start") >= holdout_start
    training = examples.filter(~is_holdout)
    holdout = examples.filter(is_holdout)
    previous_rate = F.col("rate_1_back")
    if training.isEmpty():
        scored = holdout.withColumn(
            "predicted_rate", clamp(previous_rate, PERCENTAGE_BOUNDS)
        )
    else:
        model_dir = f"{output_dir or scratch_folder(spark, 'model')}/pooled_rate_model"
        train_rate_model(training, model_dir)
        scored = predict_rates(holdout, model_dir)
    return scored.select(
        *PROVINCE_QUARTER_KEY,
        F.col("unemployment_rate").alias("actual_rate"),
        previous_rate.alias("previous_rate"),
        "predicted_rate",
    )
