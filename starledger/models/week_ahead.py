"""Week-ahead forecasts of a repository's stars and its probability of becoming popular.

Each daily reading with another reading one week later is a training example. To prevent data
leakage, the history is truncated at the prediction date before any features are computed.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.defaults import FORECAST_DAY, POPULAR_STARS
from starledger.functions.times import end_of_day, written_date
from starledger.jobs import job
from starledger.models.evaluation import report_quality
from starledger.operators.readings import (
    daily_window,
    get_daily_readings,
    day_range_window,
)
from starledger.sources.outputs import write_table
from starledger.sources.scratch import materialize, new_scratch_path, scratch_scope
from starledger.sources.tables import SIGHTINGS

HORIZON_DAYS = 7
REWEIGHTING_ITERATIONS = 2
# Residuals below 1% get the same weight, which keeps the weights of exact fits finite.
RESIDUAL_FLOOR = 0.01
# A minimal ridge penalty keeps the fit solvable with constant or duplicate features.
REG_PARAM = 1e-6


def growth_examples(sightings: DataFrame, as_of: date) -> DataFrame:
    """Build point-in-time features from daily readings up to `as_of`, with `stars_later` if known.

    `last_pace` and `week_pace` are log-scale growth over the horizon, extrapolated from the rate
    since the previous reading and over the past week, respectively.
    """
    history = sightings.filter(F.col("polled_at") < end_of_day(as_of))
    readings = get_daily_readings(
        history.withColumn("created", written_date("created_at")), "created"
    )
    reading = F.struct("poll_date", "stars")
    previous = F.lag(reading).over(daily_window())
    week_ago = F.coalesce(
        F.first(reading).over(day_range_window(-HORIZON_DAYS, -1)), previous
    )
    age = F.datediff("poll_date", "created")
    examples = readings.select(
        "id",
        "poll_date",
        F.col("stars").alias("stars_now"),
        _growth_rate_since(previous).alias("last_pace"),
        _growth_rate_since(week_ago).alias("week_pace"),
        F.when(age >= 0, F.log1p(HORIZON_DAYS / (age + 1)))
        .otherwise(0.0)
        .alias("youth"),
        F.first("stars")
        .over(day_range_window(HORIZON_DAYS, HORIZON_DAYS))
        .alias("stars_later"),
    )
    is_labelled_or_current = F.col("stars_later").isNotNull() | (
        F.col("poll_date") == as_of
    )
    return materialize(examples.filter(is_labelled_or_current), "growth-examples")


def forecast(examples: DataFrame, as_of: date) -> DataFrame:
    """Return a week-ahead star `forecast` for each repository with a reading on `as_of`.

    Bursts are unpredictable and would bias an ordinary least-squares fit upwards, so iteratively
    reweighted least squares (IRLS) is used to approximate a least-absolute-error fit.
    """
    features = _growth_features()
    growth = F.log1p("stars_later") - F.log1p("stars_now")
    training = examples.filter(F.col("stars_later").isNotNull())
    predicted = F.lit(0.0)
    if not training.isEmpty():
        regression = LinearRegression(
            solver="normal", regParam=REG_PARAM, weightCol="weight"
        )
        weight = F.lit(1.0)
        for _ in range(1 + REWEIGHTING_ITERATIONS):
            model = regression.fit(
                _to_training_rows(training, features, growth, weight)
            )
            predicted = _linear_predictor(model, features)
            weight = 1 / F.greatest(F.abs(growth - predicted), F.lit(RESIDUAL_FLOOR))
    log_stars = F.least(
        F.greatest(F.log1p("stars_now") + predicted, F.lit(0.0)), F.lit(700.0)
    )
    current = examples.filter(F.col("poll_date") == as_of)
    return current.select("id", "stars_now", F.expm1(log_stars).alias("forecast"))


def predict_breakout_probabilities(
    examples: DataFrame, as_of: date, star_threshold: int = POPULAR_STARS
) -> DataFrame:
    """Predict the `probability` of exceeding `star_threshold` one week after `as_of`.

    Only repositories at or below the threshold on `as_of` are scored. The model is a logistic
    regression on the repository's growth rate relative to the growth required.
    """
    candidates = examples.filter(F.col("stars_now") <= star_threshold)
    log_gap = F.log1p(F.lit(star_threshold + 1)) - F.log1p("stars_now")
    features = [
        F.log(log_gap),
        *(F.log1p(F.abs(col) / log_gap) for col in _growth_features()),
    ]
    label = (F.col("stars_later") > star_threshold).cast("double")
    training = candidates.filter(F.col("stars_later").isNotNull())
    num_examples, num_positives = training.agg(
        F.count("*"), F.zeroifnull(F.sum(label))
    ).first()
    if 0 < num_positives < num_examples:
        regression = LogisticRegression(
            regParam=0.1 / num_examples, maxIter=30, tol=1e-4
        )
        log_odds = _linear_predictor(
            regression.fit(_to_training_rows(training, features, label)), features
        )
        probability = 1 / (1 + F.exp(-log_odds))
    else:
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    current = candidates.filter(F.col("poll_date") == as_of)
    return current.select("id", "stars_now", probability.alias("probability"))


def compute_forecast_error(
    forecasts: DataFrame, sightings: DataFrame, as_of: date
) -> DataFrame:
    """Return the mean absolute error of log stars for the forecast and a no-change baseline."""
    return _with_outcome(forecasts, sightings, as_of).agg(
        F.count("*").alias("repos"),
        F.avg(F.abs(F.log1p("forecast") - F.log1p("stars"))).alias("error"),
        F.avg(F.abs(F.log1p("stars_now") - F.log1p("stars"))).alias("baseline_error"),
    )


def compute_breakout_error(
    predictions: DataFrame,
    sightings: DataFrame,
    as_of: date,
    star_threshold: int = POPULAR_STARS,
) -> DataFrame:
    """Return the Brier score of the predictions and of the best constant-probability baseline."""
    label = (F.col("stars") > star_threshold).cast("double")
    return _with_outcome(predictions, sightings, as_of).agg(
        F.count("*").alias("repos"),
        F.avg((F.col("probability") - label) ** 2).alias("error"),
        F.var_pop(label).alias("baseline_error"),
    )


def _growth_rate_since(base: Column) -> Column:
    stars_per_day = (F.col("stars") - base["stars"]) / F.datediff(
        "poll_date", base["poll_date"]
    )
    relative_growth = stars_per_day * HORIZON_DAYS / (F.col("stars") + 1.0)
    return F.signum(relative_growth) * F.log1p(F.abs(relative_growth))


def _growth_features() -> list[Column]:
    """Return the feature columns for the growth models.

    The lower of the two growth rates tends to persist, and a decline is usually a stale reading
    that later recovers. Without an earlier reading, only the age feature `youth` contributes.
    """
    min_rate = F.zeroifnull(F.least("last_pace", "week_pace"))
    sustained_rate = F.greatest(min_rate, F.lit(0.0))
    return [
        sustained_rate,
        sustained_rate * F.col("youth"),
        F.greatest(F.col("last_pace") - sustained_rate, F.lit(0.0)),
        F.greatest(F.col("week_pace") - sustained_rate, F.lit(0.0)),
        F.least(min_rate, F.lit(0.0)),
        F.when(F.col("last_pace").isNull(), F.col("youth")).otherwise(0.0),
    ]


def _to_training_rows(
    df: DataFrame, features: list[Column], label: Column, weight: Column | float = 1.0
) -> DataFrame:
    vector = array_to_vector(F.array(*features)).alias("features")
    return df.select(vector, label.alias("label"), F.lit(weight).alias("weight"))


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: list[Column]
) -> Column:
    products = (
        float(coef) * feature for coef, feature in zip(model.coefficients, features)
    )
    return sum(products, F.lit(model.intercept))


def _with_outcome(
    predictions: DataFrame, sightings: DataFrame, as_of: date
) -> DataFrame:
    day = as_of + timedelta(days=HORIZON_DAYS)
    polled_at = F.col("polled_at")
    is_target_day = (polled_at >= end_of_day(day - timedelta(days=1))) & (
        polled_at < end_of_day(day)
    )
    return predictions.join(get_daily_readings(sightings.filter(is_target_day)), "id")


@job
def forecast_stars(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = FORECAST_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Forecast each repository's stars a week ahead, and report the error where actuals exist."""
    folder = folder or new_scratch_path(spark, "forecast")
    sightings = SIGHTINGS.read(spark, data_dir)
    with scratch_scope(spark):
        forecasts = forecast(growth_examples(sightings, as_of), as_of)
        forecasts = write_table(forecasts, f"{folder}/predictions")
    report_quality(compute_forecast_error(forecasts, sightings, as_of), folder)
    return forecasts


@job
def predict_breakout_repos(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = FORECAST_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Predict which repositories will exceed 500 stars within a week, and report the error."""
    folder = folder or new_scratch_path(spark, "breakouts")
    sightings = SIGHTINGS.read(spark, data_dir)
    with scratch_scope(spark):
        predictions = predict_breakout_probabilities(
            growth_examples(sightings, as_of), as_of
        )
        predictions = write_table(predictions, f"{folder}/predictions")
    report_quality(compute_breakout_error(predictions, sightings, as_of), folder)
    return predictions
