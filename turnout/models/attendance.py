"""Predict an event's attendance from its text, city and start time.

The model is a ridge regression of ``ln(1 + attending_count)`` on hashed features, so its size does
not depend on the vocabulary. Source services report placeholder counts such as two billion. Rather
than clipping counts, the model is refit with Huber weights, which downweight counts that are
outliers relative to similar events.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.concurrency import run_concurrently
from turnout.common.storage import Folder, materialize
from turnout.functions.places import city_key
from turnout.functions.text import content_words
from turnout.functions.times import SECONDS_PER_HOUR, periods_since_epoch, utc_day

HASH_BUCKETS = 1 << 15
RIDGE_PENALTY = 0.7
# Weight of each name word, city, weekday and hour feature, relative to one description word.
FACT_WEIGHT = 6
# Log-scale residuals above this threshold are penalized linearly instead of quadratically.
HUBER_THRESHOLD = 1.0
_MAX_INT = 2**31 - 1


def _with_features(catalog: DataFrame) -> DataFrame:
    """Add ``features``, L2-normalized so that long descriptions carry no extra weight."""
    context = {
        "city": city_key("city"),
        "weekday": F.weekday(utc_day("start_time")),
        "hour": F.pmod(periods_since_epoch("start_time", SECONDS_PER_HOUR), F.lit(24)),
    }
    boosted_tokens = F.concat(
        F.array(
            *(F.concat_ws("=", F.lit(name), value) for name, value in context.items())
        ),
        F.transform(content_words("name"), lambda word: F.concat(F.lit("name="), word)),
    )
    description_tokens = F.array_distinct(content_words("description"))
    tokens = F.concat(
        F.flatten(F.array_repeat(boosted_tokens, FACT_WEIGHT)), description_tokens
    )
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol="_counts", numFeatures=HASH_BUCKETS
    )
    normalizer = Normalizer(inputCol="_counts", outputCol="features")
    return normalizer.transform(
        hashing_tf.transform(catalog.withColumn("_tokens", tokens))
    )


def _fit(featured: DataFrame) -> LinearRegressionModel | None:
    label = F.log1p("attending_count").alias("label")
    labelled = featured.filter(F.col("attending_count") >= 0).select("features", label)
    n_labelled = labelled.count()
    if not n_labelled:
        return None
    regression = LinearRegression(
        regParam=RIDGE_PENALTY / n_labelled,
        standardization=False,
        solver="l-bfgs",
        maxIter=15,
    )
    abs_error = F.abs(F.col("label") - F.col("prediction"))
    weight = (HUBER_THRESHOLD / F.greatest(abs_error, F.lit(HUBER_THRESHOLD))).alias(
        "weight"
    )
    weighted = (
        regression.fit(labelled).transform(labelled).select("features", "label", weight)
    )
    return regression.setWeightCol("weight").fit(weighted)


def _predict(model: LinearRegressionModel | None, featured: DataFrame) -> DataFrame:
    scored = (
        model.transform(featured)
        if model
        else featured.withColumn("prediction", F.lit(0.0))
    )
    predicted = F.least(
        F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(float(_MAX_INT))
    )
    return scored.select("event_id", "attending_count", predicted.alias("predicted"))


def predict_attendance(
    catalog: DataFrame, model_folder: Folder | None = None, n_folds: int = 3
) -> DataFrame:
    """Return the out-of-fold ``predicted`` attendance for each event.

    Folds are assigned by hashing the name and description, so duplicate events cannot leak their
    label. If ``model_folder`` is given, a final model is trained on all events and saved there.
    Without training data, the prediction is 0 and no model is saved.
    """
    fold = F.pmod(F.xxhash64("name", "description"), F.lit(n_folds)).alias("fold")
    featured = _with_features(catalog).select(
        "event_id", "attending_count", "features", fold
    )
    featured = materialize(featured)
    test_filters = [F.col("fold") == fold_id for fold_id in range(n_folds)]
    training_sets = [featured.filter(~is_test) for is_test in test_filters]
    if model_folder:
        training_sets.append(featured)
    models = run_concurrently(
        catalog.sparkSession, *(partial(_fit, df) for df in training_sets)
    )
    if model_folder and models[-1]:
        with model_folder.published() as staging_folder:
            models[-1].save(staging_folder.path)
    predictions = [
        _predict(model, featured.filter(is_test))
        for model, is_test in zip(models, test_filters)
    ]
    return reduce(DataFrame.union, predictions)


def score_events(catalog: DataFrame, model_folder: Folder) -> DataFrame:
    """Predict the attendance of new events with a saved model."""
    return _predict(
        LinearRegressionModel.load(model_folder.path), _with_features(catalog)
    )
