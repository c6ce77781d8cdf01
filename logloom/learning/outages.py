"""Per-minute outage detection using only a host's logs."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    zeroifnull,
)

from logloom.functions.walltime import epoch_minute, minute_start
from logloom.operators.records import deduplicate_records, has_level
from logloom.settings import ERROR, WARN
from logloom.storage.workspace import materialize

# Lower bounds on the coefficients. No feature can lower the score and errors always raise it,
# which keeps the model sensible when it is trained on only a few outage tickets.
_MIN_COEFFICIENTS = {
    "n_errors": 1.0,
    "n_warnings": 0.0,
    "errors_last_3": 0.0,
    "errors_last_10": 0.0,
}


def build_host_minute_features(records: DataFrame, outages: DataFrame) -> DataFrame:
    """Build features and the ``in_outage`` label for each minute in which a host logged.

    Features use only the current and earlier minutes. Closed tickets are unioned with the minutes
    and their latest end time is carried forward, so a long ticket is never exploded into minutes.
    """
    minute = epoch_minute(col("ts")).alias("minute")
    deduplicated = deduplicate_records(records, "host_id", minute, "level")
    closed_tickets = outages.filter(col("ended_at") > col("started_at")).select(
        "host_id", epoch_minute(col("started_at")).alias("minute"), "ended_at"
    )
    minute_counts = (
        deduplicated.unionByName(closed_tickets, allowMissingColumns=True)
        .groupBy("host_id", "minute")
        .agg(
            count("record_id").alias("n"),
            count_if(has_level(ERROR)).alias("n_errors"),
            count_if(has_level(WARN)).alias("n_warnings"),
            F.max("ended_at").alias("ended_at"),
        )
    )
    host_window = Window.partitionBy("host_id").orderBy("minute")
    start = minute_start(col("minute"))

    def count_trailing_errors(n_minutes: int) -> Column:
        errors = F.sum("n_errors").over(host_window.rangeBetween(-n_minutes, -1))
        return zeroifnull(errors).alias(f"errors_last_{n_minutes}")

    return minute_counts.select(
        "host_id",
        start.alias("minute_start"),
        "n",
        "n_errors",
        coalesce(F.max("ended_at").over(host_window) > start, lit(False)).alias(
            "in_outage"
        ),
        "n_warnings",
        count_trailing_errors(3),
        count_trailing_errors(10),
    ).filter("n > 0")


def fit_outage_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the outage probability as a column expression.

    ``examples`` comes from ``build_host_minute_features``. Unless both classes are present, the
    score simply increases with the error count.
    """
    features = [log1p(name) for name in _MIN_COEFFICIENTS]
    weights, intercept = list(_MIN_COEFFICIENTS.values()), 0.0
    # The features are small counts, so identical examples aggregate into a few weighted rows.
    weighted_examples = materialize(
        examples.groupBy("in_outage", *_MIN_COEFFICIENTS).count()
    )
    if weighted_examples.select("in_outage").distinct().count() == 2:
        training = weighted_examples.select(
            array_to_vector(array(*features)).alias("features"),
            col("in_outage").cast("double").alias("label"),
            "count",
        )
        model = LogisticRegression(
            weightCol="count",
            regParam=0.001,
            tol=1e-4,
            lowerBoundsOnCoefficients=Matrices.dense(1, len(weights), weights),
        ).fit(training)
        weights, intercept = model.coefficients.toArray().tolist(), model.intercept
    margin = (
        sum(weight * feature for weight, feature in zip(weights, features)) + intercept
    )
    return 1 / (1 + exp(-margin))


def detect_outage_minutes(
    records: DataFrame, outages: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Train on the minutes before ``cutoff`` and score the remaining minutes from 0 to 1.

    Rows are (host_id, minute_start, n, n_errors, in_outage, score).
    """
    minute_features = materialize(build_host_minute_features(records, outages))
    is_training = col("minute_start").cast("date") < lit(cutoff)
    score = fit_outage_model(minute_features.filter(is_training))
    return minute_features.filter(~is_training).select(
        "host_id", "minute_start", "n", "n_errors", "in_outage", score.alias("score")
    )
