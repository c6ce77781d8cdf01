"""Predict a log level from the message text.

The model is a table of level counts for three message features, from general to specific: the
template, the first token, and both together. A prediction starts from the prior level distribution
and is updated by each feature according to its counts, as in a smoothed back-off language model. A
known statement gets its own level, and unseen text gets the most common level with low confidence.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from logloom.functions.patterns import message_template
from logloom.functions.tokens import first_token
from logloom.operators.groups import join_group_table
from logloom.operators.records import deduplicate_records
from logloom.settings import INFO, LEVELS
from logloom.storage.workspace import materialize

_FEATURE_COUNT = 3
# Weight of the back-off estimate, as an equivalent number of observed records.
_SMOOTHING = 2.0


@dataclass(frozen=True)
class SeverityModel:
    """Level counts per hashed feature, kept as a DataFrame, and each level's prior probability."""

    counts: DataFrame
    prior: dict[str, float]

    @classmethod
    def learn(cls, records: DataFrame) -> "SeverityModel":
        """Fit the model on the deduplicated records that have a message and a standard level."""
        labelled = records.filter(
            col("message").isNotNull() & col("level").isin(*LEVELS)
        )
        features = deduplicate_records(
            labelled, "level", _hash_features().alias("views")
        )
        counts = materialize(
            features.select("level", explode("views").alias("view"))
            .groupBy("view")
            .agg(*(count_if(col("level") == level).alias(level) for level in LEVELS))
        )
        totals = counts.agg(*(zeroifnull(F.sum(level)) for level in LEVELS)).first()
        # The extra 0.5 pseudocount breaks ties in favour of INFO.
        weights = {
            level: n + 1 + 0.5 * (level == INFO) for level, n in zip(LEVELS, totals)
        }
        return cls(
            counts, {level: n / sum(weights.values()) for level, n in weights.items()}
        )

    def predict(self, records: DataFrame, *columns: Column | str) -> DataFrame:
        """Predict the level of each record that has a message.

        Output columns are record_id, ``columns``, predicted_level and confidence. Each distinct
        feature combination is scored once. Both lookup joins salt their hot keys.
        """
        with_message = records.filter(col("message").isNotNull())
        features = materialize(
            deduplicate_records(with_message, *columns, _hash_features().alias("views"))
        )
        scored = materialize(
            self._scored(features.groupBy("views").agg(count("*").alias("size")))
        )
        joined = join_group_table(features, scored, "views", "size", ["record_id"])
        return joined.drop("views", "size")

    def _scored(self, combinations: DataFrame) -> DataFrame:
        input_cols = combinations.columns
        count_exprs = [
            zeroifnull(F.max(when(col("view_no") == index, col(level)))).alias(
                f"{level}_{index}"
            )
            for index in range(_FEATURE_COUNT)
            for level in LEVELS
        ]
        features = combinations.select(
            *input_cols, posexplode("views").alias("view_no", "view")
        )
        counts = self.counts.withColumn("n", sum(map(col, LEVELS)))
        joined = join_group_table(features, counts, "view", "n", ["views"], "left")
        pivoted = joined.groupBy(*input_cols).agg(*count_exprs)
        probs = {level: lit(prob) for level, prob in self.prior.items()}
        for index in range(_FEATURE_COUNT):
            total = sum(col(f"{level}_{index}") for level in LEVELS)
            probs = {
                level: (col(f"{level}_{index}") + _SMOOTHING * prob)
                / (total + _SMOOTHING)
                for level, prob in probs.items()
            }
        best = greatest(
            *(
                struct(p.alias("p"), lit(level).alias("level"))
                for level, p in probs.items()
            )
        )
        return pivoted.select(
            *input_cols,
            best["level"].alias("predicted_level"),
            best["p"].alias("confidence"),
        )


def predict_missing_levels(records: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on labelled records before ``cutoff`` and predict all others that have a message.

    Output columns are (record_id, true_level, predicted_level, confidence). true_level is set for
    held-out records with a standard level, so that the model's accuracy can be evaluated.
    """
    true_level = when(col("level").isin(*LEVELS), col("level"))
    is_training = true_level.isNotNull() & (col("ts").cast("date") < lit(cutoff))
    model = SeverityModel.learn(records.filter(is_training))
    return model.predict(records.filter(~is_training), true_level.alias("true_level"))


def _hash_features() -> Column:
    template = message_template(col("message"))
    token = first_token(col("message"))
    features = ([template], [token], [token, template])
    return array(
        *(xxhash64(lit(index), *parts) for index, parts in enumerate(features))
    )
