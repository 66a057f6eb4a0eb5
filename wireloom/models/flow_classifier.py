"""Score individual flows by how likely they are to come from an abnormal host.

The model is logistic regression on hashed flow features. Both endpoints are excluded to avoid label leakage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.functions.times import minute_of_day, seconds_between
from wireloom.workspace import checkpoint_and_aggregate

_CATEGORICAL_COLUMNS = (
    "flow_type",
    "application",
    "to_port",
    "ip_protocol",
    "flow_action",
    "session_end",
)
_NUM_HASHED_FEATURES = 2**13
_MAX_ITERATIONS = 20


def _log2_bucket(value: Column) -> Column:
    return F.floor(F.log2(F.greatest(value, F.lit(0.5))))


def _categorical_features() -> dict[str, Column]:
    """Build categorical feature columns. Byte counts and duration use log2 buckets; null is its own category."""
    features = {
        **{name: F.col(name) for name in _CATEGORICAL_COLUMNS},
        "sent": _log2_bucket(F.col("byte_send")),
        "received": _log2_bucket(F.col("byte_receive")),
        "duration": _log2_bucket(seconds_between("start_time", "receive_time")),
        "half_hour": F.floor(minute_of_day("start_time") / 30),
    }
    return {
        f"trait_{name}": F.coalesce(value.cast("string"), F.lit(""))
        for name, value in features.items()
    }


def fit_flow_model(flows: DataFrame, label: str) -> PipelineModel | None:
    """Fit a model for the boolean ``label`` column, or return ``None`` if there are no flows.

    Duplicate examples are collapsed into one row weighted by their count.
    """
    features = _categorical_features()
    examples, example_count = checkpoint_and_aggregate(
        flows.withColumns(features)
        .groupBy(*features, F.col(label).cast("double").alias("label"))
        .count(),
        F.count("*"),
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.01, maxIter=_MAX_ITERATIONS
    )
    return (
        Pipeline(stages=[hasher, regression]).fit(examples) if example_count else None
    )


def score_flows(model: PipelineModel | None, flows: DataFrame) -> DataFrame:
    """Add ``score``, the positive-class probability, or 0.5 if ``model`` is ``None``."""
    if model is None:
        return flows.withColumn("score", F.lit(0.5))
    scored = model.transform(flows.withColumns(_categorical_features()))
    return scored.select(
        *flows.columns, vector_to_array("probability")[1].alias("score")
    )
