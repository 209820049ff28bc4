"""How likely a session is to end in an order, from what is known when it starts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.bounds import Bound, as_timestamp

SID = "website_session_id"
TRAITS = ["source", "campaign", "device", "referrer", "hour"]


def _traits(sessions: DataFrame) -> DataFrame:
    """Traits of a session as text, in one spelling; a missing value is a value too."""
    tidy = lambda c: F.coalesce(F.lower(F.trim(c)), F.lit("(none)"))
    return sessions.select(
        SID,
        "created_at",
        tidy("utm_source").alias("source"),
        tidy("utm_campaign").alias("campaign"),
        tidy("device_type").alias("device"),
        tidy(F.substring_index(F.substring_index("http_referer", "://", -1), "/", 1)).alias("referrer"),
        F.hour("created_at").cast("string").alias("hour"),
    )


def order_likelihood(sessions: DataFrame, orders: DataFrame, split: Bound = "2012-12-01 00:00:00") -> DataFrame:
    """Probability of an order for every session that starts at ``split`` or
    later, by a logistic regression on the sessions before it.

    The regression sees one weighted row for each combination of traits and
    outcome, however many sessions there are.  Traits are hashed, so values
    never seen before are scored like any other.
    """
    traits = _traits(sessions)
    ordering = orders.select(SID).distinct().withColumn("_orders", F.lit(1.0))
    hasher = FeatureHasher(inputCols=TRAITS, outputCol="features", numFeatures=1 << 14)
    known = (
        traits.where(F.col("created_at") < as_timestamp(split))
        .join(ordering, SID, "left")
        .groupBy(*TRAITS, F.coalesce("_orders", F.lit(0.0)).alias("label"))
        .agg(F.count(F.lit(1)).cast("double").alias("sessions"))
    )
    scored = traits.where(F.col("created_at") >= as_timestamp(split))
    if known.isEmpty():
        return scored.select(SID, F.lit(0.5).alias("order_probability"))
    model = LogisticRegression(weightCol="sessions", regParam=1e-4).fit(hasher.transform(known))
    # The training summary holds the session, which can't be sent to tasks once any job has used an Observation.
    model._java_obj.setSummary(sessions.sparkSession._jvm.scala.Option.empty())
    probability = vector_to_array("probability")[1].alias("order_probability")
    return model.transform(hasher.transform(scored)).select(SID, probability)
