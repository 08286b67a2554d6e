"""Risk that a customer of a workspace does not buy again, learnt from purchase history alone.

The history is cut at earlier dates.  What lies before a cut describes the customer, and
the time after it shows who came back.  The same description at the reporting date is
then scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.functions.parsing import as_of_literal, whole_days_between
from rfmforge.operators.ranking import join_small

PAST_CUTS = 4
CUSTOMER = ["workspace_id", "customer_id"]
# The model's inputs.  ``overdue`` is how long the customer has been away, against their
# usual time between purchases.
SIGNALS = {
    "log_recency": "log1p(recency)",
    "log_frequency": "log1p(frequency)",
    "log_days": "log1p(days)",
    "log_recent_days": "log1p(recent_days)",
    "log_tenure": "log1p(tenure)",
    "log_spend": "log1p(greatest(monetary, 0D))",
    "overdue": "log1p(recency * days / (tenure - recency + 30))",
    "workspace_recency": "log1p(quiet_days)",
    "workspace_activity": "active_share",
}


def purchase_histories(lines: DataFrame, as_of: str, horizon: int, cuts: int = PAST_CUTS) -> DataFrame:
    """Each customer as seen at the reporting date (``cut`` 0) and at ``cuts`` earlier dates, ``horizon`` days apart.

    ``gone`` is 1 where the customer has no line within the horizon after the cut; it
    means nothing for cut 0, because later lines are never read.
    """
    end = as_of_literal(as_of)
    at = F.explode(F.sequence(F.lit(0), F.lit(cuts))).alias("cut")
    seen = lines.where(F.col("transaction_date") < end).select(*CUSTOMER, "transaction_date", "amount", at)
    seen = seen.withColumn("at", end - F.make_dt_interval(F.col("cut") * horizon))
    seen = seen.where(F.col("transaction_date") < F.col("at") + F.make_dt_interval(F.lit(horizon)))
    known = F.col("transaction_date") < F.col("at")
    date = F.when(known, F.col("transaction_date"))
    day = date.cast("date")
    # One row per customer and day first, so that a customer with very many lines is no hot group.
    daily = seen.groupBy(*CUSTOMER, "cut", "at", day.alias("day")).agg(
        F.max(date).alias("last"), F.min(date).alias("first"), F.count_if(known).alias("n"), F.sum(F.when(known, F.col("amount"))).alias("spent"))
    recent = F.col("last") >= F.col("at") - F.make_dt_interval(F.lit(horizon))
    found = daily.groupBy(*CUSTOMER, "cut", "at").agg(
        F.max("last").alias("last"), F.min("first").alias("first"), F.sum("n").alias("frequency"), F.sum("spent").alias("monetary"),
        F.count("day").alias("days"), F.count_if(recent).alias("recent_days"), F.min(F.col("day").isNotNull().cast("int")).alias("gone"))
    return found.where("last is not null").select(
        *CUSTOMER, "cut", whole_days_between("at", "last").alias("recency"), whole_days_between("at", "first").alias("tenure"),
        "frequency", "monetary", "days", "recent_days", F.col("gone").cast("double").alias("gone"))


def with_signals(histories: DataFrame) -> DataFrame:
    """Add the model's inputs, among them how active the whole workspace was before the cut."""
    whole = histories.groupBy("workspace_id", "cut").agg(
        F.min("recency").alias("quiet_days"), F.avg((F.col("recent_days") > 0).cast("double")).alias("active_share"))
    return join_small(histories, whole, ["workspace_id", "cut"]).withColumns({name: F.expr(signal) for name, signal in SIGNALS.items()})


def fit_churn_model(past: DataFrame) -> PipelineModel:
    """Logistic regression on the histories at past cuts."""
    signals = VectorAssembler(inputCols=list(SIGNALS), outputCol="raw_signals")
    scaled = StandardScaler(inputCol="raw_signals", outputCol="signals", withMean=True)
    return Pipeline(stages=[signals, scaled, LogisticRegression(featuresCol="signals", labelCol="gone", regParam=0.01)]).fit(past)


def score_churn(model: PipelineModel, current: DataFrame) -> DataFrame:
    """``churn_risk`` of each customer from a fitted or saved model."""
    risk = vector_to_array("probability")[1].alias("churn_risk")
    return model.transform(current).select(*CUSTOMER, "recency", "frequency", "monetary", risk)
