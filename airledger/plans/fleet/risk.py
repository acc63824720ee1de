"""Late-arrival risk model based on a flight's schedule and its aircraft's previous leg."""

import logging
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, expr, lit, trunc

from airledger.functions.dates import date_literal
from airledger.functions.measures import FLOWN, LATE_MINUTES
from airledger.session import materialize
from airledger.sources.tables import read_table
from airledger.warehouse.legs import flown_legs, with_previous_leg
from airledger.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# All features are categorical, so null and unseen values contribute nothing and need no handling.
_OVERRUN = "previous.arr_delay - (int(sched_dep_time) - previous.sched_arr_time)"
_FEATURES = {
    "inbound": f"""CASE
        WHEN previous IS NULL THEN 'none'
        WHEN previous.dest_airport_id <> origin_airport_id THEN 'elsewhere'
        WHEN {_OVERRUN} IS NOT NULL THEN string(least(greatest(floor(({_OVERRUN}) / 5), -9), 4))
    END""",
    "inbound_delay": """CASE WHEN previous.arr_delay IS NOT NULL
        THEN least(greatest(floor(previous.arr_delay / 20), -1), 6) END""",
    "hour": "sched_dep_time div 120",
    "month": "month(flight_date)",
    "carrier": "carrier_id",
    "origin": "origin_airport_id",
}

# Strength of the L2 prior that shrinks each weight toward zero, as an equivalent flight count.
_PRIOR_STRENGTH = 5.0


def build_risk_examples(flights: DataFrame) -> DataFrame:
    """Return flight_key, flight_date, is_late and the features for flights with a known arrival.

    To avoid leakage, features never use the flight's own outcome, and only use legs scheduled
    strictly before it.
    """
    legs = flown_legs(flights, "carrier_id", "sched_arr_time", "arr_delay")
    legs_without_tail = flights.filter(f"tail_number IS NULL AND {FLOWN}").select(
        legs.columns
    )
    lag_columns = (
        "flight_date",
        "sched_dep_time",
        "sched_arr_time",
        "dest_airport_id",
        "arr_delay",
    )
    is_earlier = "previous.flight_date = flight_date AND previous.sched_dep_time < sched_dep_time"
    return (
        with_previous_leg(legs, *lag_columns)
        .withColumn("previous", expr(f"if({is_earlier}, previous, NULL)"))
        .unionByName(legs_without_tail, allowMissingColumns=True)
        .filter("arr_delay IS NOT NULL")
        .selectExpr(
            "flight_key",
            "flight_date",
            f"arr_delay >= {LATE_MINUTES} AS is_late",
            *(f"string({sql}) AS {name}" for name, sql in _FEATURES.items()),
        )
    )


def train_risk_model(examples: DataFrame, model_path: str) -> float | None:
    """Fit a logistic regression, save it to a new `model_path`, and return the late-arrival rate.

    Identical examples are aggregated into weighted rows first, so each optimizer pass scales with
    the number of feature combinations, which plateaus, rather than the number of flights.
    """
    weighted_examples = materialize(
        examples.groupBy(col("is_late").cast("double"), *_FEATURES).count()
    )
    flight_count, late_count = weighted_examples.agg(
        F.sum("count"), F.sum(col("count") * col("is_late"))
    ).first()
    # One pseudo-example per class keeps the fit defined on any training set, even an empty one.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS is_late", "1L AS count"
    )
    regression = LogisticRegression(
        labelCol="is_late",
        weightCol="count",
        regParam=_PRIOR_STRENGTH / ((flight_count or 0) + 2),
        standardization=False,
        maxIter=20,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 15
    )
    model = Pipeline(stages=[hasher, regression]).fit(
        weighted_examples.unionByName(pseudo_examples, allowMissingColumns=True)
    )
    model.save(model_path)
    return late_count / flight_count if flight_count else None


def score_risk(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict each example's late_probability with the saved model."""
    predictions = PipelineModel.load(model_path).transform(examples)
    probability = vector_to_array(col("probability"))[1].alias("late_probability")
    return predictions.select("flight_key", "is_late", probability)


def late_arrival_risk_model(
    spark: SparkSession,
    data_dir: str,
    scored_months: int = 6,
    target: str | None = None,
) -> DataFrame:
    """Train and save a model with the last `scored_months` held out, then score those months.

    The model's mean squared error is logged and stored in late_risk_error, along with that of a
    baseline that always predicts the training set's late-arrival rate.
    """
    warehouse = Warehouse(spark, target)
    flights = read_table(spark, data_dir, "fact_flight")
    holdout_start = add_months(trunc(F.max("flight_date"), "month"), 1 - scored_months)
    is_holdout = col("flight_date") >= date_literal(
        flights.agg(holdout_start).first()[0]
    )

    model_path = f"{warehouse.path}/late_risk_models/{uuid.uuid4().hex}"
    late_rate = train_risk_model(
        build_risk_examples(flights.filter(~is_holdout)), model_path
    )
    scores = score_risk(build_risk_examples(flights.filter(is_holdout)), model_path)
    scores = warehouse.table("late_risk").replace(scores, {"model": model_path})

    label = col("is_late").cast("double")
    metrics = scores.agg(
        count("*").alias("scored_flights"),
        avg((col("late_probability") - label) ** 2).alias("model_error"),
        avg((lit(late_rate).cast("double") - label) ** 2).alias("baseline_error"),
    )
    log.info("%s", warehouse.table("late_risk_error").replace(metrics).first().asDict())
    return scores
