"""Late-delivery risk: learn from finished order lines, score the open ones.

A logistic regression (Spark MLlib) is trained on delivered lines with a
promise; the label is "missed OTIF".  Features are known before delivery:
service level, carrier, warehouse, destination country, customer segment,
weekday of the promised date, lead time from order to promise, quantity,
whether the line is split, and how late the line shipped against its
promised ship date (with a flag when it has not shipped).  Open lines --
promised but not yet delivered -- get the model's probability of missing.
Training and scoring are distributed MLlib stages; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otiflake.operators.facts import Facts
from otiflake.operators.loads import LINE_KEY

CATEGORICAL = ["service_level_code", "carrier_code", "warehouse_code", "dest_country", "customer_segment", "promise_weekday"]
NUMERIC = ["lead_days", "ordered_qty", "shipments", "ship_delay_days", "not_shipped"]


def line_features(facts: Facts, status: DataFrame) -> DataFrame:
    """One row per promised order line with its features, delivery state and label."""
    ship = facts.shipment_lines.select("shipment_id", *LINE_KEY).join(
        facts.shipments.select("shipment_id", "carrier_code", "warehouse_code", "dest_country", "actual_ship_at"),
        "shipment_id",
        "inner",
    )
    per_line = ship.groupBy(*LINE_KEY).agg(
        F.count("*").alias("shipments"),
        F.min("carrier_code").alias("carrier_code"),
        F.min("warehouse_code").alias("warehouse_code"),
        F.min("dest_country").alias("dest_country"),
        F.min(F.to_date("actual_ship_at")).alias("first_ship_date"),
    )
    orders = facts.orders.select("order_id", "service_level_code", "customer_code", "created_date")
    customers = facts.customers.select("customer_code", "customer_segment")
    prom = facts.promises.select(*LINE_KEY, "promised_ship_date")
    rows = (
        status.where(F.col("promised_delivery_date").isNotNull())
        .join(prom, LINE_KEY, "left")
        .join(per_line, LINE_KEY, "left")
        .join(orders, "order_id", "left")
        .join(customers, "customer_code", "left")
    )
    delay = F.datediff(F.col("first_ship_date"), F.col("promised_ship_date"))
    return rows.select(
        *LINE_KEY,
        "promised_delivery_date",
        *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in CATEGORICAL if c != "promise_weekday"],
        F.dayofweek("promised_delivery_date").cast("string").alias("promise_weekday"),
        F.coalesce(F.datediff("promised_delivery_date", "created_date"), F.lit(0)).cast("double").alias("lead_days"),
        F.col("ordered_qty").cast("double").alias("ordered_qty"),
        F.coalesce(F.col("shipments"), F.lit(0)).cast("double").alias("shipments"),
        F.coalesce(delay, F.lit(0)).cast("double").alias("ship_delay_days"),
        F.col("first_ship_date").isNull().cast("double").alias("not_shipped"),
        F.col("actual_delivery_at").isNotNull().alias("delivered"),
        (1 - F.col("is_otif")).cast("double").alias("label"),
    )


def risk_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*[f"{c}_oh" for c in CATEGORICAL], *NUMERIC], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def train_risk_model(features: DataFrame) -> PipelineModel:
    """Fit the pipeline on delivered lines."""
    return risk_pipeline().fit(features.where(F.col("delivered")))


def score_open_lines(model: PipelineModel, features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability of missing OTIF for every promised line not yet delivered."""
    open_lines = features.where(~F.col("delivered"))
    scored = model.transform(open_lines)
    p = vector_to_array("probability")[1]
    return scored.select(
        *LINE_KEY, "promised_delivery_date", "carrier_code", "service_level_code",
        p.alias("miss_probability"), (p >= threshold).alias("predicted_miss"),
    )
