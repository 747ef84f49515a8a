"""Models of delay: weather regression, delay prediction and late-arrival scoring.

Training runs on Spark: the regression sums its normal equations in one
aggregation pass (a small square matrix reaches the driver), and the
predictor and classifier are Spark ML pipelines.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import broadcast_if_small

REFERENCE_WEATHER = "sky is clear"


def weather_regression(fact: DataFrame, reference: str = REFERENCE_WEATHER) -> tuple[list[str], list[float]]:
    """Ordinary least squares of delay on temperature, humidity and weather indicators.

    Terms: intercept, Temperature, Humidity and one 0/1 indicator per
    weather text other than the reference ('sky is clear', or the
    alphabetically first text when it is absent). Rows need all three
    readings. X'X and X'y are summed in one pass; the solve is on a matrix
    with one row per term.
    """
    rows = fact.where(
        F.col("Temperature").isNotNull() & F.col("Humidity").isNotNull() & F.col("Weather").isNotNull()
    )
    texts = sorted(r[0] for r in rows.select("Weather").distinct().collect())
    if not texts:
        return [], []
    ref = reference if reference in texts else texts[0]
    names = ["intercept", "Temperature", "Humidity"] + [f"Weather={t}" for t in texts if t != ref]
    cols = [F.lit(1.0), F.col("Temperature"), F.col("Humidity").cast("double")] + [
        F.when(F.col("Weather") == t, 1.0).otherwise(0.0) for t in texts if t != ref
    ]
    y = F.col("DelaySeconds").cast("double")
    k = len(cols)
    sums = []
    for i in range(k):
        for j in range(i, k):
            sums.append(F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}"))
        sums.append(F.sum(cols[i] * y).alias(f"xy_{i}"))
    r = rows.agg(*sums).first()
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"] or 0.0
        xty[i] = r[f"xy_{i}"] or 0.0
    coef = np.linalg.solve(xtx, xty)
    return names, [float(c) for c in coef]


# ---------------------------------------------------------------- prediction

CATEGORICAL = ["Weather", "_dow", "_hour"]
NUMERIC = ["_line_rate", "_stop_rate", "_line_hour_rate"]

# Columns of the fact that the models and their rates are made of.
FACT_COLUMNS = [
    "RecordDateTime", "DayOfWeek", "BusLineId", "BusStopId", "DelaySeconds", "Weather", "Humidity", "Temperature"
]

# Weight (in reports) of the line rate when a stop's own rate is smoothed toward it.
SMOOTHING = 20.0


def model_features(fact: DataFrame, temp_fill: float = 0.0, hum_fill: float = 0.0) -> DataFrame:
    """Columns the models read: weekday, hour, weather and readings."""
    hour = F.hour("RecordDateTime")
    return fact.withColumns(
        {
            "_dow": F.coalesce(F.col("DayOfWeek"), F.lit(0)).cast("string"),
            "_hour": F.coalesce(hour, F.lit(-1)).cast("string"),
            "Weather": F.coalesce(F.col("Weather"), F.lit("(none)")),
            "_temp": F.coalesce(F.col("Temperature"), F.lit(temp_fill)),
            "_hum": F.coalesce(F.col("Humidity").cast("double"), F.lit(hum_fill)),
        }
    )


def target_rates(train: DataFrame, target) -> dict[str, DataFrame]:
    """Training means of ``target`` per line, per line and hour, and per stop.

    The stop and line-hour means are smoothed toward their line's mean
    with :data:`SMOOTHING` reports of weight, so a rarely seen stop gets
    its line's rate. All are aggregates of the training rows.
    """
    rows = train.withColumn("_y", target.cast("double")).withColumn("_h", F.hour("RecordDateTime"))
    line = rows.groupBy("BusLineId").agg(F.avg("_y").alias("_line_rate"))

    def smoothed(keys, name):
        per = rows.groupBy("BusLineId", *keys).agg(F.sum("_y").alias("_s"), F.count(F.lit(1)).alias("_n"))
        per = per.join(line, "BusLineId")
        rate = (F.col("_s") + SMOOTHING * F.col("_line_rate")) / (F.col("_n") + SMOOTHING)
        return per.select("BusLineId", *keys, rate.alias(name))

    return {
        "line": line,
        "stop": smoothed(["BusStopId"], "_stop_rate"),
        "line_hour": smoothed(["_h"], "_line_hour_rate"),
        "overall": rows.agg(F.avg("_y").alias("_overall")),
    }


def with_rates(df: DataFrame, rates: dict[str, DataFrame]) -> DataFrame:
    """Attach the training rates; unseen lines, stops or hours fall back to the line or overall rate.

    Rates are one row per line, stop or line and hour: they are broadcast after
    a check of their size, so the many passes of a fit do not shuffle reports.
    """
    overall = rates["overall"].first()[0] or 0.0
    out = df.withColumn("_h", F.hour("RecordDateTime"))
    out = out.join(F.broadcast(rates["line"]), "BusLineId", "left")
    out = out.join(broadcast_if_small(rates["stop"]), ["BusLineId", "BusStopId"], "left")
    out = out.join(broadcast_if_small(rates["line_hour"]), ["BusLineId", "_h"], "left")
    line_rate = F.coalesce(F.col("_line_rate"), F.lit(overall))
    return out.withColumns(
        {
            "_line_rate": line_rate,
            "_stop_rate": F.coalesce(F.col("_stop_rate"), line_rate),
            "_line_hour_rate": F.coalesce(F.col("_line_hour_rate"), line_rate),
        }
    )


def _encoder_stages():
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    return [*indexers, encoder, assembler]


def fit_delay_model(train: DataFrame) -> PipelineModel:
    """Robust (Huber) linear model of delay on rates, weekday, hour, weather and readings."""
    reg = LinearRegression(
        featuresCol="features", labelCol="_label", predictionCol="PredictedDelay",
        loss="huber", regParam=0.01, maxIter=100,
    )
    data = train.withColumn("_label", F.col("DelaySeconds").cast("double"))
    return Pipeline(stages=[*_encoder_stages(), reg]).fit(data)


# Weight of the classifier's penalty in reports: it fades as more reports speak for the terms.
PENALTY_REPORTS = 10_000


def fit_late_classifier(train: DataFrame, late_s: int = 300) -> PipelineModel:
    """Logistic model of P(delay > late_s) on the same features.

    With few reports, a stronger penalty keeps chance differences between
    weekdays, hours and weather from outweighing the rates.
    """
    penalty = max(0.1, PENALTY_REPORTS / max(train.count(), 1))
    clf = LogisticRegression(
        featuresCol="features", labelCol="_label", probabilityCol="_prob", regParam=penalty, maxIter=100
    )
    data = train.withColumn("_label", (F.col("DelaySeconds") > late_s).cast("double"))
    return Pipeline(stages=[*_encoder_stages(), clf]).fit(data)


def positive_probability(col: str = "_prob"):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))[1]
