"""Jobs that fit models of delay on the production fact and save them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import times
from kerbside.operators import learning
from kerbside.plans import model
from kerbside.plans.warehouse import Warehouse, materialize

SPLIT = dt.datetime(2028, 5, 1)


def _split(fact: DataFrame, split: dt.datetime = SPLIT):
    cut = times.ntz_literal(split)
    return fact.where(F.col("RecordDateTime") < cut), fact.where(F.col("RecordDateTime") >= cut)


def weather_impact_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares effect of temperature, humidity and weather description on delay."""
    fact = materialize(model.fact_rows(spark, data_dir).select("DelaySeconds", "Temperature", "Humidity", "Weather"))
    names, coef = learning.weather_regression(fact)
    return spark.createDataFrame(list(zip(names, coef)), "term string, coefficient double")


def _prepared(spark, data_dir, target):
    train, test = _split(model.fact_rows(spark, data_dir).select("RecordId", *learning.FACT_COLUMNS))
    # Fitting reads the training rows many times, scoring reads the others once.
    train = materialize(train.drop("RecordId"))
    means = train.agg(F.avg("Temperature"), F.avg("Humidity")).first()
    fill = {"temp_fill": float(means[0] or 0.0), "hum_fill": float(means[1] or 0.0)}
    rates = {k: materialize(v) for k, v in learning.target_rates(train, target).items()}
    prepare = lambda df: learning.with_rates(learning.model_features(df, **fill), rates)
    return prepare(train), prepare(test), rates


def _save_rates(wh: Warehouse, name: str, rates: dict) -> None:
    for part, df in rates.items():
        wh.write(df, f"models/{name}_rates_{part}")


def delay_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delay of reports from May 2028 on, from a model fitted on earlier months.

    Saved: the fitted pipeline and the training rates it reads.
    """
    wh = Warehouse.for_session(spark)
    train, test, rates = _prepared(spark, data_dir, F.col("DelaySeconds"))
    fitted = learning.fit_delay_model(train)
    fitted.write().overwrite().save(wh.path("models/delay_prediction"))
    _save_rates(wh, "delay_prediction", rates)
    scored = fitted.transform(test)
    return scored.select("RecordId", "RecordDateTime", "BusLineId", "BusStopId", "DelaySeconds", "PredictedDelay")


def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that reports from May 2028 on arrive over five minutes late.

    Saved: the fitted pipeline and the training rates it reads.
    """
    wh = Warehouse.for_session(spark)
    train, test, rates = _prepared(spark, data_dir, F.col("DelaySeconds") > 300)
    fitted = learning.fit_late_classifier(train)
    fitted.write().overwrite().save(wh.path("models/late_arrival"))
    _save_rates(wh, "late_arrival", rates)
    scored = fitted.transform(test)
    return scored.select(
        "RecordId", "RecordDateTime", "BusLineId",
        (F.col("DelaySeconds") > 300).alias("Late"),
        learning.positive_probability().alias("Score"),
    )
