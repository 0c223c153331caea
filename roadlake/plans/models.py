"""Learned models over the feeds, trained and applied with Spark MLlib.

MLlib fits trees from distributed histogram aggregates and k-means with parallel
initialisation, so training reads the whole tables without gathering them anywhere.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.feeds import WEATHER
from roadlake.functions.geo import haversine_km
from roadlake.functions.time import seconds_between
from roadlake.operators import journeys as J
from roadlake.operators.records import feed_records
from roadlake.session import configure
from roadlake.sources.tables import Tables

WEATHER_FEATURES = ["temperature", "precipitation", "wind_speed", "humidity"]
CONDITIONS = ["sunny", "cloudy", "rain"]


def weather_training_rows(weather: DataFrame) -> DataFrame:
    """Weather records with a clean label and all four readings present and not NaN."""
    label = F.lower(F.trim(F.col("weather_condition")))
    rows = weather.filter(F.col("id").isNotNull()).select("id", label.alias("label"), *WEATHER_FEATURES)
    ok = F.col("label").isin(*CONDITIONS)
    for c in WEATHER_FEATURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return rows.filter(ok).withColumn("humidity", F.col("humidity").cast("double"))


def held_out(ids) -> "F.Column":
    """Test rows: ids whose last character is 'e' or 'f'."""
    return F.substring(ids, -1, 1).isin("e", "f")


def weather_condition_classifier(spark: SparkSession, tables_dir: str, trees: int = 40) -> DataFrame:
    """Predict the reported weather condition from temperature, precipitation, wind speed
    and humidity with a random forest; returns the predictions for the held-out rows."""
    configure(spark)
    weather = feed_records(Tables(tables_dir).messages().read(spark), WEATHER, distinct_values=True)
    rows = weather_training_rows(weather)
    train, test = rows.filter(~held_out(F.col("id"))), rows.filter(held_out(F.col("id")))
    indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc")
    model = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=WEATHER_FEATURES, outputCol="features"),
        RandomForestClassifier(labelCol="label_index", featuresCol="features", numTrees=trees, maxDepth=8,
                               seed=11),
    ]).fit(train)
    labels = model.stages[0].labels
    scored = model.transform(test)
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    return named.select("id", "label", "predicted")


def position_clusters(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    """Group observation positions into ``k`` clusters of nearby locations (k-means).

    Longitudes are scaled by the cosine of the mean latitude, so distances in the
    clustered space are roughly equal in every direction.  One row per cluster with its
    center and member count.
    """
    configure(spark)
    obs = Tables(tables_dir).read(spark, "observations")
    points = obs.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                        & ~F.isnan("lat") & ~F.isnan("lon")
                        & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    mean_lat = points.agg(F.avg("lat")).first()[0] or 0.0
    scale = math.cos(math.radians(mean_lat))
    features = VectorAssembler(inputCols=["lat", "x"], outputCol="features").transform(
        points.withColumn("x", F.col("lon") * scale))
    model = KMeans(k=k, seed=5, featuresCol="features", predictionCol="cluster").fit(features)
    assigned = model.transform(features)
    return assigned.groupBy("cluster").agg(
        F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon"), F.count(F.lit(1)).alias("members"),
        F.countDistinct("device_id").alias("devices")).select(
        F.col("cluster").cast("int").alias("cluster"), "center_lat", "center_lon", "members", "devices")


ETA_FEATURES = ["remaining_km", "elapsed_s", "covered_km", "pace_kmh", "naive_eta_s", "dlat_left", "dlon_left"]


def eta_rows(deltas: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per rebuilt step before arrival with features and, for journeys that
    arrive, the seconds left until arrival (the label)."""
    positioned = J.with_clock_and_position(J.planned_steps(deltas, plans))
    arrivals = J.arrival_times(deltas, plans).filter("arrived").select("device_id", "arrival_seq", "arrival_time")
    rows = positioned.join(arrivals, "device_id").filter(F.col("seq") < F.col("arrival_seq"))
    rows = rows.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("timestamp").isNotNull())
    remaining = haversine_km(F.col("lat"), F.col("lon"), F.col("dest_lat"), F.col("dest_lon"))
    covered = haversine_km(F.col("origin_lat"), F.col("origin_lon"), F.col("lat"), F.col("lon"))
    elapsed = seconds_between("timestamp", "start_at")
    pace = F.when(elapsed > 0, covered / elapsed * 3600)
    return rows.select(
        "device_id", "seq", remaining.alias("remaining_km"), elapsed.alias("elapsed_s"),
        covered.alias("covered_km"), F.coalesce(pace, F.lit(0.0)).alias("pace_kmh"),
        F.coalesce(F.when(pace > 0, remaining / pace * 3600), F.lit(-1.0)).alias("naive_eta_s"),
        (F.col("dest_lat") - F.col("lat")).alias("dlat_left"), (F.col("dest_lon") - F.col("lon")).alias("dlon_left"),
        seconds_between("arrival_time", "timestamp").alias("seconds_left"))


def arrival_eta_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn seconds left until arrival at any step of a rebuilt journey (gradient-boosted
    trees); returns predictions for the steps of held-out devices (those whose id digest
    ends in 'e' or 'f'), next to the truth."""
    configure(spark)
    tables = Tables(tables_dir)
    # Boosting passes over the rows many times: materialise them once in the shared
    # checkpoint folder instead of rebuilding the journeys on every pass.
    rows = eta_rows(tables.read(spark, "journey_deltas"), tables.read(spark, "journey_plans")).checkpoint()
    test_devices = F.substring(F.md5("device_id"), -1, 1).isin("e", "f")
    assembler = VectorAssembler(inputCols=ETA_FEATURES, outputCol="features", handleInvalid="skip")
    model = Pipeline(stages=[assembler, GBTRegressor(labelCol="seconds_left", featuresCol="features", maxIter=25,
                                                     maxDepth=5, seed=3)]).fit(rows.filter(~test_devices))
    scored = model.transform(rows.filter(test_devices))
    return scored.select("device_id", "seq", "seconds_left", F.col("prediction").alias("predicted_s"),
                         F.abs(F.col("prediction") - F.col("seconds_left")).alias("abs_error_s"))
