"""Published messages decode back to exactly the records they were made from."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadlake.feeds import FEEDS, VEHICLE
from roadlake.functions.decode import decode_records
from roadlake.operators import records
from roadlake.plans import ingestion, journeys, producer
from tests.compare import spark_rows


def _as_landed(df):
    """Records with location written the way decoding reads it back: JSON text."""
    if "location" in df.columns and dict(df.dtypes)["location"] != "string":
        df = df.withColumn("location", F.to_json("location"))
    return df


def test_publish_observations_round_trip(spark, tables_dir):
    published = producer.publish_observations(spark, tables_dir)
    obs = spark.read.parquet(f"{tables_dir}/observations.parquet")
    assert published.count() == 5 * obs.count()
    for name, feed in FEEDS.items():
        got = decode_records(published.filter(F.col("topic") == feed.topic), feed.schema)
        projected = _as_landed(records.to_feed(obs, feed))
        # A feed without a position (GPS) decodes with a NULL location.
        want = projected.select(*[F.col(f.name) if f.name in projected.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                  for f in feed.schema.fields])
        assert spark_rows(got) == spark_rows(want), name
    keys = published.select(F.col("key").cast("string").alias("k"),
                            F.from_json(F.col("value").cast("string"), "id STRING")["id"].alias("id"))
    assert keys.filter(~F.col("k").eqNullSafe(F.col("id"))).count() == 0


def test_republished_feed_decodes_to_the_landed_rows(spark, tables_dir):
    messages = producer.republish_landed_feed(spark, tables_dir)
    landed = ingestion.ingest_vehicle_feed(spark, tables_dir).filter(F.col("id").isNotNull())
    back = decode_records(messages, VEHICLE.schema)
    assert spark_rows(back) == spark_rows(landed)


def test_rebuilt_journeys_publish_only_steps_before_arrival(spark, tables_dir):
    messages = journeys.publish_rebuilt_journeys(spark, tables_dir)
    steps = journeys.rebuild_journeys(spark, tables_dir)
    back = decode_records(messages, VEHICLE.schema).select("device_id", "timestamp", "location", "speed", "make")
    want = steps.select("device_id", "timestamp", F.to_json("location").alias("location"),
                        F.lit(None).cast("double").alias("speed"), F.lit(None).cast("string").alias("make"))
    assert spark_rows(back) == spark_rows(want)


def test_streamed_publishing_matches_batch_with_a_commit_log_per_topic(spark, tables_dir, scratch):
    import os

    from roadlake.sources.transport import FileTransport, read_topics
    from roadlake.streaming.ingest import await_all

    obs = spark.read.parquet(f"{tables_dir}/observations.parquet")
    stream = (spark.readStream.schema(obs.schema).option("pathGlobFilter", "observations.parquet")
              .parquet(tables_dir))
    registry = spark.read.parquet(f"{tables_dir}/feed_registry.parquet")
    transport = FileTransport(f"{scratch}/topics")
    topics = [f.topic for f in FEEDS.values()]
    await_all(transport.publish_stream(producer.observation_messages_by_feed(stream, registry),
                                       f"{scratch}/checkpoints", topics, {"availableNow": True}))
    for topic in topics:
        assert os.path.isdir(os.path.join(transport.topic_path(topic), "_spark_metadata")), topic
    streamed = read_topics(spark, transport, topics).select("key", "value", "topic")
    batch = producer.observation_messages(obs, registry)
    assert spark_rows(streamed) == spark_rows(batch)
