"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from roadlake.plans import analytics, curation, delivery, incidents, ingestion, journeys, messages, producer, streams, trips
from tests.compare import assert_same

CASES = {
    "json_decode": (messages.json_decode, messages.JSON_DECODE_SQL),
    "payload_text": (messages.payload_text, messages.PAYLOAD_TEXT_SQL),
    "location_unpack": (messages.location_unpack, messages.LOCATION_UNPACK_SQL),
    "malformed_message_quarantine": (messages.malformed_message_quarantine, messages.MALFORMED_MESSAGE_QUARANTINE_SQL),
    "timestamp_form_report": (messages.timestamp_form_report, messages.TIMESTAMP_FORM_REPORT_SQL),
    "unknown_field_report": (messages.unknown_field_report, messages.UNKNOWN_FIELD_REPORT_SQL),
    "device_id_variants": (messages.device_id_variants, messages.DEVICE_ID_VARIANTS_SQL),
    "offset_gap_report": (messages.offset_gap_report, messages.OFFSET_GAP_REPORT_SQL),
    "message_size_stats": (messages.message_size_stats, messages.MESSAGE_SIZE_STATS_SQL),
    "late_message_report": (messages.late_message_report, messages.LATE_MESSAGE_REPORT_SQL),
    "watermark_window_drops": (messages.watermark_window_drops, messages.WATERMARK_WINDOW_DROPS_SQL),
    "ingest_vehicle_feed": (ingestion.ingest_vehicle_feed, ingestion.INGEST_VEHICLE_FEED_SQL),
    "ingest_gps_feed": (ingestion.ingest_gps_feed, ingestion.INGEST_GPS_FEED_SQL),
    "ingest_traffic_feed": (ingestion.ingest_traffic_feed, ingestion.INGEST_TRAFFIC_FEED_SQL),
    "ingest_weather_feed": (ingestion.ingest_weather_feed, ingestion.INGEST_WEATHER_FEED_SQL),
    "ingest_emergency_feed": (ingestion.ingest_emergency_feed, ingestion.INGEST_EMERGENCY_FEED_SQL),
    "ingest_all_feeds": (ingestion.ingest_all_feeds, ingestion.INGEST_ALL_FEEDS_SQL),
    "ingest_restart_resume": (ingestion.ingest_restart_resume, ingestion.INGEST_RESTART_RESUME_SQL),
    "ingest_batch_backfill": (ingestion.ingest_batch_backfill, ingestion.INGEST_BATCH_BACKFILL_SQL),
    "land_feed_by_day": (ingestion.land_feed_by_day, ingestion.LAND_FEED_BY_DAY_SQL),
    "feed_alias": (ingestion.feed_alias, ingestion.INGEST_VEHICLE_FEED_SQL),
    "event_watermark": (ingestion.event_watermark, ingestion.EVENT_WATERMARK_SQL),
    "delivery_audit": (delivery.delivery_audit, delivery.DELIVERY_AUDIT_SQL),
    "missing_messages": (delivery.missing_messages, delivery.MISSING_MESSAGES_SQL),
    "unlogged_messages": (delivery.unlogged_messages, delivery.UNLOGGED_MESSAGES_SQL),
    "redelivery_report": (delivery.redelivery_report, delivery.REDELIVERY_REPORT_SQL),
    "running_clock": (journeys.running_clock, journeys.RUNNING_CLOCK_SQL),
    "running_position": (journeys.running_position, journeys.RUNNING_POSITION_SQL),
    "until_arrival": (journeys.until_arrival, journeys.UNTIL_ARRIVAL_SQL),
    "rebuild_journeys": (journeys.rebuild_journeys, journeys.REBUILD_JOURNEYS_SQL),
    "arrival_times": (journeys.arrival_times, journeys.ARRIVAL_TIMES_SQL),
    "journey_summary": (journeys.journey_summary, journeys.JOURNEY_SUMMARY_SQL),
    "journey_distance": (journeys.journey_distance, journeys.JOURNEY_DISTANCE_SQL),
    "step_speeds": (journeys.step_speeds, journeys.STEP_SPEEDS_SQL),
    "clock_anomalies": (journeys.clock_anomalies, journeys.CLOCK_ANOMALIES_SQL),
    "journey_plan_check": (journeys.journey_plan_check, journeys.JOURNEY_PLAN_CHECK_SQL),
    "record_id": (producer.record_id, producer.RECORD_ID_SQL),
    "location_pack": (producer.location_pack, producer.LOCATION_PACK_SQL),
    "vehicle_records": (producer.vehicle_records, producer.VEHICLE_RECORDS_SQL),
    "gps_records": (producer.gps_records, producer.GPS_RECORDS_SQL),
    "traffic_records": (producer.traffic_records, producer.TRAFFIC_RECORDS_SQL),
    "weather_records": (producer.weather_records, producer.WEATHER_RECORDS_SQL),
    "emergency_records": (producer.emergency_records, producer.EMERGENCY_RECORDS_SQL),
    "observations_validation": (producer.observations_validation, producer.OBSERVATIONS_VALIDATION_SQL),
    "duplicate_ticks": (producer.duplicate_ticks, producer.DUPLICATE_TICKS_SQL),
    "speed_stats_per_device_day": (analytics.speed_stats_per_device_day, analytics.SPEED_STATS_PER_DEVICE_DAY_SQL),
    "gps_vehicle_speed_gap": (analytics.gps_vehicle_speed_gap, analytics.GPS_VEHICLE_SPEED_GAP_SQL),
    "incident_counts_rollup": (analytics.incident_counts_rollup, analytics.INCIDENT_COUNTS_ROLLUP_SQL),
    "incident_lifecycle": (analytics.incident_lifecycle, analytics.INCIDENT_LIFECYCLE_SQL),
    "air_quality_grid_hourly": (analytics.air_quality_grid_hourly, analytics.AIR_QUALITY_GRID_HOURLY_SQL),
    "top_devices_by_records": (analytics.top_devices_by_records, analytics.TOP_DEVICES_BY_RECORDS_SQL),
    "ingest_latency_stats": (analytics.ingest_latency_stats, analytics.INGEST_LATENCY_STATS_SQL),
    "heavy_hitter_devices": (analytics.heavy_hitter_devices, analytics.HEAVY_HITTER_DEVICES_SQL),
    "camera_activity": (analytics.camera_activity, analytics.CAMERA_ACTIVITY_SQL),
    "speed_outliers": (analytics.speed_outliers, analytics.SPEED_OUTLIERS_SQL),
    "fleet_mix_daily": (analytics.fleet_mix_daily, analytics.FLEET_MIX_DAILY_SQL),
    "device_inventory": (analytics.device_inventory, analytics.DEVICE_INVENTORY_SQL),
    "device_sessions": (analytics.device_sessions, analytics.DEVICE_SESSIONS_SQL),
    "device_idle_periods": (analytics.device_idle_periods, analytics.DEVICE_IDLE_PERIODS_SQL),
    "sliding_weather_stats": (analytics.sliding_weather_stats, analytics.SLIDING_WEATHER_STATS_SQL),
    "tick_reassembly": (analytics.tick_reassembly, analytics.TICK_REASSEMBLY_SQL),
    "device_feed_coverage": (analytics.device_feed_coverage, analytics.DEVICE_FEED_COVERAGE_SQL),
    "weather_asof_vehicle": (analytics.weather_asof_vehicle, analytics.WEATHER_ASOF_VEHICLE_SQL),
    "speed_profile_by_hour": (analytics.speed_profile_by_hour, analytics.SPEED_PROFILE_BY_HOUR_SQL),
    "incident_hotspots": (analytics.incident_hotspots, analytics.INCIDENT_HOTSPOTS_SQL),
    "incident_response_times": (analytics.incident_response_times, analytics.INCIDENT_RESPONSE_TIMES_SQL),
    "curate_all_feeds": (curation.curate_all_feeds, curation.CURATE_ALL_FEEDS_SQL),
    "minute_tracks": (trips.minute_tracks, trips.MINUTE_TRACKS_SQL),
    "fleet_utilisation_daily": (trips.fleet_utilisation_daily, trips.FLEET_UTILISATION_DAILY_SQL),
    "trip_flows": (trips.trip_flows, trips.TRIP_FLOWS_SQL),
    "link_incident_reports": (incidents.link_incident_reports, incidents.LINK_INCIDENT_REPORTS_SQL),
    "vehicles_near_incidents": (incidents.vehicles_near_incidents, incidents.VEHICLES_NEAR_INCIDENTS_SQL),
    "windowed_feed_counts": (streams.windowed_feed_counts, streams.WINDOWED_FEED_COUNTS_SQL),
    "device_latest_state": (streams.device_latest_state, streams.DEVICE_LATEST_STATE_SQL),
    "incident_status_upsert": (streams.incident_status_upsert, streams.INCIDENT_STATUS_UPSERT_SQL),
    "vehicle_weather_join": (streams.vehicle_weather_join, streams.VEHICLE_WEATHER_JOIN_SQL),
    "air_quality_alerts": (streams.air_quality_alerts, streams.AIR_QUALITY_ALERTS_SQL),
    "redelivery_dedupe": (streams.redelivery_dedupe, streams.REDELIVERY_DEDUPE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("name", ["json_decode", "malformed_message_quarantine", "delivery_audit", "rebuild_journeys",
                                  "duplicate_ticks", "tick_reassembly", "redelivery_dedupe", "late_message_report"])
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)
