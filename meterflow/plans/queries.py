"""One function per named query: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the input tables as ``<name>.parquet``. Each function
pins the session to UTC and reads what it needs with fixed schemas. Jobs whose
purpose is to store something write it to a new folder below the checkpoint
root and return what they wrote; the others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.timecols import floor_time
from meterflow.operators import (accounting, capture, catalog as cat, decode, encode, events, forecast, late_water, lateness,
                                 meters, occupancy, offsets, outliers, profiles, quality, repair, repartition, reports, response,
                                 rollups, statements, store, timeline)
from meterflow.operators.lateness import LATENESS_COLUMNS
from meterflow.plans import rebuild, series_job
from meterflow.plans.ingest import run_ingest
from meterflow.session import scratch_path, use_utc
from meterflow.sources import tables
from meterflow.streaming.sinks import publish_to_files


def _messages(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return tables.messages(spark, base)


def _readings(spark, base, kinds=None) -> DataFrame:
    return decode.readings(_messages(spark, base), kinds)


def _tagged(spark, base, kinds=None, **kw) -> lateness.Tagged:
    return lateness.tag_messages(_messages(spark, base), kinds, **kw)


def _stored_tagged(spark, base, kinds) -> lateness.Tagged:
    """Tagged readings written once, for queries that go over them several times."""
    return lateness.materialize(_tagged(spark, base, kinds))


def _points(spark, base) -> DataFrame:
    """The batch job's points for jobs that go on with them."""
    return series_job.building_series_job(_messages(spark, base), tables.catalog(spark, base))


# Sources and decoding

def topic_scan(spark, base):
    """Every distinct record of the seven sensor topics from the earliest offset, as sent."""
    return decode.topic_scan(_messages(spark, base))


def decode_messages(spark, base):
    """Distinct records decoded into readings (site, topic, name, ts, value, partition, seq)."""
    return _readings(spark, base)


def decode_rejects(spark, base):
    """Distinct records that do not decode, with the reason; the quarantine table."""
    return decode.rejects(_messages(spark, base))


def ingest_validate_job(spark, base):
    """A batch ingest: writes the readings by topic and day, the quarantine
    table and the counts per reject reason; returns the readings as written."""
    m, path = _messages(spark, base), scratch_path(spark, "ingest")
    run_ingest(m, f"{path}/readings", f"{path}/quarantine").write.parquet(f"{path}/outcomes")
    return spark.read.schema(tables.READINGS_SCHEMA).parquet(f"{path}/readings").select(*decode.READING_COLUMNS)


def rejects_by_reason(spark, base):
    """Rejected records per topic and reason, and their share of the topic's records."""
    return decode.rejects_by_reason(_messages(spark, base))


def encode_messages(spark, base):
    """Readings published to files as broker records of their kind's topic."""
    records, path = encode.encode_messages(_readings(spark, base)), scratch_path(spark, "published")
    publish_to_files(records, path)
    return spark.read.schema(tables.MESSAGES_SCHEMA).parquet(path).select(*tables.MESSAGES_SCHEMA.names)


# Per-reading operators

def sensor_filter(spark, base, name: str = "MiAC1"):
    """Readings of one sensor name, exact and case-sensitive."""
    return _readings(spark, base).where(F.col("name") == name)


def negate_usage(spark, base):
    """Electrical and HVAC readings with their sign flipped, so a sum subtracts them."""
    r = _readings(spark, base, ["electrical", "hvac"])
    return r.withColumn("value", -F.col("value"))


def day_floor(spark, base):
    """Readings restamped to 00:00 UTC of their day."""
    return _readings(spark, base).withColumn("ts", floor_time(F.col("ts")))


def stream_union(spark, base):
    """Energy meter readings unchanged, bag-unioned with negated device use."""
    r = _readings(spark, base, ["totalenergy", "electrical", "hvac"])
    meter = r.where(F.col("topic") == "totalenergy")
    use = r.where(F.col("topic") != "totalenergy").withColumn("value", -F.col("value"))
    return meter.unionByName(use)


# Lateness

def lateness_tagging(spark, base):
    """Each reading with its high watermark and lateness class."""
    return _tagged(spark, base).rows.select(*LATENESS_COLUMNS)


def late_side_output(spark, base):
    """Water readings whose day window had expired on arrival."""
    return store.late_side_output(_tagged(spark, base, ["water"]))


def waterlate_points(spark, base):
    """Diverted water per site and day, last arrival wins: the Waterlate series."""
    return store.waterlate_points(_tagged(spark, base, ["water"]))


def late_revisions(spark, base):
    """Each revision of a day's water sum caused by a tolerably late reading."""
    return store.late_revisions(_tagged(spark, base, ["water"]))


def water_revision_impact(spark, base):
    """Per site and day, how much tolerably late water revised the first daily sum."""
    return store.water_revision_impact(_tagged(spark, base, ["water"]))


def late_water_correction(spark, base):
    """Stores the daily water sums, then corrects them by the readings that came
    too late; returns the corrections."""
    totals, path = rollups.stored_totals(_tagged(spark, base, ["water"])), scratch_path(spark, "late_water")
    store.write_versioned(late_water.water_points(rollups.daily_water(totals)), f"{path}/store", version=1)
    return late_water.correct_store(totals, f"{path}/store", f"{path}/corrections")


def lateness_summary(spark, base):
    """Readings and their sum per site, topic, day and lateness class."""
    return rollups.lateness_summary(_tagged(spark, base))


def arrival_disorder(spark, base):
    """How far readings arrive behind the newest earlier reading, per site and topic."""
    return quality.arrival_disorder(_tagged(spark, base))


# Daily series

def daily_sum(spark, base):
    """Daily energy use per site of MiAC1, MiAC2, HVAC1 and HVAC2, with is_closed."""
    return rollups.daily_sum(_tagged(spark, base, ["electrical", "hvac"]))


def daily_mean(spark, base):
    """Daily mean temperature per site of TH1 and TH2, with is_closed."""
    return rollups.daily_mean(_tagged(spark, base, ["thermo"]))


def daily_motion(spark, base):
    """Daily motion events per site (sum of the motion topic), with is_closed."""
    return rollups.daily_motion(_tagged(spark, base, ["motion"]))


def daily_water(spark, base):
    """Daily water use per site, revised by tolerably late readings, with is_closed."""
    return rollups.daily_water(_tagged(spark, base, ["water"]))


def energy_leak(spark, base):
    """Daily cumulative energy meter readings minus device energy use per site."""
    return rollups.energy_leak(_tagged(spark, base, ["totalenergy", "electrical", "hvac"]))


def water_leak(spark, base):
    """Daily cumulative water meter readings minus on-time water use per site."""
    return rollups.water_leak(_tagged(spark, base, ["totalwater", "water"]))


def energy_balance(spark, base):
    """Daily metered energy (next-midnight difference) minus device energy use."""
    return meters.energy_balance(_stored_tagged(spark, base, ["totalenergy", "electrical", "hvac"]))


def water_balance(spark, base):
    """Daily metered water (next-midnight difference) minus revised water use."""
    return meters.water_balance(_stored_tagged(spark, base, ["totalwater", "water"]))


def hourly_energy(spark, base):
    """Hourly energy use per device: one-hour windows, no allowance for late readings."""
    return rollups.hourly_device_sum(
        _tagged(spark, base, ["electrical", "hvac"], window="1 hour", allowance=0))


def device_daily_energy(spark, base):
    """Daily energy use of every device name on the energy topics, configured or not."""
    return rollups.device_daily_energy(_tagged(spark, base, ["electrical", "hvac"]))


def temperature_range(spark, base):
    """Daily lowest and highest on-time temperature per thermometer."""
    return rollups.temperature_range(_tagged(spark, base, ["thermo"]))


# Meters

def meter_passthrough(spark, base):
    """Cumulative meter readings copied to the processed Etot and Wtot series."""
    return meters.meter_passthrough(decode.decoded_readings(_messages(spark, base), meters.METER_TOPICS))


def meter_diff(spark, base):
    """Each meter reading minus the previous arrival: the Ediff and Wdiff series."""
    return meters.meter_diff(_tagged(spark, base, meters.METER_TOPICS))


def meter_daily_use(spark, base):
    """Meter differences credited to the day they measure."""
    return meters.meter_daily_use(meter_diff(spark, base))


def meter_resets(spark, base):
    """Meter readings lower than the previous arrival."""
    return meters.meter_resets(meter_diff(spark, base))


def meter_gap_days(spark, base):
    """Days without a meter reading between a meter's first and last reading."""
    return meters.meter_gap_days(decode.decoded_readings(_messages(spark, base), meters.METER_TOPICS))


def monthly_meter_statement(spark, base):
    """Energy and water per site and month from the cumulative meters."""
    return statements.monthly_statement(meter_passthrough(spark, base))


# Store and catalog

def series_catalog(spark, base):
    """The configured series as a validated routing table of store paths."""
    return cat.validated(tables.catalog(spark, base))


def building_series_job(spark, base):
    """The whole batch job: writes the series store, the late water and the
    quarantined records; returns all 25 series per site as stored."""
    m, path = _messages(spark, base), scratch_path(spark, "series_job")
    series_job.run_building_series_job(m, tables.catalog(spark, base), f"{path}/store", path, version=1)
    return store.read_log(spark, f"{path}/store").drop("version")


def raw_archive(spark, base):
    """Every catalogued device and meter reading, late ones included, as
    written to the raw layer by day."""
    m, path = _messages(spark, base), scratch_path(spark, "raw_archive")
    store.write_versioned(store.raw_archive(decode.decoded_readings(m), tables.catalog(spark, base)), path, version=1)
    return store.read_log(spark, path).drop("version")


def point_projection(spark, base):
    """The job's points addressed by their series path."""
    return cat.project_points(_points(spark, base), tables.catalog(spark, base))


def store_compaction(spark, base):
    """The stored write log resolved to the current value of each point."""
    use_utc(spark)
    return store.compact(tables.stored_points(spark, base))


def series_upsert(spark, base):
    """The series store after the job's new points were written above its
    newest version; they replace old ones."""
    new = _points(spark, base)
    return store.upsert(tables.stored_points(spark, base), new, scratch_path(spark, "series_store"))


def store_revision_audit(spark, base):
    """Stored points whose value the new run changes, old and new."""
    run = series_job.series_points(_messages(spark, base), tables.catalog(spark, base))
    # Nearly every record is a point of its own.
    return store.revision_audit(store_compaction(spark, base), run.points, run.tagged.records)


def series_coverage(spark, base):
    """Points per site in each configured series, 0 where a site has none."""
    return reports.series_coverage(_points(spark, base), tables.catalog(spark, base))


def rebuild_from_archive(spark, base):
    """Processed series recomputed from the stored raw points, as written over
    the stored ones."""
    use_utc(spark)
    return rebuild.rebuild_from_archive(tables.stored_points(spark, base), tables.catalog(spark, base), scratch_path(spark, "rebuilt"))


# Data quality

def duplicate_readings(spark, base):
    """Readings sent more than once under different offsets."""
    return quality.duplicate_readings(_readings(spark, base))


def redelivered_records(spark, base):
    """Broker records delivered more than once at the same position."""
    return quality.redelivered_records(_messages(spark, base))


def sensor_gaps(spark, base):
    """Silent periods longer than two hours of each periodic device."""
    return quality.sensor_gaps(decode.decoded_readings(_messages(spark, base), quality.PERIODIC_TOPICS))


def sensor_inventory(spark, base):
    """Every device seen per site: first and last reading, count, and whether it fell silent."""
    return quality.sensor_inventory(_readings(spark, base))


def unknown_devices(spark, base):
    """Readings of device names that no configured series archives."""
    return quality.unknown_devices(_readings(spark, base, ["electrical", "hvac", "thermo"]), tables.catalog(spark, base))


def site_message_volume(spark, base):
    """Daily record volume per message key and topic, decodable or not."""
    return quality.site_message_volume(_messages(spark, base))


def delivery_accounting(spark, base):
    """What became of every delivered record, per topic and partition."""
    return accounting.delivery_accounting(_messages(spark, base))


def _all_readings(spark, base) -> DataFrame:
    """Readings of all sites, failing ones included, written once for queries that
    go over them for the usual ranges and again for the readings."""
    path = scratch_path(spark, "readings")
    _readings(spark, base).unionByName(decode.readings(tables.fault_messages(spark, base))).write.parquet(path)
    return spark.read.schema(tables.READINGS_SCHEMA).parquet(path)


def sensor_value_outliers(spark, base):
    """Readings far outside their device's usual range, failing sites included."""
    return outliers.value_outliers(_all_readings(spark, base))


def repaired_hourly_use(spark, base):
    """Hourly energy and water use per device without repeats, outliers and gaps;
    estimated hours are marked."""
    hours, path = repair.hourly_readings(_all_readings(spark, base)), scratch_path(spark, "hours")
    hours.write.parquet(path)
    return repair.repaired_hours(spark.read.schema(hours.schema).parquet(path))


# Reports

def site_daily_report(spark, base):
    """One row per site and day: energy, water, mean temperature and motion."""
    return reports.site_daily_report(_tagged(spark, base, ["electrical", "hvac", "thermo", "water", "motion"]))


def fleet_daily_totals(spark, base):
    """Daily energy and water over all sites, and the number of reporting sites."""
    return reports.fleet_daily_totals(site_daily_report(spark, base))


def top_energy_sites(spark, base):
    """The ten sites with the highest energy use each day."""
    return reports.top_energy_sites(site_daily_report(spark, base))


def half_hour_site_table(spark, base):
    """All ten sensors of a site side by side, one row per half hour."""
    return timeline.half_hour_table(_readings(spark, base))


def hvac_temperature_response(spark, base):
    """How each site's daily HVAC energy follows its indoor temperature."""
    return response.temperature_response(response.hvac_days(_tagged(spark, base, ["hvac", "thermo"])))


def unoccupied_energy(spark, base):
    """Daily energy per site, and the part used while nobody was seen."""
    return occupancy.unoccupied_energy(_readings(spark, base, [*occupancy.ENERGY_TOPICS, "motion"]))


def load_profile_groups(spark, base):
    """Sites grouped by the shape of their average day's energy use."""
    sites, path = profiles.load_profiles(_readings(spark, base, occupancy.ENERGY_TOPICS)), scratch_path(spark, "profiles")
    sites.write.parquet(path)
    return profiles.profile_groups(spark.read.schema(sites.schema).parquet(path))


def approx_temperature_quantiles(spark, base):
    """Approximate daily median and 95th percentile per thermometer."""
    return reports.temperature_quantiles(_tagged(spark, base, ["thermo"]))


def approx_active_sites(spark, base):
    """Approximate distinct sites reporting per topic and day."""
    return quality.active_sites(_readings(spark, base))


def approx_heavy_sites(spark, base):
    """Sites sending at least one percent of all records, with their counts."""
    return quality.heavy_sites(_messages(spark, base))


# Consumer offsets

def resume_from_commits(spark, base):
    """Where each consumer group resumes on each partition and how much remains."""
    return offsets.resume_points(tables.consumer_offsets(spark, base), _messages(spark, base))


def commit_anomalies(spark, base):
    """Consumer commits that move backwards or point past the end of a partition."""
    return offsets.commit_anomalies(tables.consumer_offsets(spark, base), _messages(spark, base))


def topic_repartition(spark, base):
    """All records moved to twelve partitions per topic, published to files, with
    every consumer group's new resume points beside them."""
    path, position = scratch_path(spark, "repartitioned"), ["topic", "partition", "offset"]
    moved = repartition.repartition_topics(topic_scan(spark, base))
    publish_to_files(moved.repartitionByRange(*position).sortWithinPartitions(*position), f"{path}/records")
    moved = spark.read.schema(moved.schema).parquet(f"{path}/records").select(*moved.columns)
    repartition.moved_resume_points(moved, tables.consumer_offsets(spark, base)).write.parquet(f"{path}/resume_points")
    return moved


# Captured streams

def _lines(spark, base):
    use_utc(spark)
    return tables.capture_lines(spark, base)


def capture_decode(spark, base):
    """Captured water text lines decoded into readings in line order."""
    return capture.capture_decode(_lines(spark, base))


def capture_rejects(spark, base):
    """Captured lines that do not decode, with the reason."""
    return capture.capture_rejects(_lines(spark, base))


def capture_lateness_counts(spark, base):
    """Decoded captured lines per file and lateness class."""
    return capture.capture_lateness_counts(_lines(spark, base))


def capture_replay_job(spark, base):
    """Captured files replayed through decoding, lateness and daily sums;
    writes the sums and the number of rejected lines per file, returns the sums."""
    lines, path = _lines(spark, base), scratch_path(spark, "capture_replay")
    capture.capture_reject_counts(lines).write.parquet(f"{path}/rejected")
    capture.capture_replay(lines).write.parquet(f"{path}/daily")
    return spark.read.parquet(f"{path}/daily")


# Forecasts and anomalies

def consumption_forecast(spark, base):
    """One-step-ahead daily energy and water forecasts per site, and the next day's."""
    t = _tagged(spark, base, ["electrical", "hvac", "water"])
    return forecast.consumption_forecast(forecast.daily_use(reports.site_daily_report(t), t.horizons))


def meter_anomaly_detection(spark, base):
    """Closed site-days whose meter balance departs from the site's usual level."""
    t = meters.without_first_readings(_stored_tagged(spark, base, ["totalenergy", "electrical", "hvac", "totalwater", "water"]))
    b = meters.energy_balance(t).unionByName(meters.water_balance(t)).where(F.col("is_closed"))
    return forecast.meter_anomalies(b.drop("is_closed"))


# Cross-check data

def events_to_readings(spark, base):
    """Stand-in sensor readings derived from the events table, for cross-checks."""
    use_utc(spark)
    return events.events_to_readings(tables.events(spark, base))
