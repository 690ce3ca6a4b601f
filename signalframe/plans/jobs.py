"""Whole jobs over a table folder.

Each function takes a session and the folder that holds the fleet tables and
returns a DataFrame; nothing is collected except bounded signal lists and
schema-sized name lists. The functions are the entry points a scheduler or a
notebook calls; the work itself lives in ``signalframe.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators import recordings as R
from signalframe.operators import audit as A
from signalframe.operators import catalog as C
from signalframe.operators import driving as D
from signalframe.operators import quality as Q
from signalframe.operators import samples as S
from signalframe.operators import stats as ST
from signalframe.operators.signals import keep_signals
from signalframe.operators import align as AL
from signalframe.session import saved_table
from signalframe.sources.tables import FleetTables


def list_recording_files(spark: SparkSession, root: str, pattern: str = "*.mf4") -> DataFrame:
    return R.list_recording_files(FleetTables(spark, root).recording_files, pattern)


def count_recording_files(spark: SparkSession, root: str) -> DataFrame:
    return R.count_recording_files(FleetTables(spark, root).recording_files)


def parse_file_names(spark: SparkSession, root: str) -> DataFrame:
    return R.parse_file_names(FleetTables(spark, root).recording_files)


def output_names(spark: SparkSession, root: str) -> DataFrame:
    return R.output_names(FleetTables(spark, root).recording_files)


def parse_errors(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return R.parse_errors(t.recording_files, t.recordings)


def recording_headers(spark: SparkSession, root: str) -> DataFrame:
    return R.recording_headers(FleetTables(spark, root).recordings)


def recording_lineage_id(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return R.recording_lineage_id(t.recording_files, t.recordings)


def upload_delays(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return R.upload_delays(t.recording_files, t.recordings)


def header_clock_offsets(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return R.header_clock_offsets(t.recording_files, t.recordings)


def file_index_gaps(spark: SparkSession, root: str) -> DataFrame:
    return R.file_index_gaps(FleetTables(spark, root).recording_files)


def infer_channel_types(spark: SparkSession, root: str) -> DataFrame:
    return C.infer_channel_types(FleetTables(spark, root).channels)


def resolve_conversions(spark: SparkSession, root: str) -> DataFrame:
    return C.resolve_conversions(FleetTables(spark, root).channels)


def resolve_column_names(spark: SparkSession, root: str) -> DataFrame:
    return C.resolve_column_names(FleetTables(spark, root).channels)


def channel_counts(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return C.channel_counts(t.recordings, t.channels)


def channel_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return C.channel_catalog(t.recordings, t.channels, t.samples)


def empty_channels(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return C.empty_channels(t.recordings, t.channels, t.samples)


def type_report(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return C.type_report(t.recordings, t.channels, t.signal_lists)


def widest_channel_types(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return C.widest_channel_types(t.recordings, t.channels)


def type_drift_report(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return C.type_drift_report(t.recordings, t.channels)


def fleet_channel_usage(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return C.fleet_channel_usage(t.recording_files, t.recordings, t.channels)


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return C.label_conflicts(t.recordings, t.value_labels)


def channel_diff(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return C.channel_diff(t.recording_files, t.recordings, t.channels)


def signal_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return A.signal_coverage(t.recordings, t.channels, t.signal_lists)


def present_signals(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return A.present_signals(t.recordings, t.channels, t.signal_lists)


def missing_signals(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return A.missing_signals(t.recordings, t.channels, t.signal_lists)


def column_drift_report(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return A.column_drift_report(t.recordings, t.channels, t.signal_lists)


def select_channels(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return S.select_channels(t.samples, t.signal_lists)


def drop_invalid_samples(spark: SparkSession, root: str) -> DataFrame:
    return S.drop_invalid_samples(FleetTables(spark, root).samples)


def dedupe_samples(spark: SparkSession, root: str) -> DataFrame:
    return S.dedupe_samples(FleetTables(spark, root).samples)


def decode_text(spark: SparkSession, root: str) -> DataFrame:
    return S.decode_text(FleetTables(spark, root).samples)


def apply_linear(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return S.apply_linear(t.channels, t.samples)


def apply_value_labels(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return S.apply_value_labels(t.channels, t.value_labels, t.samples)


def split_text_numeric(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return S.split_text_numeric(t.channels, t.samples)


def calibrate_samples(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return S.calibrate_samples(t.recordings, t.channels, t.value_labels, t.samples)


def master_timeline(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return S.master_timeline(t.recordings, t.samples)


def absolute_time(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return S.absolute_time(t.recordings, t.samples)


def _allowlisted(t: FleetTables) -> DataFrame:
    """Calibrated rows of the allowlisted signals; the others are dropped before any shuffle."""
    channels, labels, samples = (
        keep_signals(df, "channel", t.signal_lists, "allowlist") for df in (t.channels, t.value_labels, t.samples)
    )
    return S.calibrate_samples(t.recordings, channels, labels, samples)


def _calibrated(t: FleetTables, names: list[str]) -> DataFrame:
    """Calibrated rows of the named signals; the scans drop all others."""
    keep = F.col("channel").isin(names)
    return S.calibrate_samples(t.recordings, t.channels.where(keep), t.value_labels.where(keep), t.samples.where(keep))


def duplicate_timestamp_report(spark: SparkSession, root: str) -> DataFrame:
    return ST.duplicate_timestamp_report(FleetTables(spark, root).samples)


def invalid_sample_rates(spark: SparkSession, root: str) -> DataFrame:
    return ST.invalid_sample_rates(FleetTables(spark, root).samples)


def top_channels_by_samples(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ST.top_channels_by_samples(FleetTables(spark, root).samples, k)


def recording_durations(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return ST.recording_durations(t.recordings, t.channels, t.samples)


def vehicle_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return ST.vehicle_monthly_summary(t.recording_files, t.recordings, t.samples)


def sampling_rates(spark: SparkSession, root: str) -> DataFrame:
    return ST.sampling_rates(FleetTables(spark, root).samples)


def signal_gaps(spark: SparkSession, root: str) -> DataFrame:
    return ST.signal_gaps(FleetTables(spark, root).samples)


def signal_statistics(spark: SparkSession, root: str) -> DataFrame:
    return ST.signal_statistics(_allowlisted(FleetTables(spark, root)))


def signal_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return ST.signal_quantiles_approx(_allowlisted(FleetTables(spark, root)))


def resample_fixed_grid(spark: SparkSession, root: str) -> DataFrame:
    return ST.resample_fixed_grid(_allowlisted(FleetTables(spark, root)))


def timeline_points_approx(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return ST.timeline_points_approx(t.recording_files, t.recordings, t.samples)


def distance_travelled(spark: SparkSession, root: str) -> DataFrame:
    return ST.distance_travelled(_calibrated(FleetTables(spark, root), ["VehicleSpeed"]))


def gnss_asof_speed(spark: SparkSession, root: str) -> DataFrame:
    return ST.gnss_asof_speed(_calibrated(FleetTables(spark, root), ["VehicleSpeed", "GnssLatitude", "GnssLongitude"]))


def state_intervals(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return ST.state_intervals(t.channels, t.value_labels, t.samples)


def recording_overlaps(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return ST.recording_overlaps(t.recording_files, t.recordings, t.samples)


def trip_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return ST.trip_sessions(t.recording_files, t.recordings, t.samples)


def attach_metadata(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return AL.attach_metadata(t.recording_files, t.recordings, t.samples)


def preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    t = FleetTables(spark, root)
    return AL.preview(t.recording_files, t.recordings, t.samples, n)


def align_to_anchor(spark: SparkSession, root: str, anchor: str | None = None) -> DataFrame:
    t = FleetTables(spark, root)
    return AL.align_to_anchor(t.recordings, t.channels, t.value_labels, t.samples, anchor)


def _allowlisted_signals(t: FleetTables) -> DataFrame:
    """The signals (file_id, channel) of ``_allowlisted``, found without calibrating samples."""
    typed = C.typed_channels(t.recordings, keep_signals(t.channels, "channel", t.signal_lists, "allowlist"))
    return typed.select("file_id", "channel").join(t.samples.select("file_id", "channel").distinct(), ["file_id", "channel"], "left_semi")


def fill_previous(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return AL.fill_previous(_allowlisted(t), S.master_timeline(t.recordings, t.samples), _allowlisted_signals(t))


def fill_linear(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return AL.fill_linear(_allowlisted(t), S.master_timeline(t.recordings, t.samples), _allowlisted_signals(t))


def column_counts(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return AL.column_counts(t.recordings, t.channels, t.value_labels, t.samples)


def schema_diff(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return AL.schema_diff(t.recordings, t.channels, t.value_labels, t.samples)


def align_signals(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return AL.align_signals(t.recording_files, t.recordings, t.channels, t.value_labels, t.samples)


def channel_unit_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return Q.channel_unit_conflicts(t.recordings, t.channels, t.channel_ranges)


def signal_range_violations(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    calibrated = S.calibrate_samples(t.recordings, t.channels, t.value_labels, t.samples)
    return Q.signal_range_violations(calibrated, t.channel_ranges)


def recording_completeness(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return Q.recording_completeness(t.recordings, _allowlisted(t), S.master_timeline(t.recordings, t.samples), t.signal_lists)


def compare_two_recordings(
    spark: SparkSession, root: str, left_file_id: int | None = None, right_file_id: int | None = None
) -> DataFrame:
    """By default, compare the recordings with the fewest and with the most channels."""
    t = FleetTables(spark, root)
    channels = C.decoded_channels(t.recordings, t.channels)
    if left_file_id is None or right_file_id is None:
        counts = channels.groupBy("file_id").agg(F.count("*").alias("n"))
        ends = counts.agg(
            F.min_by("file_id", F.struct("n", "file_id")).alias("fewest"),
            F.max_by("file_id", F.struct("n", -F.col("file_id"))).alias("most"),
        ).first()
        left_file_id = ends.fewest if left_file_id is None else left_file_id
        right_file_id = ends.most if right_file_id is None else right_file_id
    return Q.compare_two_recordings(channels, left_file_id, right_file_id)


def marker_windows(spark: SparkSession, root: str) -> DataFrame:
    """Allowlisted signals up to five seconds before and after each marker that the driver set."""
    t = FleetTables(spark, root)
    return D.marker_windows(_calibrated(t, [D.MARKER_SIGNAL]), _allowlisted(t))


def engine_operating_map(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return D.engine_operating_map(t.recording_files, _calibrated(t, [D.SPEED_SIGNAL, D.TORQUE_SIGNAL]))


def typical_operating_points(spark: SparkSession, root: str) -> DataFrame:
    return D.typical_operating_points(_calibrated(FleetTables(spark, root), [D.SPEED_SIGNAL, D.TORQUE_SIGNAL]))


def signal_correlations(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return D.signal_correlations(t.recording_files, _allowlisted(t))


def stitch_vehicle_series(spark: SparkSession, root: str) -> DataFrame:
    """Only recordings that overlap others of their vehicle are shuffled by wall-clock time."""
    t = FleetTables(spark, root)
    separate = F.broadcast(saved_table(D.separate_recordings(t.recording_files, t.recordings, t.samples), "separate"))
    alone, shared = (
        S.calibrate_samples(t.recordings, t.channels, t.value_labels, t.samples.join(separate, "file_id", kept)) for kept in ("left_semi", "left_anti")
    )
    placed = D.place_separate_series(t.recording_files, t.recordings, alone)
    return placed.unionByName(D.stitch_vehicle_series(t.recording_files, t.recordings, shared))


def compare_resent_uploads(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return Q.compare_resent_uploads(t.recording_files, t.recordings, t.samples)
