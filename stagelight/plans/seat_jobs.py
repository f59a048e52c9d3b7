"""Seat, price and hall-map jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelight import schemas
from stagelight.config import DEFAULT_VENUE, VenueConfig
from stagelight.operators import audit, hallmap, sales, seats
from stagelight.plans.calendar_jobs import all_events, performance_sell_through
from stagelight.session import fresh_store, materialize
from stagelight.sources import store, warehouse
from stagelight.sources.payloads import with_reasons
from stagelight.sources.tables import Landed


def _t(spark: SparkSession, root: str) -> Landed:
    return Landed(spark, root)


def availability_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Seat counts per usable seats poll: how availability moves over time."""
    return seats.availability_timeline(_t(spark, root).api_payloads)


def seat_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a seat's status between consecutive polls of its performance."""
    return seats.seat_status_transitions(_t(spark, root).api_payloads)


def price_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every change of an effective zone price between consecutive price polls."""
    return seats.price_change_log(_t(spark, root).api_payloads)


def seat_hold_durations(spark: SparkSession, root: str) -> DataFrame:
    """How long seats stay in each status, per performance and zone."""
    return seats.seat_hold_durations(_t(spark, root).api_payloads)


def price_ladder_history(spark: SparkSession, root: str) -> DataFrame:
    """The steps of each zone's cheapest enabled price over the polls, and how long each held."""
    return seats.price_ladder_history(_t(spark, root).api_payloads)


def cheapest_price_per_seat(spark: SparkSession, root: str) -> DataFrame:
    """Lowest enabled price per seat and section in every poll."""
    return seats.cheapest_price_per_seat(_t(spark, root).api_payloads)


def unpriced_performances(spark: SparkSession, root: str) -> DataFrame:
    """Polls whose prices came back empty or with nothing enabled."""
    return seats.unpriced_performances(_t(spark, root).api_payloads)


def price_type_list(spark: SparkSession, root: str) -> DataFrame:
    """The price-type reference list from price-type responses."""
    return seats.price_type_list(_t(spark, root).api_payloads)


def derive_seat_columns(spark: SparkSession, root: str, venue: VenueConfig = DEFAULT_VENUE) -> DataFrame:
    """Seat names and view-from-seat links for every seat record of every usable poll."""
    return seats.derive_seat_columns(_t(spark, root).api_payloads, venue)


def flatten_zones(spark: SparkSession, root: str, venue: VenueConfig = DEFAULT_VENUE) -> DataFrame:
    """Zone records of every usable zones payload with their display and folded names."""
    return seats.flatten_zones(_t(spark, root).api_payloads, venue)


def price_quantiles_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price percentiles per zone across all polls."""
    return seats.price_quantiles_by_zone(_t(spark, root).api_payloads)


# Hall map ----------------------------------------------------------------------------


def svg_seat_positions(spark: SparkSession, root: str, venue: VenueConfig = DEFAULT_VENUE) -> DataFrame:
    """Seat coordinates per drawing and zone."""
    return hallmap.svg_seat_positions(_t(spark, root).hall_maps, venue)


def seat_name_from_element(spark: SparkSession, root: str, venue: VenueConfig = DEFAULT_VENUE) -> DataFrame:
    """Seat names of plain seat elements."""
    pos = hallmap.svg_seat_positions(_t(spark, root).hall_maps, venue)
    return hallmap.seat_name_from_element(pos).drop("cx", "cy")


def resolve_icon_seats(spark: SparkSession, root: str, venue: VenueConfig = DEFAULT_VENUE) -> DataFrame:
    """Box-seat icons resolved to seat names and centred."""
    t = _t(spark, root)
    pos = hallmap.svg_seat_positions(t.hall_maps, venue)
    return hallmap.resolve_icon_seats(pos, t.api_payloads, venue)


def svg_text_labels(spark: SparkSession, root: str, venue: VenueConfig = DEFAULT_VENUE) -> DataFrame:
    """Lettered labels of the seat-map drawings."""
    return hallmap.svg_text_labels(_t(spark, root).hall_maps, venue)


def build_seat_positions(spark: SparkSession, root: str, out: str, venue: VenueConfig = DEFAULT_VENUE) -> DataFrame:
    """Store the current drawing's seat positions (and label positions alongside) as CSV; read them back."""
    t = _t(spark, root)
    pos = hallmap.seat_position_load(t.hall_maps, t.api_payloads, venue)
    store.write_csv(pos, f"{out}/seat_positions")
    labels = hallmap.svg_text_labels(hallmap.current_map(t.hall_maps), venue).drop("map_id")
    store.write_csv(labels, f"{out}/text_positions")
    return store.read_csv(spark, f"{out}/seat_positions", schemas.SEAT_POSITIONS)


def seat_position_load(spark: SparkSession, root: str, venue: VenueConfig = DEFAULT_VENUE) -> DataFrame:
    """The seat-position table of the current hall map, stored as CSV."""
    return build_seat_positions(spark, root, fresh_store(spark, "positions"), venue)


# Seat table ------------------------------------------------------------------------------


def build_seat_table(
    spark: SparkSession, root: str, out: str, venue: VenueConfig = DEFAULT_VENUE,
    available_ids: tuple[int, ...] | None = None,
) -> DataFrame:
    """Compute the latest seat table and store it partitioned by performance; return the stored table.

    Each performance's partition is replaced by its newest poll of this and all
    earlier runs, so rerunning on the same or older inputs leaves the table
    unchanged. A newest poll without prices or zones gives no rows, whatever an
    earlier run stored. Responses that cannot be used are listed in a quarantine
    table beside it.
    """
    t = _t(spark, root)
    positions = build_seat_positions(spark, root, f"{out}/positions", venue)
    reasons = materialize(with_reasons(t.api_payloads))
    latest = seats.latest_seat_polls(reasons)
    known = store.read_typed(spark, f"{out}/latest_polls", latest.schema)
    newest = materialize(known.unionByName(latest).groupBy("PerformanceId").agg(
        F.max(F.struct("fetched_at", "poll_id")).alias("m")
    ).select("PerformanceId", "m.poll_id", "m.fetched_at"))
    table = seats.seat_table(t.api_payloads, t.seat_statuses, positions, venue, available_ids, polls=newest)
    # A performance has one newest poll, and the seats of a poll come from one task.
    store.write_partitioned(table, f"{out}/seat_table", ["PerformanceId"], gathered=True)
    newest.write.mode("append").parquet(f"{out}/latest_polls")
    store.overwrite(audit.quarantine_bad_payloads(reasons, t.listing_pages, t.cast_docs), f"{out}/quarantine")
    stored = store.read_typed(spark, f"{out}/seat_table", schemas.SEAT_TABLE)
    return stored.join(newest, ["PerformanceId", "poll_id"], "left_semi").select(stored.columns)


def latest_seat_table(spark: SparkSession, root: str, venue: VenueConfig = DEFAULT_VENUE) -> DataFrame:
    """The latest seat table for jobs that summarise it; nothing is stored."""
    t = _t(spark, root)
    positions = materialize(hallmap.seat_position_load(t.hall_maps, t.api_payloads, venue))
    return seats.seat_table(t.api_payloads, t.seat_statuses, positions, venue)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Compute a large table once for a job that reads it twice; the columns are stored compressed."""
    path = f"{fresh_store(df.sparkSession, name)}/table"
    store.overwrite(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def seat_availability(spark: SparkSession, root: str) -> DataFrame:
    """One priced, positioned, labelled row per seat for each performance's latest poll."""
    return build_seat_table(spark, root, fresh_store(spark, "seats")).select(*seats.SEAT_AVAILABILITY_COLUMNS)


def available_seat_count(spark: SparkSession, root: str) -> DataFrame:
    """Per performance: free seats in its latest poll and the cheapest free price."""
    return seats.available_seat_count(latest_seat_table(spark, root))


def zone_availability_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per performance and zone: seats, free seats and the free price range."""
    return seats.zone_availability_summary(latest_seat_table(spark, root))


def price_band_rank(spark: SparkSession, root: str, venue: VenueConfig = DEFAULT_VENUE) -> DataFrame:
    """Each performance's distinct prices ranked from dearest, with colour slots."""
    return seats.price_band_rank(latest_seat_table(spark, root), venue)


def hall_chart_rows(spark: SparkSession, root: str, venue: VenueConfig = DEFAULT_VENUE) -> DataFrame:
    """Seat-map chart data: shown price, label, marker and colour slot per seat."""
    columns = ["PerformanceId", "SeatId", "SectionId", "x", "y", "Price", "seat_available"]
    table = stored_once(latest_seat_table(spark, root, venue).select(columns), "chart")
    return seats.hall_chart_rows(table, seats.price_band_rank(table, venue))


def colour_convert(spark: SparkSession, root: str, venue: VenueConfig = DEFAULT_VENUE) -> DataFrame:
    """The price legend of each performance's seat map, with its colours as rgb and as hexadecimal text."""
    return seats.price_legend(hall_chart_rows(spark, root, venue), venue)


def stage_geometry(spark: SparkSession, root: str, venue: VenueConfig = DEFAULT_VENUE) -> DataFrame:
    """The stage position on each performance's seat map."""
    return seats.stage_geometry(latest_seat_table(spark, root), venue)


def seats_together(spark: SparkSession, root: str, party: int = 2) -> DataFrame:
    """Blocks of neighbouring free seats for a party in each performance's latest poll."""
    return seats.seats_together(latest_seat_table(spark, root), party)


def status_filter_seats(spark: SparkSession, root: str, venue: VenueConfig = DEFAULT_VENUE) -> DataFrame:
    """Saved seat-status filters, their status ids and matching seat counts."""
    return seats.status_filter_seats(_t(spark, root).viewer_filters, latest_seat_table(spark, root), venue)


SNAPSHOT_COLUMNS = ["PerformanceId", "SeatId", "SectionId", "Price", "SeatStatusStr", "seat_available"]


def typed_snapshot_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save chosen seat-table columns as typed snapshots per performance and restore them."""
    out = fresh_store(spark, "snapshots")
    table = build_seat_table(spark, root, out)
    store.write_snapshots(table, f"{out}/seat_snapshots", "PerformanceId", SNAPSHOT_COLUMNS)
    return store.read_snapshots(spark, f"{out}/seat_snapshots").drop("snapshot")


def seat_status_load(spark: SparkSession, root: str) -> DataFrame:
    """The seat-status list with display labels, stored as a typed snapshot and read back."""
    out = fresh_store(spark, "statuses")
    labels = seats.seat_status_labels(_t(spark, root).seat_statuses)
    store.write_snapshots(labels, f"{out}/seat_statuses", None, labels.columns)
    return store.read_snapshots(spark, f"{out}/seat_statuses").drop("snapshot")


def seat_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Which places of the hall go first across all performances."""
    columns = ["PerformanceId", "poll_id", "SeatId", "ZoneNameGeneral", "SeatRow", "SeatNumber", "SeatStatusId", "seat_available", "x", "y"]
    table = stored_once(latest_seat_table(spark, root).select(columns), "places")
    return sales.seat_popularity(table, _t(spark, root).api_payloads, all_events(spark, root))


def takings_estimate(spark: SparkSession, root: str, sold_ids: tuple[int, ...] = (3, 13)) -> DataFrame:
    """Each performance's ticket takings so far; by default seats that are sold or booked by phone count."""
    return sales.takings_estimate(_t(spark, root).api_payloads, performance_sell_through(spark, root), sold_ids)


def sink_table(spark: SparkSession, root: str) -> DataFrame:
    """Seats, free seats and cheapest price of every zone in every poll, from warehouse tables.

    The tables are replaced with the first day's responses; those of later days are appended.
    """
    api = _t(spark, root).api_payloads
    day = warehouse.landing_day(api)
    out = fresh_store(spark, "warehouse")
    database = warehouse.create_database(spark, out.rsplit("/", 1)[1].replace("-", "_"), out)
    first = api.agg(F.min(day)).first()[0]
    warehouse.load(api.where(day == first), database, replace=True)
    warehouse.load(api.where(day > first), database)
    return warehouse.zone_report(spark, database)


# Audits --------------------------------------------------------------------------------------


def quarantine_bad_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that cannot be used, with the reason; the quarantine table is written."""
    t = _t(spark, root)
    q = audit.quarantine_bad_payloads(t.api_payloads, t.listing_pages, t.cast_docs)
    out = fresh_store(spark, "quarantine")
    store.overwrite(q, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def duplicate_payload_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated landings per source and kind."""
    t = _t(spark, root)
    return audit.duplicate_payload_audit(t.api_payloads, t.listing_pages)


def late_landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Seats polls that landed late or after a newer poll of the same performance."""
    return audit.late_landing_audit(_t(spark, root).api_payloads)
