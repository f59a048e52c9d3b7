"""Links the house publishes: event pages, cast lists, booking and seat maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagelight.config import VenueConfig


def event_url(slug: Column, venue: VenueConfig) -> Column:
    return F.concat(F.lit(f"{venue.site}/tickets-and-events/"), slug, F.lit("-dates"))


def season_of(d: Column) -> Column:
    """Season label of a local date: August to December of Y is ``Y-yy`` (yy of Y+1), else ``(Y-1)-yy``."""
    y = F.year(d)
    start = F.when(F.month(d) >= 8, y).otherwise(y - 1)
    return F.concat(start.cast("string"), F.lit("-"), F.lpad(F.pmod(start + 1, F.lit(100)).cast("string"), 2, "0"))


def cast_list_url(season: Column, slug: Column, performance_id: Column, venue: VenueConfig) -> Column:
    return F.when(
        performance_id.isNotNull(),
        F.concat(
            F.lit(f"{venue.site}/tickets-and-events/"), season, F.lit("/"), slug,
            F.lit("/cast-list/"), performance_id,
        ),
    )


def booking_url(performance_id: Column, venue: VenueConfig) -> Column:
    return F.when(performance_id.isNotNull(), F.concat(F.lit(f"{venue.site}/booking/performance/"), performance_id))


def seatmap_url(performance_id: Column, venue: VenueConfig) -> Column:
    return F.when(
        performance_id.isNotNull(),
        F.concat(F.lit(f"{venue.site}/booking/performance/"), performance_id, F.lit("/seatmap")),
    )


def seat_view_url(seat_number: Column, seat_row: Column, screen_id: Column, venue: VenueConfig) -> Column:
    """View-from-seat picture: ``seat-{number}-{row}-{screen}.jpg`` with spaces as ``_``."""
    key = F.concat(seat_number, F.lit("-"), seat_row, F.lit("-"), screen_id.cast("string"))
    return F.concat(
        F.lit(f"{venue.static_site}/view-from-seat/seat-"), F.regexp_replace(key, " ", "_"), F.lit(".jpg")
    )


def cast_api_url(performance_id: Column, venue: VenueConfig) -> Column:
    return F.concat(F.lit(f"{venue.api_site}/account-activities?ids="), performance_id)
