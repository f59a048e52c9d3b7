"""Seat and label positions from the hall's seat-map drawings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagelight.config import VenueConfig
from stagelight.sources import markup
from stagelight.sources.payloads import parsed_payloads, prune
from stagelight import schemas


def svg_seat_positions(maps: DataFrame, venue: VenueConfig) -> DataFrame:
    """Seat elements per drawing and zone, killed seats and seats without coordinates skipped.

    One row per ``(map_id, ZoneName, element_id)``; a repeated id keeps its first element.
    """
    return markup.svg_seat_elements(maps, venue).select("map_id", "ZoneName", "element_id", "cx", "cy")


def seat_name_from_element(positions: DataFrame) -> DataFrame:
    """Plain seat ids ``seat-{number}-{row}-{screen}`` to names ``{row}{number}``."""
    parts = F.split(F.col("element_id"), "-")
    name = F.when(F.size(parts) >= 3, F.concat(parts.getItem(2), parts.getItem(1)))
    return positions.where(~F.col("element_id").contains("syos-")).select(
        "map_id", "ZoneName", "element_id", name.alias("SeatName"), "cx", "cy"
    )


def seat_names_by_id(api: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``(SeatId, SeatName)`` from seat records of every usable seats payload.

    Records of one seat agree across polls, so the smallest name is taken. When
    ``ids`` is given, only those seat ids are kept before the aggregation.
    """
    p = parsed_payloads(api, "seats", prune(schemas.SEAT_RECORD, ["Id", "SeatRow", "SeatNumber"]), dedupe=False)
    recs = p.select(F.inline("records")).withColumnRenamed("Id", "SeatId").where(F.col("SeatId").isNotNull())
    if ids is not None:
        # The ids come from one drawing, so their number is bounded by the hall.
        recs = recs.join(F.broadcast(ids), "SeatId", "left_semi")
    return recs.groupBy("SeatId").agg(F.min(F.concat("SeatRow", "SeatNumber")).alias("SeatName"))


def resolve_icon_seats(positions: DataFrame, api: DataFrame, venue: VenueConfig) -> DataFrame:
    """Box-seat icons ``syos-custom-icon-{SeatId}``: name from the seat records, moved to the centre."""
    icons = positions.where(F.col("element_id").contains("syos-")).withColumn(
        "SeatId", F.regexp_replace("element_id", "syos-custom-icon-", "").try_cast("bigint")
    )
    names = seat_names_by_id(api, icons.select("SeatId").where("SeatId is not null").distinct())
    dx, dy = venue.icon_offset
    return icons.join(names, "SeatId", "left").select(
        "map_id", "ZoneName", "element_id", "SeatId", "SeatName",
        (F.col("cx").try_cast("double") + F.lit(dx)).alias("x"),
        (F.col("cy").try_cast("double") + F.lit(dy)).alias("y"),
    )


def current_map(maps: DataFrame) -> DataFrame:
    """The drawing with the greatest ``fetched_at`` (ties to the greatest ``map_id``)."""
    return maps.orderBy(F.desc("fetched_at"), F.desc("map_id")).limit(1)


def seat_position_load(maps: DataFrame, api: DataFrame, venue: VenueConfig) -> DataFrame:
    """Seat positions of the current drawing, one row per ``(SeatName, ZoneName)``.

    Icon seats and plain seats are unioned; a name repeated within a zone keeps
    its smallest ``x``, then ``y``; unnamed seats are dropped.
    """
    pos = svg_seat_positions(current_map(maps), venue)
    icons = resolve_icon_seats(pos, api, venue).select("SeatName", "ZoneName", "x", "y")
    plain = seat_name_from_element(pos).select(
        "SeatName", "ZoneName",
        F.col("cx").try_cast("double").alias("x"), F.col("cy").try_cast("double").alias("y"),
    )
    both = icons.unionByName(plain).where(F.col("SeatName").isNotNull())
    order = F.struct(F.col("x").isNull(), "x", F.col("y").isNull(), "y")
    return both.groupBy("SeatName", "ZoneName").agg(F.min(F.struct(order.alias("o"), "x", "y")).alias("p")).select(
        "SeatName", "ZoneName", "p.x", "p.y"
    )


_TEXT_EL = r"(?s)<text\b([^>]*)>(.*?)</text>"
_MATRIX = r"^\s*matrix\(\s*\d\s+\d\s+\d\s+\d\s+(\S+)\s+([^\s)]+)\s*\)\s*$"


def _attr(attrs, name: str):
    return F.regexp_extract(attrs, rf"""\b{name}\s*=\s*"([^"]*)\"""", 1)


def svg_text_labels(maps: DataFrame, venue: VenueConfig) -> DataFrame:
    """Lettered labels (classes ``lbl lbl-b`` plus ``lbl-x`` or ``lbl-y``) with their anchor."""
    els = maps.select(
        "map_id",
        F.inline(F.arrays_zip(
            F.regexp_extract_all("svg", F.lit(_TEXT_EL), 1).alias("attrs"),
            F.regexp_extract_all("svg", F.lit(_TEXT_EL), 2).alias("text"),
        )),
    )
    cls = F.split(F.trim(_attr(F.col("attrs"), "class")), r"\s+")
    tr = _attr(F.col("attrs"), "transform")
    keep = (
        F.array_contains(cls, "lbl") & F.array_contains(cls, "lbl-b")
        & (F.array_contains(cls, "lbl-x") | F.array_contains(cls, "lbl-y"))
        & tr.rlike(_MATRIX) & F.col("text").rlike("[A-Za-z]")
    )
    x = F.regexp_extract(tr, _MATRIX, 1).try_cast("double")
    y = F.regexp_extract(tr, _MATRIX, 2).try_cast("double") + F.lit(venue.label_y_shift)
    return els.where(keep).select("map_id", "text", x.alias("x"), y.alias("y"))
