"""Declared schemas for every landed table and every JSON payload.

Nothing is inferred: each source is read with one of these types, so a
malformed value becomes a null (or a quarantined row) instead of a new type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Landed tables -------------------------------------------------------------

API_PAYLOADS = _s(
    ("poll_id", LongType()),
    ("kind", StringType()),
    ("performance_id", LongType()),
    ("fetched_at", TimestampType()),
    ("landed_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
)
LISTING_PAGES = _s(
    ("poll_id", LongType()),
    ("page", IntegerType()),
    ("fetched_at", TimestampType()),
    ("landed_at", TimestampType()),
    ("body", StringType()),
)
PRODUCTION_PAGES = _s(
    ("url", StringType()),
    ("fetched_at", TimestampType()),
    ("status", IntegerType()),
    ("html", StringType()),
)
CAST_DOCS = _s(
    ("performance_id", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)
CAST_PAGES = _s(
    ("url", StringType()),
    ("fetched_at", TimestampType()),
    ("html", StringType()),
)
HALL_MAPS = _s(
    ("map_id", LongType()),
    ("fetched_at", TimestampType()),
    ("svg", StringType()),
)
SEAT_STATUSES = _s(
    ("Id", IntegerType()),
    ("StatusCode", StringType()),
    ("Description", StringType()),
)
ATTENDANCE = _s(
    ("viewer_id", LongType()),
    ("timestamp_str", StringType()),
    ("noted_at", TimestampType()),
)
VIEWER_FILTERS = _s(
    ("viewer_id", LongType()),
    ("filter_text", StringType()),
    ("saved_at", TimestampType()),
)

TABLES = {
    "api_payloads": API_PAYLOADS,
    "listing_pages": LISTING_PAGES,
    "production_pages": PRODUCTION_PAGES,
    "cast_docs": CAST_DOCS,
    "cast_pages": CAST_PAGES,
    "hall_maps": HALL_MAPS,
    "seat_statuses": SEAT_STATUSES,
    "attendance": ATTENDANCE,
    "viewer_filters": VIEWER_FILTERS,
}

# Box-office payload bodies (JSON arrays of records) ------------------------

SEAT_RECORD = _s(
    ("Id", LongType()),
    ("SeatRow", StringType()),
    ("SeatNumber", StringType()),
    ("ScreenId", LongType()),
    ("SectionId", LongType()),
    ("ZoneId", LongType()),
    ("SeatStatusId", IntegerType()),
    ("StatusChangedAt", StringType()),
)
PRICE_RECORD = _s(
    ("ZoneId", LongType()),
    ("PriceTypeId", LongType()),
    ("Price", DoubleType()),
    ("Enabled", BooleanType()),
    ("PerformanceId", LongType()),
)
ZONE_RECORD = _s(
    (
        "Zone",
        _s(
            ("Id", LongType()),
            ("Description", StringType()),
            ("ZoneGroup", _s(("Id", LongType()), ("AliasDescription", StringType()))),
        ),
    ),
)
PRICE_TYPE_RECORD = _s(
    ("Id", LongType()),
    ("Description", StringType()),
    ("ShortDescription", StringType()),
)

PAYLOAD_RECORDS = {
    "seats": SEAT_RECORD,
    "prices": PRICE_RECORD,
    "zones": ZONE_RECORD,
    "price_types": PRICE_TYPE_RECORD,
}

# Listing feed (JSON:API document) ------------------------------------------

LINKS = _s(("data", ArrayType(_s(("id", StringType()), ("type", StringType())))))
LISTING_DOC = _s(
    (
        "data",
        ArrayType(
            _s(
                ("type", StringType()),
                ("id", StringType()),
                (
                    "attributes",
                    _s(
                        ("title", StringType()),
                        ("slug", StringType()),
                        ("isCancelled", BooleanType()),
                        ("sourceType", StringType()),
                        (
                            "performances",
                            ArrayType(
                                _s(
                                    ("date", StringType()),
                                    ("performanceType", StringType()),
                                    ("endDate", StringType()),
                                )
                            ),
                        ),
                    ),
                ),
                ("relationships", _s(("locations", LINKS))),
            )
        ),
    ),
    (
        "included",
        ArrayType(
            _s(
                ("type", StringType()),
                ("id", StringType()),
                ("attributes", _s(("title", StringType()))),
            )
        ),
    ),
)

# The same page with only what tells whether its poll is complete.
LISTING_EXTENT = _s(("data", ArrayType(_s(("id", StringType())))), ("meta", _s(("of", IntegerType()))))

# Production page embedded state ---------------------------------------------

PAGE_STATE = _s(
    ("production", _s(("id", StringType()), ("title", StringType()), ("slug", StringType()))),
    (
        "activities",
        ArrayType(
            _s(
                ("id", StringType()),
                ("date", StringType()),
                ("title", StringType()),
                ("performanceType", StringType()),
            )
        ),
    ),
)

# Cast documents --------------------------------------------------------------

CAST_DOC = _s(
    ("data", ArrayType(_s(("id", StringType()), ("type", StringType())))),
    (
        "included",
        ArrayType(
            _s(
                ("type", StringType()),
                ("id", StringType()),
                (
                    "attributes",
                    _s(
                        ("name", StringType()),
                        ("role", StringType()),
                        ("slug", StringType()),
                        ("title", StringType()),
                    ),
                ),
            )
        ),
    ),
)

# Stored datasets ---------------------------------------------------------------

CASTS = _s(
    ("season_id", StringType()),
    ("performance_id", StringType()),
    ("slug", StringType()),
    ("role", StringType()),
    ("name", StringType()),
    ("replaced_name", StringType()),
    ("is_replacing", BooleanType()),
    ("url", StringType()),
)

EVENTS = _s(
    ("type", StringType()),
    ("productionId", LongType()),
    ("location", StringType()),
    ("timestamp", TimestampType()),
    ("title", StringType()),
    ("slug", StringType()),
    ("performanceType", StringType()),
    ("date", DateType()),
    ("time", StringType()),
    ("day", StringType()),
    ("url", StringType()),
    ("performanceId", StringType()),
)

SEAT_TABLE = _s(
    ("PerformanceId", LongType()),
    ("SeatId", LongType()),
    ("SectionId", LongType()),
    ("poll_id", LongType()),
    ("fetched_at", TimestampType()),
    ("ZoneId", LongType()),
    ("ZoneName", StringType()),
    ("ZoneNameGeneral", StringType()),
    ("SeatRow", StringType()),
    ("SeatNumber", StringType()),
    ("SeatName", StringType()),
    ("PriceTypeId", LongType()),
    ("Price", DoubleType()),
    ("SeatStatusId", IntegerType()),
    ("SeatStatusStr", StringType()),
    ("seat_available", BooleanType()),
    ("x", DoubleType()),
    ("y", DoubleType()),
)

SEAT_POSITIONS = _s(
    ("SeatName", StringType()),
    ("ZoneName", StringType()),
    ("x", DoubleType()),
    ("y", DoubleType()),
)
