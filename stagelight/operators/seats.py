"""Seat availability and prices from box-office responses.

Partitioning: payloads of every kind are de-duplicated (and so hash-partitioned)
on ``poll_id``. A poll is bounded by the size of the hall, so per-poll work is
skew-free even when one performance is polled far more than the others. Each
poll's cheapest price per zone and its zone names are computed inside the row
with higher-order functions, so seat records are exploded after the join and
never shuffled on their own; one-row-per-seat picks group by keys that start
with ``poll_id`` and reuse the existing partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagelight import schemas
from stagelight.config import VenueConfig
from stagelight.functions.coerce import rgb_to_hex
from stagelight.functions.text import trim_unicode
from stagelight.functions.urls import seat_view_url
from stagelight.operators.runs import value_changes, value_runs
from stagelight.sources.payloads import parsed_payloads, payload_index, prune


def effective_price(price: Column, enabled: Column) -> Column:
    """A price counts only where ``Enabled`` is true; otherwise it is null."""
    return F.when(enabled == F.lit(True), price)


def _first_per_key(sorted_arr: Column) -> Column:
    """Keep the first element of each run of equal ``k`` in an array sorted by ``k``.

    The array is bound to a lambda variable first: used as an expression inside
    the filter, it would be sorted anew for every element.
    """
    return F.transform(
        F.array(sorted_arr),
        lambda arr: F.filter(arr, lambda x, i: (i == 0) | ~F.element_at(arr, i)["k"].eqNullSafe(x["k"])),
    )[0]


def zone_price_map(records: Column) -> Column:
    """Per zone of one prices payload, its cheapest entry: lowest price (nulls last), then type id.

    Returns ``map<ZoneId, struct<Price, PriceTypeId>>``.
    """
    entries = F.transform(
        F.filter(records, lambda r: r["ZoneId"].isNotNull()),
        lambda r: F.struct(
            r["ZoneId"].alias("k"),
            effective_price(r["Price"], r["Enabled"]).isNull().alias("n"),
            effective_price(r["Price"], r["Enabled"]).alias("p"),
            r["PriceTypeId"].isNull().alias("tn"),
            r["PriceTypeId"].alias("t"),
        ),
    )
    firsts = _first_per_key(F.array_sort(entries))
    return F.map_from_entries(
        F.transform(firsts, lambda x: F.struct(x["k"], F.struct(x["p"].alias("Price"), x["t"].alias("PriceTypeId"))))
    )


def zone_name_map(records: Column) -> Column:
    """Per zone of one zones payload, the zone group's ``AliasDescription``."""
    entries = F.transform(
        F.filter(records, lambda r: r["Zone"]["Id"].isNotNull()),
        lambda r: F.struct(r["Zone"]["Id"].alias("k"), r["Zone"]["ZoneGroup"]["AliasDescription"].alias("a")),
    )
    firsts = _first_per_key(F.array_sort(entries))
    return F.map_from_entries(F.transform(firsts, lambda x: F.struct(x["k"], x["a"])))


def flatten_zones(api: DataFrame, venue: VenueConfig) -> DataFrame:
    """Zone records of every usable zones payload, unnested: the zone name is the group's alias."""
    p = parsed_payloads(api, "zones")
    z = p.select("poll_id", F.col("performance_id").alias("PerformanceId"), F.posexplode("records").alias("pos", "r"))
    return z.select(
        "poll_id", "PerformanceId", F.col("r.Zone.Id").alias("ZoneId"),
        F.col("r.Zone.Description").alias("Description"), F.col("r.Zone.ZoneGroup.Id").alias("ZoneGroupId"),
        F.col("r.Zone.ZoneGroup.AliasDescription").alias("ZoneName"),
        general_zone(F.col("r.Zone.ZoneGroup.AliasDescription"), venue).alias("ZoneNameGeneral"),
        F.col("r.Zone.ZoneGroup.AliasDescription").isin(list(venue.zone_whitelist)).alias("on_map"),
    )


def general_zone(zone: Column, venue: VenueConfig) -> Column:
    """Boxes and slips fold into their parent zone; other zones stay as they are."""
    pairs = []
    for child, parent in venue.zone_parent:
        pairs += [F.lit(child), F.lit(parent)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), zone), zone)


def _bigint(c: Column) -> Column:
    return c.cast("bigint")


# Per-poll counts ---------------------------------------------------------------


def availability_timeline(api: DataFrame) -> DataFrame:
    """Counts per usable seats poll: records, free (status 0), null status, changed since opening.

    Each landed copy is reduced to one narrow row where it lies; copies of a
    poll give equal rows, which are then collapsed by ``poll_id``.
    """
    p = parsed_payloads(api, "seats", prune(schemas.SEAT_RECORD, ["SeatStatusId", "StatusChangedAt"]), dedupe=False)
    r = F.col("records")
    return p.select(
        F.col("performance_id").alias("PerformanceId"),
        "poll_id",
        "fetched_at",
        _bigint(F.size(r)).alias("seats"),
        _bigint(F.size(F.filter(r, lambda x: x["SeatStatusId"] == 0))).alias("available"),
        _bigint(F.size(F.filter(r, lambda x: x["SeatStatusId"].isNull()))).alias("null_status"),
        _bigint(F.size(F.filter(r, lambda x: x["StatusChangedAt"].isNotNull()))).alias("sold_since_open"),
    ).dropDuplicates(["poll_id"])


# Seat x price joins ----------------------------------------------------------------

_SEAT_FIELDS = ["Id", "SeatRow", "SeatNumber", "ScreenId", "SectionId", "ZoneId", "SeatStatusId"]


def _polls_with_prices(api: DataFrame) -> DataFrame:
    """Usable seats payloads joined to their poll's per-zone cheapest prices, on ``poll_id``."""
    seats = parsed_payloads(api, "seats", prune(schemas.SEAT_RECORD, _SEAT_FIELDS))
    prices = parsed_payloads(api, "prices").select("poll_id", zone_price_map(F.col("records")).alias("price_map"))
    return seats.join(prices, "poll_id")


def _pick_min(order: list[Column], keep: list[str]) -> Column:
    """Aggregate that keeps the row with the smallest ``order`` tuple, carrying ``keep`` columns."""
    return F.min(F.struct(*order, F.struct(*keep).alias("row")))


def cheapest_price_per_seat(api: DataFrame) -> DataFrame:
    """Lowest enabled price per ``(poll_id, SeatId, SectionId)`` in every poll with seats and prices.

    Seats whose zone has no price record vanish; no zone whitelist applies.
    """
    j = _polls_with_prices(api)
    s = j.select(
        "poll_id", F.col("performance_id").alias("PerformanceId"), "price_map",
        F.posexplode("records").alias("pos", "r"),
    )
    best = F.try_element_at(F.col("price_map"), F.col("r.ZoneId"))
    s = s.where(F.col("r.ZoneId").isNotNull() & F.map_contains_key("price_map", F.col("r.ZoneId"))).select(
        "poll_id", "PerformanceId", "pos",
        F.col("r.Id").alias("SeatId"), F.col("r.SectionId").alias("SectionId"), F.col("r.ZoneId").alias("ZoneId"),
        best["Price"].alias("Price"), best["PriceTypeId"].alias("PriceTypeId"),
    )
    g = s.groupBy("poll_id", "SeatId", "SectionId").agg(
        _pick_min(
            [F.col("Price").isNull(), F.col("Price"), F.col("PriceTypeId").isNull(), F.col("PriceTypeId"),
             F.col("pos")],
            ["PerformanceId", "ZoneId", "PriceTypeId", "Price"],
        ).alias("m")
    )
    return g.select(
        "poll_id", "SeatId", "SectionId", "m.row.PerformanceId", "m.row.ZoneId", "m.row.PriceTypeId", "m.row.Price"
    )


def latest_seat_polls(api: DataFrame) -> DataFrame:
    """Each performance's latest usable seats poll: greatest ``fetched_at``, then ``poll_id``.

    Works on the narrow per-poll index and aggregates with a map-side combine,
    so a heavily polled performance does not load one task.
    """
    idx = payload_index(api, "seats").where(F.col("reason").isNull())
    return idx.groupBy("performance_id").agg(F.max(F.struct("fetched_at", "poll_id")).alias("m")).select(
        F.col("performance_id").alias("PerformanceId"), F.col("m.poll_id").alias("poll_id"),
        F.col("m.fetched_at").alias("fetched_at"),
    )


def seat_status_labels(statuses: DataFrame) -> DataFrame:
    """Seat statuses with their display label ``Id (StatusCode)``."""
    return statuses.select(
        "Id", "StatusCode", "Description",
        F.concat(F.col("Id").cast("string"), F.lit(" ("), F.col("StatusCode"), F.lit(")")).alias("SeatStatusStr"),
    )


def _place(zone: Column, *seat: Column) -> Column:
    """A seat of the drawing as one text; null without a seat name."""
    return F.concat(F.char_length(zone).cast("string"), F.lit(":"), zone, *seat)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where a lambda function inside reads it."""
    return F.transform(F.array(value), use)[0]


def _zones_on_map(price_map: Column, zone_map: Column, venue: VenueConfig) -> Column:
    """Per priced zone that the map shows: its cheapest price, in the order that picks between them, and its names."""
    whitelist = list(venue.zone_whitelist)
    shown = F.filter(F.map_entries(price_map), lambda e: F.try_element_at(zone_map, e["key"]).isin(whitelist))

    def names(zone: Column) -> Column:
        general = general_zone(zone, venue)
        return F.struct(zone.alias("zone"), general.alias("general"), _place(general).alias("place"))

    return F.map_from_entries(F.transform(shown, lambda e: F.struct(e["key"], F.struct(
        F.struct(e["value"]["Price"].isNull().alias("n"), e["value"]["Price"].alias("price"),
                 e["value"]["PriceTypeId"].isNull().alias("tn"), e["value"]["PriceTypeId"].alias("type")).alias("best"),
        _bound(F.try_element_at(zone_map, e["key"]), names).alias("names"),
    ))))


def _seats_of_poll(records: Column, price_map: Column, zone_map: Column, drawn: Column, venue: VenueConfig) -> Column:
    """The seats of one poll that are priced and among the ``drawn`` places, one for each seat and section.

    Of repeated records the cheapest counts. It is picked inside the poll's array:
    grouping seats as rows would sort the seats of all performances, which take far
    more room than the arrays they come from.
    """
    def entries(zones: Column) -> Column:
        priced = F.filter(records, lambda r: r["ZoneId"].isNotNull() & F.map_contains_key(zones, r["ZoneId"]))

        def entry(r: Column, i: Column) -> Column:
            zone = F.try_element_at(zones, r["ZoneId"])
            return F.struct(F.struct(r["Id"], r["SectionId"]).alias("k"), zone["best"].alias("best"), i.alias("pos"), zone["names"].alias("names"),
                            F.concat(zone["names"]["place"], r["SeatRow"], r["SeatNumber"]).alias("place"), r.alias("r"))

        return F.transform(priced, entry)

    def placed(found: Column) -> Column:
        missing = F.array_except(F.transform(found, lambda e: e["place"]), drawn)
        return _bound(missing, lambda m: F.filter(found, lambda e: ~F.exists(m, lambda p: p.eqNullSafe(e["place"]))))

    return _first_per_key(F.sort_array(_bound(_bound(_zones_on_map(price_map, zone_map, venue), entries), placed)))


def seat_table(
    api: DataFrame,
    statuses: DataFrame,
    positions: DataFrame,
    venue: VenueConfig,
    available_ids: tuple[int, ...] | None = None,
    polls: DataFrame | None = None,
) -> DataFrame:
    """One priced, positioned, labelled row per seat of each chosen poll.

    ``polls`` holds ``(PerformanceId, poll_id, fetched_at)``; by default each
    performance's latest usable seats poll. A poll without usable prices and
    zones payloads gives no rows.
    """
    available_ids = tuple(available_ids if available_ids is not None else venue.available_status_ids)
    polls = polls if polls is not None else latest_seat_polls(api)
    # One small row per performance; fixed once so the three payload kinds reuse it. Every task
    # gets them all, so that response bodies are parsed where they lie and never shuffled.
    ids = polls.select("poll_id").checkpoint(eager=True)
    chosen = api.join(F.broadcast(ids), "poll_id", "left_semi")
    seats = parsed_payloads(chosen, "seats", prune(schemas.SEAT_RECORD, _SEAT_FIELDS))
    prices = parsed_payloads(chosen, "prices").select("poll_id", zone_price_map(F.col("records")).alias("price_map"))
    zones = parsed_payloads(chosen, "zones").select("poll_id", zone_name_map(F.col("records")).alias("zone_map"))
    pos = positions.select("SeatName", F.col("ZoneName").alias("ZoneNameGeneral"), "x", "y")
    # Positions come from one seat-map drawing: one row per seat of the hall.
    drawn = pos.agg(F.collect_set(_place(F.col("ZoneNameGeneral"), F.col("SeatName"))).alias("drawn"))
    j = seats.join(prices, "poll_id").join(zones, "poll_id").crossJoin(F.broadcast(drawn))
    s = j.select(
        "poll_id", F.col("performance_id").alias("PerformanceId"), "fetched_at",
        F.explode(_seats_of_poll(F.col("records"), F.col("price_map"), F.col("zone_map"), F.col("drawn"), venue)).alias("s"),
    )
    r = F.col("s.r")
    g = s.select(
        "poll_id", "PerformanceId", "fetched_at", r["Id"].alias("SeatId"), r["SectionId"].alias("SectionId"),
        r["ZoneId"].alias("ZoneId"), F.col("s.names.zone").alias("ZoneName"), F.col("s.names.general").alias("ZoneNameGeneral"),
        r["SeatRow"].alias("SeatRow"), r["SeatNumber"].alias("SeatNumber"),
        F.concat(r["SeatRow"], r["SeatNumber"]).alias("SeatName"), F.col("s.best.type").alias("PriceTypeId"),
        F.col("s.best.price").alias("Price"), r["SeatStatusId"].alias("SeatStatusId"),
    ).join(F.broadcast(pos), ["SeatName", "ZoneNameGeneral"], "inner")
    labels = seat_status_labels(statuses).select(F.col("Id").alias("SeatStatusId"), "SeatStatusStr")
    g = g.join(labels, "SeatStatusId", "left")
    status_str = F.when((F.col("SeatStatusId") == 0) & F.col("Price").isNull(), F.lit("Not enabled")).otherwise(
        F.col("SeatStatusStr")
    )
    avail = F.coalesce(F.col("SeatStatusId").isin(list(available_ids)), F.lit(False))
    return g.select(
        "PerformanceId", "SeatId", "SectionId", "poll_id", "fetched_at", "ZoneId", "ZoneName", "ZoneNameGeneral",
        "SeatRow", "SeatNumber", "SeatName", "PriceTypeId", "Price", "SeatStatusId",
        status_str.alias("SeatStatusStr"), avail.alias("seat_available"), "x", "y",
    )


SEAT_AVAILABILITY_COLUMNS = [
    "PerformanceId", "SeatId", "SectionId", "poll_id", "ZoneId", "ZoneName", "ZoneNameGeneral", "SeatRow",
    "SeatNumber", "SeatName", "PriceTypeId", "Price", "SeatStatusId", "SeatStatusStr", "seat_available", "x", "y",
]


# Summaries over the seat table ----------------------------------------------------


def available_seat_count(seats: DataFrame) -> DataFrame:
    """Per performance: seats, free seats, priced free seats and the cheapest free price."""
    a = F.col("seat_available")
    return seats.groupBy("PerformanceId").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("seats"),
        F.count_if(a).cast("bigint").alias("available_seats"),
        F.count_if(a & F.col("Price").isNotNull()).cast("bigint").alias("priced_available_seats"),
        F.min(F.when(a, F.col("Price"))).alias("cheapest_available_price"),
    )


def zone_availability_summary(seats: DataFrame) -> DataFrame:
    """Per performance and folded zone: seats, free seats and the free price range."""
    a = F.col("seat_available")
    return seats.groupBy("PerformanceId", "ZoneNameGeneral").agg(
        F.count(F.lit(1)).alias("seats"),
        F.count_if(a).cast("bigint").alias("available"),
        F.min(F.when(a, F.col("Price"))).alias("min_price"),
        F.max(F.when(a, F.col("Price"))).alias("max_price"),
    )


def price_label(p: Column) -> Column:
    """``£`` and the price truncated towards zero to an integer."""
    whole = F.when(p >= 0, F.floor(p)).otherwise(F.ceil(p))
    return F.when(p.isNotNull(), F.concat(F.lit("£"), whole.cast("bigint").cast("string")))


def price_band_rank(seats: DataFrame, venue: VenueConfig) -> DataFrame:
    """Distinct prices per performance ranked from dearest; one colour slot per label.

    Prices sharing a label take the slot of the cheapest among them; slots past
    the palette size are null. A performance holds one poll, so the windows are
    bounded by the size of the hall.
    """
    d = seats.where(F.col("Price").isNotNull()).select("PerformanceId", "Price").distinct()
    r = d.withColumn("price_rank", F.dense_rank().over(Window.partitionBy("PerformanceId").orderBy(F.desc("Price"))))
    r = r.withColumn("label", price_label(F.col("Price")))
    slot = F.max("price_rank").over(Window.partitionBy("PerformanceId", "label"))
    return r.select(
        "PerformanceId", "Price", F.col("price_rank").cast("int").alias("price_rank"), "label",
        F.when(slot <= venue.price_band_colours, slot).cast("int").alias("colour_index"),
    )


def hall_chart_rows(seats: DataFrame, bands: DataFrame) -> DataFrame:
    """Per seat: the price shown (free seats only), its label, marker symbol and colour slot."""
    shown = F.when(F.col("seat_available"), F.col("Price"))
    s = seats.select(
        "PerformanceId", "SeatId", "SectionId", "x", "y", shown.alias("shown_price"),
    ).withColumn("label", F.coalesce(price_label(F.col("shown_price")), F.lit("Not available")))
    slots = bands.select("PerformanceId", "label", "colour_index").distinct()
    s = s.join(slots, ["PerformanceId", "label"], "left")
    return s.select(
        "PerformanceId", "SeatId", "SectionId", "x", "y", "shown_price", "label",
        F.when(F.col("shown_price").isNotNull(), F.lit("circle-open")).otherwise(F.lit("circle")).alias("symbol"),
        F.when(F.col("label") != "Not available", F.col("colour_index")).cast("int").alias("colour_index"),
    )


def price_legend(chart: DataFrame, venue: VenueConfig) -> DataFrame:
    """Per performance and label of its seat map: the seats and the colour, as rgb and as hexadecimal text."""
    labels = chart.groupBy("PerformanceId", "label").agg(F.count(F.lit(1)).alias("seats"), F.max("colour_index").alias("slot"))
    palette = F.array(*(F.lit(c) for c in venue.price_palette))
    rgb = F.when(F.col("label") == "Not available", F.lit(venue.unavailable_colour)).otherwise(F.try_element_at(palette, F.col("slot")))
    return labels.select("PerformanceId", "label", "seats", rgb.alias("rgb"), rgb_to_hex(rgb).alias("hex"))


def seats_together(seats: DataFrame, party: int) -> DataFrame:
    """Blocks of at least ``party`` neighbouring free, priced seats and the cheapest total price for the party.

    Only seat numbers of digits have neighbours. A place that is listed more
    than once has the lowest price at which it is free.
    """
    row = ["PerformanceId", "ZoneNameGeneral", "SeatRow"]
    free = seats.where(F.col("seat_available") & F.col("Price").isNotNull() & F.col("SeatNumber").rlike("^[0-9]{1,9}$"))
    free = free.groupBy(*row, F.col("SeatNumber").cast("bigint").alias("n")).agg(F.min("Price").alias("price"))
    free = free.withColumn("block", F.col("n") - F.row_number().over(Window.partitionBy(*row).orderBy("n")))
    side_by_side = Window.partitionBy(*row, "block").orderBy("n").rowsBetween(1 - party, 0)
    free = free.withColumn("total", F.when(F.count("n").over(side_by_side) == party, F.sum("price").over(side_by_side)))
    blocks = free.groupBy(*row, "block").agg(
        F.min("n").alias("first_seat"), F.max("n").alias("last_seat"), F.count("n").alias("seats"),
        F.min("total").alias("party_price"),
    )
    return blocks.where(F.col("seats") >= party).drop("block")


def stage_geometry(seats: DataFrame, venue: VenueConfig) -> DataFrame:
    """Stage position from the front-row end seats of the stalls."""
    near, far = venue.stage_depth
    f = seats.where((F.col("ZoneNameGeneral") == venue.stage_zone) & F.col("SeatName").isin(list(venue.stage_seats)))
    g = f.groupBy("PerformanceId").agg(
        F.min("x").alias("x_min"), F.max("x").alias("x_max"), F.avg("x").alias("x_mean"), F.avg("y").alias("y_mean")
    )
    return g.select("*", (F.col("y_mean") + near).alias("stage_y_from"), (F.col("y_mean") + far).alias("stage_y_to"))


def filter_status_ids(text: Column, venue: VenueConfig) -> Column:
    """A typed comma list of status ids as an array.

    Junk parts are skipped; nothing valid means the default list; any negative
    value turns the list into the complement of all absolute values within
    ``0..max_status_id``.
    """
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda p: trim_unicode(p))
    kept = F.transform(
        F.filter(parts, lambda p: p.rlike(r"^[+-]?[0-9]+$") & p.try_cast("int").isNotNull()),
        lambda p: p.try_cast("int"),
    )
    default = F.array(*[F.lit(i) for i in venue.default_filter_status_ids])
    complement = F.array_except(
        F.sequence(F.lit(0), F.lit(venue.max_status_id)), F.transform(kept, lambda v: F.abs(v))
    )
    return (
        F.when(F.size(kept) == 0, default)
        .when(F.exists(kept, lambda v: v < 0), complement)
        .otherwise(kept)
    )


def status_filter_seats(filters: DataFrame, seats: DataFrame, venue: VenueConfig) -> DataFrame:
    """Each saved filter's status ids and how many seat-table rows match them.

    Seats are counted per status first, then joined on status id, so the match
    is an equi-join on a table with one row per status.
    """
    f = filters.select("viewer_id", "saved_at", "filter_text").distinct()
    f = f.withColumn("status_ids", filter_status_ids(F.col("filter_text"), venue))
    per_status = seats.groupBy("SeatStatusId").agg(F.count(F.lit(1)).alias("n"))
    ex = f.select("viewer_id", "saved_at", "filter_text", F.explode(F.array_distinct("status_ids")).alias("SeatStatusId"))
    counts = ex.join(per_status, "SeatStatusId", "inner").groupBy("viewer_id", "saved_at", "filter_text").agg(
        F.sum("n").alias("matching_seats")
    )
    fa, ca = f.alias("f"), counts.alias("c")
    key = ["viewer_id", "saved_at", "filter_text"]
    out = fa.join(ca, [F.col(f"f.{k}").eqNullSafe(F.col(f"c.{k}")) for k in key], "left")
    return out.select(
        *[F.col(f"f.{k}").alias(k) for k in key], F.col("f.status_ids").alias("status_ids"),
        F.coalesce(F.col("c.matching_seats"), F.lit(0)).cast("bigint").alias("matching_seats"),
    )


# Changes between polls --------------------------------------------------------------


def seat_statuses_by_poll(api: DataFrame) -> DataFrame:
    """The status and zone of each seat id in each usable seats poll; a repeated id keeps its first record."""
    p = parsed_payloads(api, "seats", prune(schemas.SEAT_RECORD, ["Id", "ZoneId", "SeatStatusId"]))
    # Repeated ids are dropped inside the poll's array: grouping its seats as rows would sort them all in memory.
    entries = F.transform("records", lambda r, i: F.struct(r["Id"].alias("k"), i.alias("pos"), r["ZoneId"].alias("ZoneId"), r["SeatStatusId"].alias("status")))
    r = p.select("poll_id", F.col("performance_id").alias("PerformanceId"), "fetched_at", F.explode(_first_per_key(F.array_sort(entries))).alias("r"))
    return r.select("poll_id", F.col("r.k").alias("SeatId"), "PerformanceId", "fetched_at", "r.ZoneId", "r.status")


def seat_status_transitions(api: DataFrame) -> DataFrame:
    """Every change of a seat's status between consecutive polls of its performance."""
    readings = seat_statuses_by_poll(api).withColumnRenamed("status", "value")
    return value_changes(readings, ["PerformanceId", "SeatId"]).select(
        "PerformanceId", "SeatId", "poll_id", "fetched_at", "prev_poll_id", F.col("old_value").alias("from_status"),
        F.col("new_value").alias("to_status"),
    )


def seat_hold_durations(api: DataFrame) -> DataFrame:
    """How long seats stay in each status, per performance and zone.

    A stay lasts until the seat's next status is first seen. The last one lasts
    until the seat's last poll and has not ended. It counts for the zone of its
    first poll.
    """
    r = seat_statuses_by_poll(api).where(F.col("SeatId").isNotNull())
    key = ["PerformanceId", "SeatId"]
    runs = value_runs(r.withColumnRenamed("status", "value"), key, ("ZoneId",))
    ended_at = F.lead("first").over(Window.partitionBy(*key).orderBy("first"))["fetched_at"]
    us = _micros(F.col("first.fetched_at"), F.coalesce(ended_at, "last.fetched_at"))
    runs = runs.select("PerformanceId", "first.ZoneId", F.col("value").alias("SeatStatusId"), us.alias("us"),
                       F.when(ended_at.isNotNull(), us).alias("ended_us"))
    ended = F.col("ended_us")
    return runs.groupBy("PerformanceId", "ZoneId", "SeatStatusId").agg(
        F.count(F.lit(1)).alias("runs"), F.count(ended).alias("ended_runs"), (F.sum("us") / 1e6).alias("held_s"),
        (F.try_divide(F.sum(ended), F.count(ended)) / 1e6).alias("mean_ended_s"),
    )


def _micros(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def price_records(api: DataFrame) -> DataFrame:
    """Every record of every usable prices payload, with its effective price."""
    p = parsed_payloads(api, "prices")
    return p.select("poll_id", "performance_id", "fetched_at", F.posexplode("records").alias("pos", "r")).select(
        "poll_id", F.col("performance_id").alias("PerformanceId"), "fetched_at", "pos",
        F.col("r.ZoneId").alias("ZoneId"), F.col("r.PriceTypeId").alias("PriceTypeId"),
        effective_price(F.col("r.Price"), F.col("r.Enabled")).alias("price"),
    )


def price_change_log(api: DataFrame) -> DataFrame:
    """Every change of an effective zone price between consecutive price polls of a performance."""
    key = ["PerformanceId", "ZoneId", "PriceTypeId"]
    readings = price_records(api).groupBy(*key, "poll_id", "fetched_at").agg(F.min("price").alias("value"))
    return value_changes(readings, key).select(
        *key, "poll_id", "fetched_at", F.col("old_value").alias("old_price"), F.col("new_value").alias("new_price")
    )


def price_ladder_history(api: DataFrame) -> DataFrame:
    """Per performance and zone: the steps of its cheapest enabled price over the polls, and how long each held.

    A poll without an enabled price is a step without price; polls that do not
    list the zone are passed over.
    """
    key = ["PerformanceId", "ZoneId"]
    readings = price_records(api).where(F.col("ZoneId").isNotNull()).groupBy(*key, "poll_id", "fetched_at").agg(
        F.min("price").alias("value")
    )
    w = Window.partitionBy(*key).orderBy("first")
    steps = value_runs(readings, key).select(
        *key, F.row_number().over(w).alias("step"), F.col("value").alias("price"), "polls",
        F.col("first.fetched_at").alias("held_from"),
        F.coalesce(F.lead("first").over(w)["fetched_at"], F.col("last.fetched_at")).alias("held_to"),
    )
    return steps.withColumn("held_s", _micros(F.col("held_from"), F.col("held_to")) / 1e6)


def unpriced_performances(api: DataFrame) -> DataFrame:
    """Polls whose prices payload is a valid array with no enabled, non-null price."""
    p = parsed_payloads(api, "prices")
    has_price = F.exists("records", lambda r: (r["Enabled"] == F.lit(True)) & r["Price"].isNotNull())
    return p.where(~has_price).select(
        "poll_id", "performance_id", "fetched_at",
        F.when(F.size("records") == 0, F.lit("empty")).otherwise(F.lit("none enabled")).alias("reason"),
    )


def price_type_list(api: DataFrame) -> DataFrame:
    """Price types with descriptions from the latest payload listing each, and how many polls list it."""
    p = parsed_payloads(api, "price_types")
    r = p.select("poll_id", "fetched_at", F.inline("records"))
    g = r.where(F.col("Id").isNotNull()).groupBy("Id").agg(
        F.max(F.struct("fetched_at", "poll_id", "Description", "ShortDescription")).alias("m"),
        F.count_distinct("poll_id").alias("polls"),
    )
    return g.select("Id", "m.Description", "m.ShortDescription", "polls")


def derive_seat_columns(api: DataFrame, venue: VenueConfig) -> DataFrame:
    """Seat names and view-from-seat picture links; a repeated seat id keeps its first record."""
    p = parsed_payloads(api, "seats", prune(schemas.SEAT_RECORD, ["Id", "SeatRow", "SeatNumber", "ScreenId"]))
    r = p.select("poll_id", "performance_id", F.posexplode("records").alias("pos", "r"))
    g = r.groupBy("poll_id", F.col("r.Id").alias("SeatId")).agg(
        F.min(F.struct("pos", F.col("performance_id").alias("PerformanceId"), "r")).alias("m")
    )
    return g.select(
        "poll_id", "SeatId", "m.PerformanceId",
        F.concat("m.r.SeatRow", "m.r.SeatNumber").alias("SeatName"),
        seat_view_url(F.col("m.r.SeatNumber"), F.col("m.r.SeatRow"), F.col("m.r.ScreenId"), venue).alias(
            "seat_view_url"
        ),
    )


def price_quantiles_by_zone(api: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of enabled prices per zone, with the exact count.

    ``percentile_approx`` keeps a bounded sketch per zone and merges partial
    sketches, so a dominant zone never gathers its values in one task.
    """
    r = price_records(api).where(F.col("price").isNotNull())
    g = r.groupBy("ZoneId").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return g.select("ZoneId", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
