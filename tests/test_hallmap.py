"""Seat-map drawings and page images: hand-built markup with odd elements."""

from __future__ import annotations

import datetime as dt
import json

from stagelight import schemas
from stagelight.config import DEFAULT_VENUE as V
from stagelight.operators import calendar as C
from stagelight.operators import hallmap as H

T0 = dt.datetime(2026, 1, 1)

# A made-up drawing: plain seats, a killed seat, a seat without coordinates,
# a repeated id, box icons, an element outside any zone, and labels.
SVG = """<svg><g id="Parterre">
<circle class="seat" id="seat-1-A-1" cx="10.5" cy="20"/>
<ellipse class="seat extra" id="seat-2-A-1" cx="22" cy="20"></ellipse>
<circle class="seat seat--killed" id="seat-3-A-1" cx="34" cy="20"/>
<circle class="seat" id="seat-4-A-1"/>
<circle class="seat" id="seat-1-A-1" cx="99" cy="99"/>
<circle class="notaseat" id="seat-5-A-1" cx="1" cy="1"/>
</g><g id="Grand-Circle">
<g class="seat" id="syos-custom-icon-501" transform="translate( 100.5 , 200 )"><rect width="9"/></g>
<g class="seat" id="syos-custom-icon-999" transform="translate(5, 6)"><rect/></g>
<g class="seat" id="syos-custom-icon-x" transform="translate(7, 8)"><rect/></g>
</g>
<circle class="seat" id="seat-9-Z-1" cx="0" cy="0"/>
<text class="lbl lbl-b lbl-x" transform="matrix(1 0 0 1 38.08 77.34)">PARTERRE</text>
<text class="lbl lbl-b lbl-y" transform="matrix(1 0 0 1 5 6)">12</text>
<text class="lbl lbl-c" transform="matrix(1 0 0 1 5 6)">ROW A</text>
<text class="lbl lbl-b lbl-y" transform="matrix(10 0 0 1 5 6)">BAD</text>
</svg>"""


def test_seat_elements_and_names(spark):
    maps = spark.createDataFrame([(1, T0, SVG)], schemas.HALL_MAPS)
    pos = {(r.ZoneName, r.element_id): (r.cx, r.cy) for r in H.svg_seat_positions(maps, V).collect()}
    assert pos == {("Parterre", "seat-1-A-1"): ("10.5", "20"), ("Parterre", "seat-2-A-1"): ("22", "20"),
                   ("Grand Circle", "syos-custom-icon-501"): ("100.5", "200"),
                   ("Grand Circle", "syos-custom-icon-999"): ("5", "6"),
                   ("Grand Circle", "syos-custom-icon-x"): ("7", "8")}
    names = {r.element_id: r.SeatName for r in H.seat_name_from_element(H.svg_seat_positions(maps, V)).collect()}
    assert names == {"seat-1-A-1": "A1", "seat-2-A-1": "A2"}


def test_icons_labels_and_position_table(spark):
    maps = spark.createDataFrame([(1, T0, SVG), (2, T0 - dt.timedelta(days=1), "<svg></svg>")], schemas.HALL_MAPS)
    body = json.dumps([{"Id": 501, "SeatRow": "Box 1", "SeatNumber": "2", "ZoneId": 0}])
    api = spark.createDataFrame([(1, "seats", 7, T0, T0, 200, body, None)], schemas.API_PAYLOADS)
    icons = {r.element_id: (r.SeatId, r.SeatName, r.x, r.y)
             for r in H.resolve_icon_seats(H.svg_seat_positions(maps, V), api, V).collect()}
    assert icons["syos-custom-icon-501"] == (501, "Box 12", 105.4, 205.35)
    assert icons["syos-custom-icon-999"][:2] == (999, None)
    assert icons["syos-custom-icon-x"][:2] == (None, None)
    table = sorted(tuple(r) for r in H.seat_position_load(maps, api, V).collect())
    assert table == [("A1", "Parterre", 10.5, 20.0), ("A2", "Parterre", 22.0, 20.0),
                     ("Box 12", "Grand Circle", 105.4, 205.35)]
    labels = sorted((r.text, r.x, r.y) for r in H.svg_text_labels(maps, V).collect())
    assert labels == [("PARTERRE", 38.08, 75.84)]


def test_page_image_urls(spark):
    pages = spark.createDataFrame([
        ("u1", T0, 200, '<img src="https://cdn/a.jpg" alt=""><img srcset="https://cdn/a.jpg 1x, https://cdn/b.jpg 2x">'),
        ("u2", T0, 503, "<IMG SRC='https://cdn/a.jpg'><img src=\"/local.jpg\"><p src=\"http://not-an-image\"></p>"),
    ], schemas.PRODUCTION_PAGES)
    got = sorted((r.image_url, r.pages) for r in C.page_image_urls(pages).collect())
    assert got == [("https://cdn/a.jpg", 2), ("https://cdn/a.jpg 1x, https://cdn/b.jpg 2x", 1)]
