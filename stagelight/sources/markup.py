"""Element extraction from HTML and SVG text that regular expressions cannot nest.

Each function runs the standard-library ``html.parser`` inside ``mapInPandas``:
Spark splits the rows across tasks, each task walks its own documents, and
only the extracted elements come back as rows. The document rows never pass
through the Spark driver.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from stagelight.config import VenueConfig
from stagelight.session import ship_by_value

ship_by_value(sys.modules[__name__])

_TRANSLATE = re.compile(r"translate\(\s*([^,\s)]+)\s*[,\s]\s*([^)\s]+)\s*\)")

SEAT_ELEMENT_SCHEMA = "map_id long, ZoneName string, element_id string, cx string, cy string, doc_pos int"


class _SeatWalker(HTMLParser):
    """Collects seat elements of a seat-map drawing, tagged with their zone group."""

    def __init__(self, zone_groups: dict[str, str]):
        super().__init__(convert_charrefs=True)
        self.zone_groups = zone_groups
        self.stack: list[str | None] = []
        self.out: list[tuple[str, str, str | None, str | None]] = []

    def _zone(self) -> str | None:
        for z in reversed(self.stack):
            if z is not None:
                return z
        return None

    def _seat(self, tag: str, attrs: dict[str, str | None]) -> None:
        classes = (attrs.get("class") or "").split()
        if "seat" not in classes or "seat--killed" in (attrs.get("class") or ""):
            return
        zone = self._zone()
        if zone is None:
            return
        if tag in ("circle", "ellipse"):
            cx, cy = attrs.get("cx"), attrs.get("cy")
        else:
            m = _TRANSLATE.search(attrs.get("transform") or "")
            cx, cy = (m.group(1).strip(), m.group(2).strip()) if m else (None, None)
        if cx is None or cy is None:
            return
        self.out.append((zone, attrs.get("id") or "", cx, cy))

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "g":
            self._seat(tag, a)
            self.stack.append(self.zone_groups.get(a.get("id") or ""))
        elif tag in ("circle", "ellipse"):
            self._seat(tag, a)

    def handle_startendtag(self, tag, attrs):
        a = dict(attrs)
        if tag == "g":
            self._seat(tag, a)
        elif tag in ("circle", "ellipse"):
            self._seat(tag, a)

    def handle_endtag(self, tag):
        if tag == "g" and self.stack:
            self.stack.pop()


def svg_seat_elements(maps: DataFrame, venue: VenueConfig) -> DataFrame:
    """Seat elements of every drawing: ``(map_id, ZoneName, element_id, cx, cy, doc_pos)``.

    One row per ``(map_id, ZoneName, element_id)``: a drawing is one row, so
    repeats are dropped inside the task that parses it.
    """
    groups = dict(venue.svg_zone_groups)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for map_id, svg in zip(b["map_id"], b["svg"]):
                if svg is None:
                    continue
                w = _SeatWalker(groups)
                w.feed(svg)
                w.close()
                seen: set[tuple[str, str]] = set()
                for i, (zone, eid, cx, cy) in enumerate(w.out):
                    # A repeated (zone, id) within one drawing keeps its first element.
                    if (zone, eid) in seen:
                        continue
                    seen.add((zone, eid))
                    rows.append((map_id, zone, eid, cx, cy, i))
            yield pd.DataFrame(rows, columns=["map_id", "ZoneName", "element_id", "cx", "cy", "doc_pos"])

    return maps.select("map_id", "svg").mapInPandas(walk, SEAT_ELEMENT_SCHEMA)


class _ListLinkWalker(HTMLParser):
    """Collects ``href`` values of ``<a>`` elements inside ``<ul>`` elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "ul":
            self.depth += 1
        elif tag == "a" and self.depth > 0:
            href = dict(attrs).get("href")
            if href is not None:
                self.hrefs.append(href)

    def handle_endtag(self, tag):
        if tag == "ul" and self.depth > 0:
            self.depth -= 1


def list_links(pages: DataFrame) -> DataFrame:
    """``(url, href)`` for every ``<a href>`` inside a ``<ul>``; entities decoded."""

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for url, html in zip(b["url"], b["html"]):
                if html is None:
                    continue
                w = _ListLinkWalker()
                w.feed(html)
                w.close()
                rows.extend((url, h) for h in w.hrefs)
            yield pd.DataFrame(rows, columns=["url", "href"])

    return pages.select("url", "html").mapInPandas(walk, "url string, href string")


class _CastSheetWalker(HTMLParser):
    """Collects role and name texts per cast block, in document order."""

    def __init__(self, block_cls: str, role_cls: str, name_cls: str):
        super().__init__(convert_charrefs=True)
        self.cls = (block_cls, role_cls, name_cls)
        self.stack: list[str] = []  # kind of each open div: block, role, name or other
        self.blocks: list[tuple[list[str], list[str]]] = []
        self.text: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag != "div":
            return
        classes = (dict(attrs).get("class") or "").split()
        block_cls, role_cls, name_cls = self.cls
        if block_cls in classes:
            self.blocks.append(([], []))
            self.stack.append("block")
        elif role_cls in classes and self._in_block():
            self.stack.append("role")
            self.text = []
        elif name_cls in classes and self._in_block():
            self.stack.append("name")
            self.text = []
        else:
            self.stack.append("other")

    def _in_block(self) -> bool:
        return "block" in self.stack

    def handle_data(self, data):
        if self.text is not None:
            self.text.append(data)

    def handle_endtag(self, tag):
        if tag != "div" or not self.stack:
            return
        kind = self.stack.pop()
        if kind in ("role", "name") and self.text is not None and self.blocks:
            roles, names = self.blocks[-1]
            (roles if kind == "role" else names).append("".join(self.text))
            self.text = None


CAST_PAIR_SCHEMA = "url string, block int, pos int, role string, name_text string"


def cast_sheet_pairs(pages: DataFrame, venue: VenueConfig) -> DataFrame:
    """Role and name texts of each cast block paired by position, up to the shorter list."""
    cls = (venue.cast_block_class, venue.cast_role_class, venue.cast_name_class)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for url, html in zip(b["url"], b["html"]):
                if html is None:
                    continue
                w = _CastSheetWalker(*cls)
                w.feed(html)
                w.close()
                for bi, (roles, names) in enumerate(w.blocks):
                    for pi, (r, n) in enumerate(zip(roles, names)):
                        rows.append((url, bi, pi, r, n))
            yield pd.DataFrame(rows, columns=["url", "block", "pos", "role", "name_text"])

    return pages.select("url", "html").mapInPandas(walk, CAST_PAIR_SCHEMA)
