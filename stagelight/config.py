"""Venue constants used by the jobs, gathered in one immutable object."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone


@dataclass(frozen=True)
class VenueConfig:
    """Everything that is specific to one house rather than to the code."""

    # Local time zone of the house.
    tz: str = "Europe/London"
    # Location title of the main stage in the listing feed.
    main_stage: str = "Main Hall"
    # Title of the open rehearsals, which are not real performances.
    rehearsal_title: str = "Members' Open Rehearsal"
    # Performance type of rehearsals in production pages.
    rehearsal_type: str = "Rehearsal"
    # House ensembles, present in every cast and never interesting as artists.
    ensembles: tuple[str, ...] = ("House Orchestra", "House Chorus")
    # Public web site and static asset hosts.
    site: str = "https://www.house.example"
    static_site: str = "https://static.house.example"
    api_site: str = "https://www.house.example/api"
    # Hall zones that appear on the seat map (the zone whitelist).
    zone_whitelist: tuple[str, ...] = (
        "Parterre",
        "Dress Circle",
        "Grand Circle",
        "Grand Circle Boxes",
        "Upper Circle",
        "Upper Circle Boxes",
        "Gallery",
        "Gallery Slips",
        "Access Spaces",
        "Companion Places",
    )
    # Boxes and slips fold into their parent zone.
    zone_parent: tuple[tuple[str, str], ...] = (
        ("Grand Circle Boxes", "Grand Circle"),
        ("Upper Circle Boxes", "Upper Circle"),
        ("Gallery Slips", "Gallery"),
    )
    # Seat-map drawing group ids and the zone names they stand for.
    svg_zone_groups: tuple[tuple[str, str], ...] = (
        ("Parterre", "Parterre"),
        ("Dress-Circle", "Dress Circle"),
        ("Grand-Circle", "Grand Circle"),
        ("Upper-Circle", "Upper Circle"),
        ("Gallery", "Gallery"),
    )
    # Seat status ids that count as free, by default.
    available_status_ids: tuple[int, ...] = (0,)
    # Status ids a saved filter falls back to when it holds nothing valid.
    default_filter_status_ids: tuple[int, ...] = (0, 4)
    # Status ids run from 0 to this value; negative filters complement within it.
    max_status_id: int = 19
    # Number of price-band colours and title colours on the charts.
    price_band_colours: int = 18
    title_colours: int = 18
    # Price-band colours from the dearest band down, and the colour of seats that are not for sale.
    price_palette: tuple[str, ...] = (
        "rgb(250,53,38)", "rgb(251,32,204)", "rgb(47,249,254)", "rgb(69,104,255)", "rgb(253,149,46)", "rgb(74,154,88)",
        "rgb(237,168,249)", "rgb(212,56,252)", "rgb(31,182,244)", "rgb(252,24,146)", "rgb(0,68,136)", "rgb(136,204,39)",
        "rgb(107,122,248)", "rgb(162,36,23)", "rgb(190,102,15)", "rgb(0,119,101)", "rgb(246,247,67)", "rgb(85,35,229)",
    )
    unavailable_colour: str = "rgb(191,191,191)"
    # Box-seat icons are drawn from their corner; this moves them to the centre.
    icon_offset: tuple[float, float] = (4.9, 5.35)
    # Text labels sit this far below their anchor.
    label_y_shift: float = -1.5
    # Front-row end seats of the stalls, used to locate the stage.
    stage_zone: str = "Parterre"
    stage_seats: tuple[str, ...] = ("A1", "A24")
    stage_depth: tuple[float, float] = (60.0, 120.0)
    # Sale mode of ordinary performances and of rehearsals.
    mode_of_sale: int = 1
    rehearsal_mode_of_sale: int = 8
    # Roles longer than this are shortened for display.
    role_display_chars: int = 20
    # Cast-sheet markup classes.
    cast_block_class: str = "cast-block"
    cast_role_class: str = "cast-role"
    cast_name_class: str = "cast-name"


DEFAULT_VENUE = VenueConfig()

# The default instant the calendar questions are asked at, unless a caller
# passes its own clock reading.
DEFAULT_NOW = datetime(2026, 3, 1, 12, 0, 0, tzinfo=timezone.utc)
