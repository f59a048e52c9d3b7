"""Ticketing analytics for a performing-arts house, built on Spark.

The library turns landed box-office responses, listing feeds, production pages,
cast documents and seat-map drawings into typed tables, and answers three
families of questions for every performance, venue and viewer at once:
seat availability and prices, the event calendar and its changes, and cast
histories of what each viewer has seen.
"""

from stagelight.config import VenueConfig, DEFAULT_VENUE

__all__ = ["VenueConfig", "DEFAULT_VENUE"]
