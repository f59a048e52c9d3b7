"""Values embedded in web pages: production state, image links and cast-list links.

Extraction is native: scripts and attributes are found with regular
expressions that use only single-class repetitions, which the JVM matches
iteratively however long the page is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelight import schemas
from stagelight.functions.text import url_decode_keep_plus

_SCRIPTS = r"(?is)<script\b[^>]*>(.*?)</script>"
_STATE_VALUE = r'(?s)__INITIAL_STATE__[^=]*=\s*"([^"]*)"'


def state_text(html: Column) -> Column:
    """The quoted, still percent-encoded ``__INITIAL_STATE__`` value of the first script holding it."""
    scripts = F.regexp_extract_all(html, F.lit(_SCRIPTS), 1)
    first = F.try_element_at(F.filter(scripts, lambda s: s.contains("__INITIAL_STATE__")), F.lit(1))
    return F.when(
        first.isNotNull() & first.rlike(_STATE_VALUE), F.regexp_extract(first, _STATE_VALUE, 1)
    )


def page_states(pages: DataFrame) -> DataFrame:
    """Every page whose embedded state decodes to a JSON object: ``(url, fetched_at, encoded, state)``."""
    enc = pages.select("url", "fetched_at", state_text(F.col("html")).alias("encoded")).where(
        F.col("encoded").isNotNull()
    )
    dec = url_decode_keep_plus(F.col("encoded"))
    return enc.select(
        "url", "fetched_at", "encoded", dec.alias("decoded")
    ).where(F.json_object_keys(F.col("decoded")).isNotNull()).select(
        "url", "fetched_at", "encoded", F.from_json(F.col("decoded"), schemas.PAGE_STATE).alias("state")
    )


def _attr_values(tag_pattern: str, attr: str, html: Column) -> Column:
    """Values of ``attr`` in every tag matched by ``tag_pattern``, quoted with ``"`` or ``'``."""
    tags = F.regexp_extract_all(html, F.lit(tag_pattern), 0)
    dq = rf"""(?is)\s{attr}\s*=\s*"([^"]*)\""""
    sq = rf"""(?is)\s{attr}\s*=\s*'([^']*)'"""
    return F.filter(
        F.transform(
            tags,
            lambda t: F.when(t.rlike(dq), F.regexp_extract(t, dq, 1)).when(t.rlike(sq), F.regexp_extract(t, sq, 1)),
        ),
        lambda v: v.isNotNull(),
    )


def image_sources(html: Column) -> Column:
    """``src`` and ``srcset`` values of every ``<img>``, whole and as written."""
    img = r"(?is)<img\b[^>]*>"
    return F.concat(_attr_values(img, "src", html), _attr_values(img, "srcset", html))
