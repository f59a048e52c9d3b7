"""Box-office responses: validity, de-duplication and typed parsing per endpoint kind.

Every landed row is one response for one poll and kind. Copies of a response
(same kind and poll id) are identical, and one poll may be landed very many
times, so each kind is de-duplicated on ``poll_id`` before its body is parsed:
the partial aggregation collapses copies inside each map task, and the result
is hash-partitioned by ``poll_id``, which the joins between kinds then reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stagelight import schemas
from stagelight.functions.text import is_json, parse_json

META = ["poll_id", "performance_id", "fetched_at", "landed_at", "http_status"]


def is_json_array(body: Column) -> Column:
    """True when the text is one whole JSON array: neither cut short nor followed by other text."""
    return body.rlike(r"^\s*\[") & is_json(body)


def failure_reason(http_status: Column, body: Column) -> Column:
    """Why a response is unusable: ``http``, ``empty`` or ``parse``; null when usable."""
    return (
        F.when(http_status.isNull() | (http_status != 200), F.lit("http"))
        .when(body.isNull(), F.lit("empty"))
        .when(~is_json_array(body), F.lit("parse"))
    )


def with_reasons(api: DataFrame) -> DataFrame:
    """The landed responses without their bodies, each with the ``reason`` why it is unusable (null = usable).

    A frame that has reasons already is returned as it is, so that every body is checked once.
    """
    if "reason" in api.columns:
        return api
    return api.select("kind", *META, failure_reason(F.col("http_status"), F.col("body")).alias("reason"))


def payload_index(api: DataFrame, kind: str) -> DataFrame:
    """Narrow per-poll facts for ``kind``: meta columns plus ``reason`` (null = usable).

    Validity is decided where each landed row lies and only the narrow rows
    are de-duplicated, so no response body is shuffled.
    """
    return with_reasons(api.where(F.col("kind") == kind)).select(*META, "reason").dropDuplicates(["poll_id"])


def parsed_payloads(
    api: DataFrame, kind: str, record: StructType | None = None, dedupe: bool = True
) -> DataFrame:
    """Usable responses of ``kind`` with their body parsed into ``records`` (array of structs).

    With ``dedupe=False`` copies are parsed where they lie and the caller must
    reduce them (a per-poll count or a min/max does not change with copies),
    which spares the shuffle of whole bodies.
    """
    record = record or schemas.PAYLOAD_RECORDS[kind]
    d = api.where((F.col("kind") == kind) & (F.col("http_status") == 200) & F.col("body").isNotNull())
    parsed = d.select(*META, F.explode(parse_json(F.col("body"), ArrayType(record))).alias("records"))
    # Copies are parsed where they lie (with only the fields asked for) and the
    # compact parsed arrays, not the JSON text, are de-duplicated by poll.
    return parsed.dropDuplicates(["poll_id"]) if dedupe else parsed


def prune(record: StructType, names: list[str]) -> StructType:
    """Keep only the named top-level fields of a record schema, so parsing skips the rest."""
    return StructType([f for f in record.fields if f.name in names])
