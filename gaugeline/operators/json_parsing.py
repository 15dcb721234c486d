"""Parse JSON lines into typed rows, with a ``status`` as in :mod:`gaugeline.operators.parsing`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.json_values import (
    integer_at,
    number_at,
    parse_object,
    string_at,
)
from gaugeline.functions.numbers import is_finite
from gaugeline.operators.parsing import with_status
from gaugeline.plans.frames import with_columns_once
from gaugeline.session import JSON_SETTINGS, get_unset_defaults

_DOCUMENT = "_document"


def check_json_objects(lines: DataFrame) -> DataFrame:
    """Mark a line ``ok`` if it is exactly one standard JSON object, regardless of its fields."""
    return _parse(lines, {}, {})


def parse_json_readings(lines: DataFrame) -> DataFrame:
    """Parse device messages into ``id``, ``ts``, ``vc`` and an optional ``battery`` from ``$.status.battery``."""
    document = F.col(_DOCUMENT)
    required = {
        "id": string_at(document, "$.id"),
        "ts": integer_at(document, "$.ts"),
        "vc": number_at(document, "$.vc"),
    }
    error_checks = {f"bad_{name}": F.col(name).isNull() for name in required}
    error_checks["bad_vc"] |= ~is_finite(F.col("vc"))
    return _parse(
        lines,
        {**required, "battery": integer_at(document, "$.status.battery")},
        error_checks,
    )


def parse_changes(lines: DataFrame) -> DataFrame:
    """Parse change data capture (CDC) envelopes into ``op`` and the before and after ``id`` and ``vc``.

    A delete (``op`` of ``d``) requires an id in the before image; other changes require one in the after image.
    """
    document = F.col(_DOCUMENT)
    fields = {"op": string_at(document, "$.op")}
    for image in ("before", "after"):
        fields[f"{image}_id"] = string_at(document, f"$.{image}.id")
        fields[f"{image}_vc"] = number_at(document, f"$.{image}.vc")
    return _parse(lines, fields, {"missing_id": changed_id().isNull()})


def is_delete() -> Column:
    return F.col("op").eqNullSafe("d")


def changed_id() -> Column:
    """Return the key of a parsed change: ``before_id`` for deletes, otherwise ``after_id``."""
    return F.when(is_delete(), F.col("before_id")).otherwise(F.col("after_id"))


def parse_changed_levels(lines: DataFrame) -> DataFrame:
    """Parse only ``before_vc`` and ``after_vc`` from each CDC envelope, ignoring its ``op`` and ids."""
    fields = {
        f"{image}_vc": number_at(F.col(_DOCUMENT), f"$.{image}.vc")
        for image in ("before", "after")
    }
    return _parse(lines, fields, {})


def _parse(
    lines: DataFrame, fields: Mapping[str, Column], error_checks: Mapping[str, Column]
) -> DataFrame:
    if get_unset_defaults(lines.sparkSession, JSON_SETTINGS):
        raise ValueError(
            f"Parsing JSON needs the settings {JSON_SETTINGS}, which build_session and every job apply"
        )
    documents = with_columns_once(lines, {_DOCUMENT: parse_object("line")})
    return with_status(
        documents, fields, {"not_an_object": F.col(_DOCUMENT).isNull(), **error_checks}
    ).drop(_DOCUMENT)
