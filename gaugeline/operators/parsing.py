"""Parse raw delimited lines into typed rows.

Parsers never fail on a malformed line. Every row gets a ``status``, either ``ok`` or the rejection
reason; use :func:`get_valid_rows` and :func:`get_rejected_lines` to split the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StructType

from gaugeline.functions.numbers import to_double, to_integer
from gaugeline.functions.text import split_fields, split_quoted_fields, unquote
from gaugeline.functions.times import SECOND, is_plausible_epoch
from gaugeline.plans.frames import alias_columns, with_columns_once

OK = "ok"

FieldReader = Callable[[Column], Column]
Parser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LineFormat:
    """The format of a delimited line.

    Attributes:
        fields: Ordered mapping of field names to readers that convert text to a value, or to null if invalid.
        separator: The field delimiter character.
        extra_fields: Whether extra trailing fields are ignored rather than rejected.
        quoting: Whether a field may be enclosed in double quotes.
        null_text: The string that represents null, if any.
    """

    fields: Mapping[str, FieldReader]
    separator: str = ","
    extra_fields: bool = True
    quoting: bool = False
    null_text: str | None = None

    def parse(self, lines: DataFrame) -> DataFrame:
        return parse_lines(lines, self)


def verbatim(text: Column) -> Column:
    return text


def not_empty(text: Column) -> Column:
    return F.when(text != "", text)


def epoch_seconds(text: Column) -> Column:
    seconds = to_integer(text)
    return F.when(is_plausible_epoch(seconds, SECOND), seconds)


READING = LineFormat({"id": verbatim, "ts": to_integer, "vc": to_double})
TIMED_READING = LineFormat({"id": verbatim, "ts": epoch_seconds, "vc": to_double})
TAG = LineFormat({"id": verbatim, "ts": to_integer, "tag": not_empty})
TIMED_TAG = LineFormat({"id": verbatim, "ts": epoch_seconds, "tag": not_empty})
SENSOR_RULE = LineFormat({"id": verbatim, "threshold": to_double})
GLOBAL_RULE = LineFormat({"threshold": to_double}, extra_fields=False)


def csv_format(schema_ddl: str) -> LineFormat:
    """Build a CSV format with exactly the schema's columns. Fields may be quoted, and empty fields are null."""
    return LineFormat(
        _field_readers(schema_ddl, padded=True),
        extra_fields=False,
        quoting=True,
        null_text="",
    )


def load_format(schema_ddl: str, separator: str = "\t") -> LineFormat:
    """Build a warehouse bulk-load format with exactly the schema's columns: unquoted, with ``\\N`` for null."""
    return LineFormat(
        _field_readers(schema_ddl, padded=False),
        separator,
        extra_fields=False,
        null_text=r"\N",
    )


def _field_readers(schema_ddl: str, padded: bool) -> dict[str, FieldReader]:
    def get_reader(data_type: DataType) -> FieldReader:
        if isinstance(data_type, IntegralType):
            return partial(
                to_integer, data_type=data_type.simpleString(), padded=padded
            )
        return (
            to_double
            if isinstance(data_type, DoubleType)
            else lambda text: text.try_cast(data_type)
        )

    return {
        field.name: get_reader(field.dataType)
        for field in StructType.fromDDL(schema_ddl)
    }


def parse_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse ``lines``, adding a ``status`` and one typed column per field. Fields are null for invalid lines.

    An invalid line's status is the first that applies of ``null_line``, ``bad_quoting``, ``too_few_fields``,
    ``too_many_fields`` and ``bad_<field>``.
    """
    split = split_quoted_fields if line_format.quoting else split_fields
    field_count = F.size("_texts")
    error_checks = {
        "bad_quoting": F.col("_texts").isNull(),
        "too_few_fields": field_count < len(line_format.fields),
        "too_many_fields": (
            F.lit(False)
            if line_format.extra_fields
            else field_count > len(line_format.fields)
        ),
    }
    fields = {}
    for index, (name, read_field) in enumerate(line_format.fields.items()):
        text = (
            unquote(F.get("_texts", index))
            if line_format.quoting
            else F.get("_texts", index)
        )
        if line_format.null_text is not None:
            text = F.when(text != line_format.null_text, text)
        fields[name] = read_field(text)
        error_checks[f"bad_{name}"] = F.col(name).isNull() & text.isNotNull()
    tokenized = lines.withColumn("_texts", split(F.col("line"), line_format.separator))
    return with_status(tokenized, fields, error_checks).drop("_texts")


def with_status(
    lines: DataFrame, fields: Mapping[str, Column], error_checks: Mapping[str, Column]
) -> DataFrame:
    """Add ``fields`` and a ``status`` naming the first true condition in ``error_checks``, which may use the fields."""
    collisions = sorted(fields.keys() & {*lines.columns, "status"})
    if collisions:
        raise ValueError(
            f"A field cannot be called {collisions[0]!r}, as the feed's own column is"
        )
    status = F.when(F.col("line").isNull(), "null_line")
    for reason, condition in error_checks.items():
        status = status.when(condition, reason)
    validated = with_columns_once(lines, fields).withColumn(
        "status", status.otherwise(OK)
    )
    valid_fields = {name: F.when(F.col("status") == OK, F.col(name)) for name in fields}
    return validated.select(*lines.columns, "status", *alias_columns(valid_fields))


def get_valid_rows(parsed: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the typed rows of valid lines. With ``strict``, an invalid line fails the job and reports its ``seq``."""
    is_ok = F.col("status") == OK
    if strict:
        is_ok = F.when(is_ok, True).otherwise(
            F.raise_error(F.format_string("Line %d: %s", "seq", "status"))
        )
    return parsed.filter(is_ok).drop("line", "status")


def get_rejected_lines(parsed: DataFrame, feed: str | Column) -> DataFrame:
    """Return the raw invalid lines with their feed name and rejection reason."""
    rejected = parsed.filter(F.col("status") != OK)
    return rejected.select(
        F.lit(feed).alias("feed"),
        "seq",
        "arrived_at",
        "line",
        F.col("status").alias("reason"),
    )


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null for valid rows. Only rejected rows need the raw text, which would dominate cache size."""
    return parsed.withColumn("line", F.when(F.col("status") != OK, F.col("line")))
