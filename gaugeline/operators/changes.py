"""Consume and produce change data capture (CDC) feeds and changelogs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import MINUTE, window_start
from gaugeline.operators.dedup import first_per_key
from gaugeline.operators.json_parsing import changed_id, is_delete, parse_changed_levels
from gaugeline.plans import folds
from gaugeline.plans.frames import alias_columns
from gaugeline.plans.memory import KeyedState
from gaugeline.plans.timeline import with_running_aggregates
from gaugeline.session import materialize

INSERT = "+I"
UPDATE_BEFORE = "-U"
UPDATE_AFTER = "+U"


def as_rules(changes: DataFrame) -> DataFrame:
    """Convert parsed CDC events from a thresholds table to rules. Deletes set ``deleted`` and a null threshold."""
    columns = {
        "id": changed_id(),
        "threshold": F.when(~is_delete(), F.col("after_vc")),
        "deleted": is_delete(),
    }
    return changes.select("seq", "arrived_at", *alias_columns(columns))


def net_changes(rules: DataFrame) -> DataFrame:
    """Return the latest change for each id, which is all a replica of the table needs to apply."""
    latest = {
        "threshold": F.max_by("threshold", "seq"),
        "last_seq": F.max("seq"),
        "deleted": F.max_by("deleted", "seq"),
    }
    return rules.groupBy("id").agg(*alias_columns(latest))


def rule_history(rules: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of thresholds.

    ``valid_from`` is the threshold's arrival time, and ``valid_to`` is that of the id's next change, if any.
    """
    periods = with_running_aggregates(
        rules,
        ["id"],
        ["arrived_at", "seq"],
        {"valid_to": folds.following(F.col("arrived_at"))},
    )
    upserts = periods.filter(~F.col("deleted"))
    return upserts.select(
        "seq", "id", "threshold", F.col("arrived_at").alias("valid_from"), "valid_to"
    )


def as_inserts(rows: DataFrame) -> DataFrame:
    """Convert an append-only table or stream to a changelog of inserts."""
    return rows.select(F.lit(INSERT).alias("op"), "*")


def mean_changelog(
    rows: DataFrame,
    *,
    key: str = "id",
    value: str = "vc",
    order: str = "seq",
    memory: KeyedState | None = None,
) -> DataFrame:
    """Return a changelog of each key's running mean.

    A key's first row emits an insert, and each later row emits a retraction and an update.
    A retraction reuses the exact value previously emitted instead of recomputing it.
    """
    mean = F.try_divide("_total", "_count")
    totals = {"_total": folds.total(F.col(value)), "_count": folds.count(F.col(value))}
    means = with_running_aggregates(
        rows,
        [key],
        [order],
        totals,
        {"_published": folds.previous(mean)},
        memory=memory,
    )

    def build_change(op: str, mean_value: Column) -> Column:
        return F.struct(F.lit(op).alias("op"), mean_value.alias(value))

    update = F.array(
        build_change(UPDATE_BEFORE, F.col("_published")),
        build_change(UPDATE_AFTER, mean),
    )
    changes = F.when(
        F.col("_published").isNull(), F.array(build_change(INSERT, mean))
    ).otherwise(update)
    return means.select(order, key, F.inline(changes)).select(order, "op", key, value)


def mean_with_retractions(
    change_lines: DataFrame, size: timedelta = MINUTE
) -> DataFrame:
    """Return the count ``n`` and ``mean`` of a table's values after each window in which they changed.

    Each change retracts its before value and adds its after value. This is not idempotent, so
    redelivered lines are deduplicated first, by SHA-256 digest to reduce the shuffle size.
    """
    before = F.col("before_vc")
    after = F.col("after_vc")
    levels = parse_changed_levels(change_lines).filter(
        before.isNotNull() | after.isNotNull()
    )
    hashed = levels.select(
        "seq",
        "arrived_at",
        before,
        after,
        F.unhex(F.sha2("line", 256)).alias("_digest"),
    )
    by_window = first_per_key(hashed, ["_digest"]).groupBy(
        window_start(F.col("arrived_at"), size).alias("window_start")
    )
    deltas = {
        "_count": F.count(after) - F.count(before),
        "_sum": F.sum(F.coalesce(after, F.lit(0.0)) - F.coalesce(before, F.lit(0.0))),
    }
    running_sums = {
        "n": folds.total(F.col("_count")),
        "_total": folds.total(F.col("_sum")),
    }
    totals = with_running_aggregates(
        materialize(by_window.agg(*alias_columns(deltas))),
        [],
        ["window_start"],
        running_sums,
    )
    return totals.select(
        "window_start",
        "n",
        F.when(F.col("n") > 0, F.col("_total") / F.col("n")).alias("mean"),
    )


def changes_between(
    before: DataFrame | None, after: DataFrame, *, key: str = "id"
) -> DataFrame:
    """Diff two snapshots of a keyed table and return each CDC envelope as a JSON ``line``.

    ``op`` is ``c``, ``u`` or ``d``. If ``before`` is None, every row is emitted as an initial snapshot read (``r``).
    """
    after_images = after.select(key, F.struct(*after.columns).alias("after"))
    if before is None:
        changed = after_images.withColumns(
            {"before": F.lit(None).cast(after.schema), "op": F.lit("r")}
        )
    else:
        joined = before.select(key, F.struct(*after.columns).alias("before")).join(
            after_images, key, "full"
        )
        op = (
            F.when(F.col("before").isNull(), "c")
            .when(F.col("after").isNull(), "d")
            .otherwise("u")
        )
        changed = joined.filter(~F.col("before").eqNullSafe(F.col("after"))).withColumn(
            "op", op
        )
    return changed.select(
        F.to_json(
            F.struct("before", "after", "op"), {"ignoreNullFields": "false"}
        ).alias("line")
    )
