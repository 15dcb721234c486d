"""Row-level expressions for array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Otherwise, an expression referenced inside a higher-order function's lambda is recomputed for each element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column, data_type: str = "bigint") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def running_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array, using log n passes that each double the stride."""

    def scan(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return let(
        numbers,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr) + 1))), arr, scan
        ),
    )
