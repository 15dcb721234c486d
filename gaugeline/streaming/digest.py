"""Example per-sensor stateful processor using value, list and map state, TTL, a timer and a side output.

This module runs in Python workers. It imports nothing from the library, so it can be pickled by value.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

PEAKS = 3

_COLUMNS = pd.Index(
    ["route", "id", "last_seq", "last_vc", "top1", "top2", "top3", "n", "usual_band"]
)


def condense(readings: pd.DataFrame) -> pd.DataFrame:
    """Keep the top ``PEAKS`` and latest readings per sensor and band. Each group's first row holds its total ``n``."""
    readings = readings.sort_values("vc", ascending=False)
    groups = readings.groupby(["id", "band"], sort=False)
    rank = groups.cumcount()
    is_latest = readings["seq"] == groups["seq"].transform("max")
    return readings.assign(n=groups["n"].transform("sum").where(rank == 0, 0))[
        (rank < PEAKS) | is_latest
    ]


class SensorDigest(StatefulProcessor):
    """Emits a ``digest`` record for each sensor in a batch, and a ``quiet`` record when a sensor becomes inactive.

    Args:
        patience: Inactivity timeout, measured in processing time since the sensor's last reading.
        expiry: Time to live (TTL) of each state entry since its last update.
    """

    ROUTES = ("digest", "quiet")
    SCHEMA = (
        "route string, id string, last_seq bigint, last_vc double, "
        "top1 double, top2 double, top3 double, n bigint, usual_band string"
    )

    def __init__(self, patience: timedelta, expiry: timedelta) -> None:
        self._patience_ms = patience // timedelta(milliseconds=1)
        self._expiry_ms = expiry // timedelta(milliseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._latest = handle.getValueState(
            "latest", "seq bigint, vc double, due_ms bigint", self._expiry_ms
        )
        self._peaks = handle.getListState("peaks", "vc double", self._expiry_ms)
        self._bands = handle.getMapState(
            "bands", "band string", "n bigint", self._expiry_ms
        )

    def handleInputRows(
        self, key: tuple[str], rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        old_state = self._latest.get()
        old_peaks, old_counts = (
            ([], Counter())
            if old_state is None
            else (self._stored_peaks(), self._stored_bands())
        )
        latest, peaks, batch_counts = (
            () if old_state is None else tuple(old_state[:2]),
            old_peaks,
            Counter(),
        )
        for chunk in rows:
            seqs, levels, bands, counts = (
                chunk[name].tolist() for name in ("seq", "vc", "band", "n")
            )
            latest, peaks = max(latest, *zip(seqs, levels)), heapq.nlargest(
                PEAKS, [*peaks, *levels]
            )
            for band, count in zip(bands, counts):
                batch_counts[band] += count

        due_ms = timerValues.getCurrentProcessingTimeInMs() + self._patience_ms
        self._latest.update((*latest, due_ms))
        if peaks != old_peaks:
            self._peaks.put([(level,) for level in peaks])
        for band, count in batch_counts.items():
            self._bands.updateValue((band,), (old_counts[band] + count,))
        if old_state is not None:
            self._handle.deleteTimer(old_state[2])
        self._handle.registerTimer(due_ms)
        yield self._record("digest", key, latest, peaks, old_counts + batch_counts)

    def handleExpiredTimer(
        self,
        key: tuple[str],
        timerValues: TimerValues,
        expiredTimerInfo: ExpiredTimerInfo,
    ) -> Iterator[pd.DataFrame]:
        latest = self._latest.get()
        if latest is not None:
            yield self._record(
                "quiet", key, latest[:2], self._stored_peaks(), self._stored_bands()
            )

    def close(self) -> None:
        """No-op: there are no resources to release."""

    def _stored_peaks(self) -> list[float]:
        return [level for (level,) in self._peaks.get()]

    def _stored_bands(self) -> Counter[str]:
        return Counter({band: count for (band,), (count,) in self._bands.iterator()})

    @staticmethod
    def _record(
        route: str,
        key: tuple[str],
        latest: tuple,
        peaks: list[float],
        band_counts: Counter[str],
    ) -> pd.DataFrame:
        most_common_band = min(
            band_counts, key=lambda band: (-band_counts[band], band), default=None
        )
        values = [
            route,
            *key,
            *latest,
            *[*peaks, *[None] * PEAKS][:PEAKS],
            band_counts.total(),
            most_common_band,
        ]
        return pd.DataFrame([values], columns=_COLUMNS, dtype=object)
