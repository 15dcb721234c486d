"""The arrival clock: an arrival-time watermark up to which a job's input is known to be complete.

Spark's watermark lags by one batch, is not accessible in ``foreachBatch``, stalls on an idle feed
and never reaches the end of input. Jobs that must emit every result exactly once use this clock instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from gaugeline.folders import AtomicDirectory


@dataclass(frozen=True)
class Clock:
    """Arrival clock state after a batch. Timestamps are in epoch microseconds.

    Attributes:
        now: The watermark: all rows that arrived before it have been delivered. None until one is established.
        latest: The latest arrival time seen on each feed.
        ended: Whether the input has ended, in which case all buffered rows must be flushed.
        waiting: The batch ID and latest arrival time of each batch with rows the watermark has not yet passed.
        has_late_rows: Whether the batch contained rows behind the previous watermark.
    """

    now: int | None = None
    latest: Mapping[str, int | None] = field(default_factory=dict)
    ended: bool = False
    waiting: Sequence[Sequence[int]] = field(default_factory=list)
    has_late_rows: bool = False

    def advanced(
        self,
        arrivals: Mapping[str, int | None],
        *,
        slack: int | None,
        quiet_until: int | None,
        ended: bool,
    ) -> Clock:
        """Return the clock advanced by one batch. The watermark follows the slowest feed and never decreases.

        Args:
            arrivals: Each feed's latest arrival time in the batch, or None for a feed with no rows.
            slack: Maximum out-of-orderness of arrival times between batches, or None if unbounded.
            quiet_until: The time up to which an idle feed is considered complete, if any.
            ended: Whether this is the final batch.
        """
        latest = {
            feed: _max_time(self.latest.get(feed), arrival)
            for feed, arrival in arrivals.items()
        }
        if ended:
            max_arrival = _max_time(*latest.values())
            return Clock(
                _max_time(self.now, None if max_arrival is None else max_arrival + 1),
                latest,
                ended=True,
            )
        feed_watermarks = [
            _max_time(
                None if None in (time, slack) else time - slack,
                quiet_until if arrivals[feed] is None else None,
            )
            for feed, time in latest.items()
        ]
        return Clock(
            (
                self.now
                if None in feed_watermarks
                else _max_time(self.now, min(feed_watermarks))
            ),
            latest,
        )

    def with_batch(
        self,
        previous: Clock,
        batch_id: int,
        min_arrival: int | None,
        max_arrival: int | None,
    ) -> Clock:
        """Return a copy with ``waiting`` and ``has_late_rows`` updated from a batch's arrival time range."""
        batches = (
            previous.waiting
            if max_arrival is None
            else [*previous.waiting, [batch_id, max_arrival]]
        )
        pending = [entry for entry in batches if not self.has_passed(entry[1])]
        return replace(
            self,
            waiting=pending,
            has_late_rows=min_arrival is not None and previous.has_passed(min_arrival),
        )

    def has_passed(self, timestamp: int) -> bool:
        return self.now is not None and timestamp < self.now

    def waiting_batches(self) -> list[int]:
        return [batch_id for batch_id, _ in self.waiting]


class ClockLog:
    """Write-ahead log of each batch's clock, recorded before the batch runs so that replays are deterministic."""

    _KEPT = 16

    def __init__(self, log_dir: AtomicDirectory) -> None:
        self._folder = log_dir

    def numbers(self) -> list[int]:
        return sorted(int(name) for name in self._folder.names())

    def at(self, batch_id: int) -> Clock | None:
        name = str(batch_id)
        return (
            Clock(**self._folder.read_json(name)) if self._folder.exists(name) else None
        )

    def before(self, batch_id: int) -> Clock:
        previous_ids = [
            logged_id for logged_id in self.numbers() if logged_id < batch_id
        ]
        return self.at(previous_ids[-1]) if previous_ids else Clock()

    def record(self, batch_id: int, clock: Clock) -> None:
        self._folder.write_json(str(batch_id), asdict(clock))
        for expired_id in self.numbers()[: -self._KEPT]:
            self._folder.discard(str(expired_id))


def _max_time(*times: int | None) -> int | None:
    return max((time for time in times if time is not None), default=None)
