"""Trading-day arithmetic without a join to the calendar table."""

import datetime
from collections.abc import Iterable
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    date_from_unix_date,
    expr,
    get,
    greatest,
    least,
    lit,
    unix_date,
    zip_with,
)

_EPOCH = datetime.date(1970, 1, 1)
# Longer gaps split the calendar into segments and are omitted from the lookup array.
_MAX_PRECOMPUTED_GAP_DAYS = 31


class TradingCalendar:
    """A calendar of trading days with 1-based ordinals.

    Its size depends on the number of trading days, not on trading volume or the overall date span.
    It is therefore embedded in the query plan as array literals, and dates are looked up by index.
    """

    def __init__(self, days: Iterable[datetime.date]):
        open_days = {(day - _EPOCH).days for day in days}
        sorted_days = sorted(open_days)
        gaps = [
            pair
            for pair in pairwise(sorted_days)
            if pair[1] - pair[0] > _MAX_PRECOMPUTED_GAP_DAYS
        ]
        self._firsts = [*sorted_days[:1], *(next_day for _, next_day in gaps)]
        segment_ends = [*(prev_day for prev_day, _ in gaps), *sorted_days[-1:]]
        segments = [
            range(start, end + 1) for start, end in zip(self._firsts, segment_ends)
        ]
        is_open = (day in open_days for segment in segments for day in segment)
        self._lengths = list(map(len, segments))
        self._open_before = _int_array_literal(accumulate(is_open, initial=0))
        self._days = _int_array_literal(sorted_days)

    @classmethod
    def load(cls, trading_days: DataFrame) -> "TradingCalendar":
        """Build a calendar from a DataFrame with one ``trade_date`` per trading day."""
        days = trading_days.select("trade_date").dropna().distinct()
        return cls(day for (day,) in days.collect())

    def days_before(self, day: Column) -> Column:
        """Count trading days before ``day``."""
        return self._count(unix_date(day))

    def days_through(self, day: Column) -> Column:
        """Count trading days up to and including ``day``. For a trading day, this is its ordinal."""
        return self._count(unix_date(day) + 1)

    def days_between(self, start: Column, end: Column) -> Column:
        """Count trading days from ``start`` to ``end``, inclusive. A null ``start`` is unbounded."""
        return greatest(self.days_through(end) - self.days_before(start), lit(0))

    def is_open(self, day: Column) -> Column:
        return self.days_through(day) > self.days_before(day)

    def day_numbered(self, ordinal: Column) -> Column:
        """Return the date of the trading day with the given 1-based ordinal."""
        return date_from_unix_date(get(self._days, ordinal.cast("int") - 1))

    def _count(self, epoch_day: Column) -> Column:
        def elapsed_days(start: Column, length: Column) -> Column:
            return least(greatest(epoch_day - start, lit(0)), length)

        if len(self._firsts) == 1:
            index = elapsed_days(lit(self._firsts[0]), lit(self._lengths[0]))
        else:
            offsets = zip_with(
                _int_array_literal(self._firsts),
                _int_array_literal(self._lengths),
                elapsed_days,
            )
            index = aggregate(offsets, lit(0), lambda acc, offset: acc + offset)
        return get(self._open_before, index)


def _int_array_literal(values: Iterable[int]) -> Column:
    return expr(f"array({','.join(map(str, values))})").cast("array<int>")
