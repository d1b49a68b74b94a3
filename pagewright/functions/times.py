"""UTC timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_MILLISECOND = "INTERVAL '0.001' SECOND"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return _to_column(value) - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers exactly, rounding towards negative infinity."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def epoch_micros(ts: Column | str) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return F.call_function("div", _to_column(ts) - F.expr(_EPOCH), F.expr(_MICROSECOND))


def epoch_millis(ts: Column | str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down.

    Every duration in milliseconds is the difference between two of these values.
    """
    return floor_div(epoch_micros(ts), 1000)


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp. The inverse of :func:`epoch_micros`."""
    return F.expr(_EPOCH) + _to_column(micros) * F.expr(_MICROSECOND)


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return F.expr(_EPOCH) + _to_column(millis) * F.expr(_MILLISECOND)


def floor_to_second(ts: Column | str) -> Column:
    """Truncate ``ts`` to whole seconds."""
    return from_epoch_micros(floor_to(epoch_micros(ts), 1_000_000))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounding each down first."""
    return epoch_millis(end) - epoch_millis(start)


def interval_index(ts: Column | str, interval_ms: int) -> Column:
    """Return the index of the epoch-aligned ``[start, end)`` interval containing ``ts``."""
    return floor_div(epoch_micros(ts), interval_ms * 1000)


def per_second(amount: Column | str, duration_ms: Column | str) -> Column:
    """Return ``amount`` per second, or null unless ``duration_ms`` is positive."""
    return F.when(
        _to_column(duration_ms) > 0,
        1000.0 * _to_column(amount) / _to_column(duration_ms),
    )
