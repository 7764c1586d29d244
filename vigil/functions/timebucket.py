"""Event-time buckets in epoch milliseconds, aligned to the epoch and half-open."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Named grains for browsing crash logs, in milliseconds.
GRAINS_MS = {"10s": 10_000, "1m": 60_000, "10m": 600_000, "1h": 3_600_000, "1d": MS_PER_DAY}


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp (truncating any microseconds)."""
    return F.unix_millis(ts.cast("timestamp"))


def bucket_start(ms: Column, width_ms: int) -> Column:
    """Start of the width-ms window holding `ms`: floor(ms / width) * width."""
    w = F.lit(width_ms).cast("bigint")
    return ms - F.pmod(ms, w)


def as_time_ms(ms: Column) -> Column:
    """Epoch milliseconds that a timestamp can hold, else NULL."""
    most = F.lit((1 << 63) // 1000 - 1)
    return F.when(ms.between(-most, most), ms)


def day_offset(ms: Column) -> Column:
    """UTC days since 1970-01-01 of an epoch-ms value: floor(ms / 86400000); NULL beyond the range of timestamps."""
    d = F.lit(MS_PER_DAY).cast("bigint")
    held = as_time_ms(ms)
    return ((held - F.pmod(held, d)) / d).cast("int")
