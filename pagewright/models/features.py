"""Numeric features for a setup. They require no fitting, so they cannot leak held-out data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagewright.schemas import DEFAULT_WORKERS, DOUBLE

# Number of feature-hashing buckets for disk names, so that new disk types need no code change.
_DISK_SLOTS = 16

# Reference size, also used to impute missing values.
_TYPICAL_MB = 1024


def log_with_missing_flag(value: Column, reference: float) -> list[Column]:
    """Return ``log(value / reference)``, or 0 if it is undefined, and a missing-value indicator."""
    log_ratio = F.log(value / reference)
    return [F.coalesce(log_ratio, F.lit(0.0)), log_ratio.isNull().cast(DOUBLE)]


def setup_features(*extra_features: Column) -> Column:
    """Build a feature array from ``workers``, the four database settings and ``extra_features``."""
    log_workers = F.log(
        F.greatest(F.coalesce("workers", F.lit(DEFAULT_WORKERS)), F.lit(1))
    )
    # The database checkpoints whenever the WAL fills, so a smaller WAL raises checkpoint pressure.
    checkpoint_pressure = F.when(
        F.col("max_wal_mb") > 0, F.log1p(_TYPICAL_MB / F.col("max_wal_mb"))
    )
    numeric_features = F.array(
        log_workers,
        log_workers**2,
        log_workers**3,
        *log_with_missing_flag(F.col("buffers_mb"), _TYPICAL_MB),
        *log_with_missing_flag(F.col("max_wal_mb"), _TYPICAL_MB),
        F.coalesce(checkpoint_pressure, F.lit(0.0)),
        F.coalesce(F.col("sync_commit").cast(DOUBLE), F.lit(0.5)),
        *extra_features,
    )
    disk_bucket = F.pmod(F.crc32("disk"), F.lit(_DISK_SLOTS))
    buckets = F.sequence(F.lit(0), F.lit(_DISK_SLOTS - 1))
    disk_one_hot = F.transform(
        buckets, lambda bucket: bucket.eqNullSafe(disk_bucket).cast(DOUBLE)
    )
    return F.concat(numeric_features, disk_one_hot)
