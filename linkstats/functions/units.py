"""Unit conversions and numeric clean-up, as Spark column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_S_PER_MBPS = 125000.0


def nan_to_null(c) -> Column:
    """NaN becomes null; every other value, null included, is unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def bytes_per_s_to_mbps(c) -> Column:
    """Bytes per second to megabits per second, unrounded."""
    c = F.col(c) if isinstance(c, str) else c
    return c / F.lit(BYTES_PER_S_PER_MBPS)


def round_half_even(c, digits: int = 2) -> Column:
    """Scale, round to the nearest integer with ties to even, unscale.

    This is how a pandas Series is rounded; ``F.round`` rounds ties up and
    ``F.bround`` works in decimal, so both differ on some inputs.
    """
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def bits_per_s_to_mbps_2dp(c) -> Column:
    """Bits per second to megabits per second rounded to two decimals, ties to even."""
    c = F.col(c) if isinstance(c, str) else c
    return round_half_even(c / F.lit(1e6), 2)


def transfer_mbps(bytes_col, elapsed_col) -> Column:
    """Throughput of a transfer: bytes * 8 / (elapsed seconds * 1e6); null when elapsed <= 0."""
    return F.when(elapsed_col > 0, bytes_col * F.lit(8.0) / (elapsed_col * F.lit(1e6)))


def seconds_to_ms(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c * F.lit(1000.0)


def two_decimals(c) -> Column:
    """Number as text with exactly two decimals; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.format_string("%.2f", c))


def mean_of_present(c) -> Column:
    """Arithmetic mean of the non-null, non-NaN values of a group."""
    return F.avg(nan_to_null(c))
