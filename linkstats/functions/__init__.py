"""Column expressions shared by the operators."""

from linkstats.functions.text import (
    cell_is_bad_number,
    cell_number,
    cell_or_null,
    csv_fields,
    decimal_number,
    is_missing_token,
    ping_latency_ms,
)
from linkstats.functions.times import (
    datetime_label,
    epoch_seconds_to_instant,
    parse_instant,
    second_label,
    utc_day,
    utc_hour,
    utc_hour_of_day,
    utc_text,
)
from linkstats.functions.units import (
    bits_per_s_to_mbps_2dp,
    bytes_per_s_to_mbps,
    mean_of_present,
    nan_to_null,
    round_half_even,
    seconds_to_ms,
    transfer_mbps,
    two_decimals,
)

__all__ = [
    "bits_per_s_to_mbps_2dp", "bytes_per_s_to_mbps", "cell_is_bad_number", "cell_number",
    "cell_or_null", "csv_fields", "datetime_label", "decimal_number",
    "epoch_seconds_to_instant", "is_missing_token", "mean_of_present", "nan_to_null", "parse_instant", "ping_latency_ms",
    "round_half_even", "second_label", "seconds_to_ms", "transfer_mbps", "two_decimals",
    "utc_day", "utc_hour", "utc_hour_of_day", "utc_text",
]
