"""Text extraction: ping output, CSV fields and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkstats.schemas import MISSING_TOKENS

# One CSV field after its comma: a double-quoted field (quotes doubled inside) or plain
# text up to the next comma. The line is matched with a comma put in front, so every match
# consumes its comma and none is empty (an empty match would make the matcher skip a
# character). Possessive quantifiers keep the match iterative for fields of any length.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


# A decimal number. Spark's cast also takes "12f", "5d", "0x1p3" and "nan".
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def decimal_number(text) -> Column:
    """The text as a double; null unless it is a decimal number."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def ping_latency_ms(returncode, stdout) -> Column:
    """Round-trip time of a single-echo ping, in milliseconds.

    The number after the first ``time=`` on the second output line, up to the
    next space. Null when the command failed, the line or the marker is
    missing, or the text is not a number (``time<1ms``, ``time=12ms``).
    """
    returncode = F.col(returncode) if isinstance(returncode, str) else returncode
    stdout = F.col(stdout) if isinstance(stdout, str) else stdout
    second_line = F.get(F.split(stdout, "\n"), 1)
    after = F.regexp_extract(second_line, r"time=([^ \r]*)", 1)
    value = F.when(second_line.contains("time="), decimal_number(after))
    return F.when(returncode == 0, value)


def csv_fields(line) -> Column:
    """Split one CSV line into its fields: comma separated, standard double-quote quoting.

    An empty field is the empty string; quoted fields are unquoted.
    """
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda x: F.when(
            (F.length(x) >= 2) & x.startswith('"') & x.endswith('"'),
            F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(x),
    )


def is_missing_token(cell) -> Column:
    """True when a CSV cell spells a missing value (empty, NaN, None, NA, null, ...)."""
    return cell.isin(MISSING_TOKENS)


def cell_or_null(cell) -> Column:
    """The cell text, or null when it is absent or spells a missing value."""
    return F.when(cell.isNotNull() & ~is_missing_token(cell), cell)


def cell_number(cell) -> Column:
    """The cell as a double; null when absent, missing or not a number."""
    return decimal_number(cell_or_null(cell))


def cell_is_bad_number(cell) -> Column:
    """True when a present cell is neither a number nor a missing token."""
    return cell.isNotNull() & ~is_missing_token(cell) & decimal_number(cell).isNull()
