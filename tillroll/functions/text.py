"""Text rules for identifiers, missing-value tokens and cancellations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that pandas' CSV reader treats as missing by default; a CSV
# field equal to one of them (or empty) is read as null.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Identifier texts that mean "no value" once trimmed, compared in lower case.
NULL_LIKE_IDENTIFIERS = ["", "nan", "none"]

# Leading or trailing white space, Unicode-aware, including the ASCII
# separator characters that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def missing_to_null(c: Column) -> Column:
    """Null when the text is empty or a missing-value token, else the text."""
    return F.when(~c.isin(MISSING_TOKENS), c)


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing white space of any kind, tabs included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_identifier(c: Column) -> Column:
    """Trimmed identifier, or null when blank or a null-like word; case kept."""
    trimmed = strip_spaces(c)
    return F.when(~F.lower(trimmed).isin(NULL_LIKE_IDENTIFIERS), trimmed)


def is_cancellation(invoice: Column, prefix: str = "C") -> Column:
    """True when the invoice starts with the (case-sensitive) prefix; a null
    invoice is not a cancellation."""
    return F.coalesce(invoice.startswith(prefix), F.lit(False))
