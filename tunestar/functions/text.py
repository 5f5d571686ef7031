"""Text cleaning applied on load: blanks to NULL and a byte-width cut."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.schemas import TEXT_WIDTH

# Empty or only space, tab, carriage return and line feed.
_BLANK = r"\A[ \t\r\n]*\z"


def blank_to_null(c: Column) -> Column:
    """NULL for empty or white-space-only text; other text unchanged."""
    return F.when(~c.rlike(_BLANK), c)


def cut_to_bytes(c: Column, width: int = TEXT_WIDTH) -> Column:
    """Longest prefix of whole characters within ``width`` UTF-8 bytes.

    A UTF-8 character is at most four bytes, so one of the cuts at width,
    width-1, width-2 or width-3 bytes ends on a character boundary; a cut
    ends on a boundary exactly when the cut bytes are valid UTF-8.
    """
    raw = c.cast("binary")
    cuts = [
        F.when(F.is_valid_utf8(F.substring(raw, 1, k)), F.substring(raw, 1, k))
        for k in range(width, max(width - 4, 0), -1)
    ]
    return F.when(F.octet_length(c) <= width, c).otherwise(F.coalesce(*cuts).cast("string"))


def clean_text(c: Column, width: int = TEXT_WIDTH) -> Column:
    """Load rule for every text column: blank to NULL, then the byte cut."""
    return cut_to_bytes(blank_to_null(c), width)


def clean_text_columns(df: DataFrame, names: list[str], width: int = TEXT_WIDTH) -> DataFrame:
    """Apply the load rule to text columns in two projections.

    The cut reads its input several times; projecting the blank test first
    keeps the regular expression to one evaluation per value.
    """
    blanked = df.select(*[blank_to_null(F.col(c)).alias(c) if c in names else F.col(c) for c in df.columns])
    return blanked.select(*[cut_to_bytes(F.col(c), width).alias(c) if c in names else F.col(c) for c in df.columns])


def normalized_text(c: Column) -> Column:
    """NFC, full case folding, trimmed, inner white-space runs made one space."""
    from tunestar.functions.udfs import normal_form

    return normal_form(c)
