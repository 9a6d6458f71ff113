"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end, Unicode included (tabs, no-break spaces, ...).
TRIM_PATTERN = r"(?U)^\s+|\s+$"

# The code points of the Unicode White_Space property, which is what the
# pattern's \s matches: tab to carriage return, space, next line, no-break
# space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
_WHITE_SPACE_TEXT = "".join(chr(c) for c in WHITE_SPACE)

# The exact field values that the source exports use for a missing value.
NULL_TOKENS = ("", "None", "NULL", "null")


def trim_ws(col: Column | str) -> Column:
    """Remove white space of any kind at both ends; case is kept.

    Only values whose first or last character is white space go through the
    regular expression; the check is two one-character lookups, so clean
    values (nearly all of them) cost almost nothing, however long they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    spaces = F.lit(_WHITE_SPACE_TEXT)
    # an empty value also counts as padded here; the expression returns it unchanged
    padded = spaces.contains(F.substring(c, 1, 1)) | spaces.contains(F.substring(c, -1, 1))
    return F.when(padded, F.regexp_replace(c, TRIM_PATTERN, "")).otherwise(c)


# DuckDB form of the same trim, for the SQL references in the operators.
SQL_TRIM_CLASS = r"[\s\x0B\x{85}\p{Z}]"


def sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SQL_TRIM_CLASS}+|{SQL_TRIM_CLASS}+$', '', 'g')"
