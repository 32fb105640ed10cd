"""Node id conversions.

Node ids are signed 64-bit integers.  Casting is strict: a value that cannot
become a bigint stops the job instead of turning into NULL, whatever the
session's ANSI setting, because a silently dropped id would split or merge
components.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits: the only integer text we accept.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def strict_long(value: Column, name: str) -> Column:
    """Cast to bigint; fail the job on a non-null value that does not convert.

    Fractional numbers are truncated toward zero, as a plain cast does.
    """
    converted = value.try_cast("bigint")
    return F.when(
        value.isNotNull() & converted.isNull(),
        F.raise_error(
            F.concat(
                F.lit(f"column {name}: value '"),
                value.cast("string"),
                F.lit("' cannot be cast to bigint"),
            )
        ),
    ).otherwise(converted)


def parse_integer_text(text: Column) -> Column:
    """Read text as a signed decimal bigint, or NULL when it is not one.

    Surrounding white space is ignored, a leading '+' and leading zeros are
    allowed, and values beyond the bigint range give NULL.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))
