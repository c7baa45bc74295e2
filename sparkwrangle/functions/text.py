"""Text normalisation with built-in Spark string functions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: Unicode White_Space plus the ASCII
# separators \x1c-\x1f, the same set Python's str.strip() removes.
_EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# Maximal runs of letters, and the runs of everything else between them.
_LETTER_OR_OTHER_RUNS = r"(\p{L}+|\P{L}+)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs, newlines and Unicode spaces."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def title_case_letter_runs(c: str | Column, strip: bool = True) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower-case the rest.

    Any non-letter starts a new word, so 'front-end DEV' gives 'Front-End Dev'
    and 'ML Engineer' gives 'Ml Engineer'. Where the upper case of a letter is two
    letters, only the first stays upper case; where it takes a combining mark, the letter stays
    as it is. So a second pass changes nothing. Non-letter runs are kept as they are.
    NULL stays NULL and an empty or blank text gives ''.
    """
    text = strip_whitespace(c) if strip else _col(c)
    runs = F.regexp_extract_all(text, F.lit(_LETTER_OR_OTHER_RUNS), 1)

    def cased_run(run: Column) -> Column:
        letter = F.substring(run, 1, 1)
        first = F.when(F.upper(letter).rlike(r"\P{L}"), letter).otherwise(F.upper(letter))
        # The lower case of a dotted capital I has a combining dot, which would end the run of letters.
        rest = F.translate(F.concat(F.substring(first, 2, 1 << 30), F.substring(run, 2, 1 << 30)), "\u0130", "i")
        return F.when(run.rlike(r"^\p{L}"), F.concat(F.substring(first, 1, 1), F.lower(rest))).otherwise(run)

    cased = F.transform(runs, cased_run)
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))
