"""Job-code expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.text import BLANK_NARROW, col_of, is_blank, norm_code, strip

# Programming languages that refine the developer subfunction ITA, in the order
# they are tried, each with the whole words that name it and the resulting code.
DEVELOPER_LANGUAGES = (
    ((".net", "c#"), "ITA-H"),
    (("c", "c++"), "ITA-L"),
    (("go",), "ITA-M"),
    (("delphi",), "ITA-N"),
    (("java",), "ITA-O"),
    (("perl",), "ITA-R"),
    (("php", "backend"), "ITA-S"),
    (("python",), "ITA-T"),
    (("ruby",), "ITA-U"),
    (("scala",), "ITA-V"),
)
DEVELOPER_SUBFUNCTION = "ITA"


def role_code(spec: str | Column = "specialization_code", sub: str | Column = "subfunction_code") -> Column:
    """The code that drives grading: the specialization when filled, else the subfunction."""
    return F.coalesce(norm_code(spec, BLANK_NARROW), norm_code(sub, BLANK_NARROW))


def _whole_word(words: tuple[str, ...]) -> str:
    alts = "|".join(re.escape(w) for w in words)
    return rf"(?<![\p{{L}}\p{{N}}])({alts})(?![\p{{L}}\p{{N}}])"


def developer_code(title: str | Column) -> Column:
    """ITA refined by the first programming language named in the title."""
    t = F.lower(F.coalesce(col_of(title), F.lit("")))
    expr = F.lit(DEVELOPER_SUBFUNCTION)
    for words, code in reversed(DEVELOPER_LANGUAGES):
        expr = F.when(t.rlike(_whole_word(words)), F.lit(code)).otherwise(expr)
    return expr


def job_context(pieces: list[str | Column]) -> Column:
    """Pieces trimmed, empty ones skipped, joined by '. ' and ended with '.'."""
    cleaned = [F.when(strip(p) != "", strip(p)) for p in pieces]
    return F.concat(F.concat_ws(". ", *cleaned), F.lit("."))


def split_code(code: str | Column) -> tuple[Column, Column, Column]:
    """(function, subfunction, specialization) of a predicted code: the first
    two and three characters, and the whole code when it has a hyphen."""
    c = F.upper(strip(code))
    return (F.substring(c, 1, 2), F.substring(c, 1, 3), F.when(c.contains("-"), c))


def blank_code(c: str | Column) -> Column:
    return is_blank(c, BLANK_NARROW)
