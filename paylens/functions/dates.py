"""Reading dates typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.text import strip

# Accepted hire-date spellings: day-first with dots, and ISO.
DATE_FORMATS = (("^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$", "dd.MM.yyyy"),
                ("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"))


def parse_day_first_date(c: str | Column) -> Column:
    """Date from ``dd.mm.yyyy`` or ``yyyy-mm-dd`` text; null for anything else,
    including impossible dates such as 31.02.2020 and spreadsheet serials."""
    t = strip(c)
    parsed = [F.when(t.rlike(rx), F.try_to_date(t, fmt)) for rx, fmt in DATE_FORMATS]
    return F.coalesce(*parsed)
