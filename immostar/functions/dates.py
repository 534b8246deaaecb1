"""Date parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from immostar.functions.text import strip_unicode
from immostar.functions.tokens import nullify_missing

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(c: Column, fmt: str = "yyyy-MM-dd", pattern: str = ISO_DATE_PATTERN) -> Column:
    """Parse date text at day grain; missing gives null, anything unparsable fails the job.

    The text is stripped first. It must match ``pattern`` and be a real calendar
    date in ``fmt``: '2024-02-30' raises instead of rolling over or turning null.
    """
    given = nullify_missing(c)
    text = strip_unicode(given)
    parsed = F.try_to_date(text, fmt)
    stripped = (
        F.when(text.isNull(), F.lit(None).cast("date"))
        .when(text.rlike(pattern) & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("unparsable date: "), text)).cast("date"))
    )
    # Most dates have no white space around them and are read at the first attempt.
    return F.coalesce(F.when(given.rlike(pattern), F.try_to_date(given, fmt)), stripped)


def date_parts(c: Column) -> dict[str, Column]:
    """Calendar year, month and quarter (January to March is 1), keyed annee, mois, trimestre."""
    return {
        "annee": F.year(c).cast("int"),
        "mois": F.month(c).cast("int"),
        "trimestre": F.quarter(c).cast("int"),
    }


def date_to_string(c: Column) -> Column:
    """ISO text yyyy-MM-dd; null stays null."""
    return F.date_format(c, "yyyy-MM-dd")


def utc_day(moment: Column) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))
