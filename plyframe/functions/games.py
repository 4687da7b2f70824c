"""Column expressions over raw game attributes: event class, tournament flag, dates."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyframe import schemas as S

DATE_FORMAT = "yyyy.MM.dd"
EVENT_TIME_FORMAT = "yyyy.MM.dd HH:mm:ss XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_class(event: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Map exact raw event labels (padding included) to a speed class; others give NULL."""
    mapping = S.EVENT_MAP if mapping is None else mapping
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(mapping.items()))])
    return F.try_element_at(lookup, _col(event))


def is_mapped_event(event: Column | str, mapping: dict[str, str] | None = None) -> Column:
    mapping = S.EVENT_MAP if mapping is None else mapping
    return _col(event).isin(*sorted(mapping))


def tournament(event: Column | str) -> Column:
    """Raw event label contains 'tournament' (case-sensitive); NULL for a NULL label."""
    return _col(event).contains("tournament")


def parse_date(text: Column | str) -> Column:
    """``yyyy.MM.dd`` text to a date; NULL when it does not parse."""
    return F.try_to_date(_col(text), DATE_FORMAT)


def event_time(date_text: Column | str, time_text: Column | str) -> Column:
    """Start timestamp from the date and time text, which are in UTC whatever the session's zone;
    NULL when it does not parse."""
    return F.try_to_timestamp(
        F.concat_ws(" ", _col(date_text), _col(time_text), F.lit("Z")), F.lit(EVENT_TIME_FORMAT)
    )
