"""Parsing of the date texts notes carry.

Accepted forms, first that fits (anything else gives NULL):

* ISO-8601 with ``T``: ``2013-01-07T00:30:48``, optional fraction, optional ``Z``
  or ``+hh:mm`` offset, seconds optional;
* ``yyyy-MM-dd HH:mm:ss UTC``;
* ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-dd HH:mm``.

A text without a zone is a UTC instant. The shape is checked first with a
regular expression, so looser forms the SQL cast would accept (a bare date,
for example) stay invalid; the checked text is then handed to the cast with an
explicit zone, so the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ISO_T = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
SPACE_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"
SPACE_NAIVE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?$"
HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"
# A time of day without seconds, with an optional zone: seconds are added,
# since the cast does not accept hours and minutes followed by a zone.
NO_SECONDS = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$"


def parse_note_time(text: Column) -> Column:
    """Timestamp of a note or comment date text, NULL when no form fits."""
    full = F.regexp_replace(text, NO_SECONDS, "$1:00$2")
    iso = F.when(full.rlike(HAS_ZONE), full).otherwise(F.concat(full, F.lit("Z")))
    return (F.when(text.rlike(ISO_T), F.try_to_timestamp(iso))
            .when(text.rlike(SPACE_UTC), F.try_to_timestamp(F.concat(F.substring(text, 1, 19), F.lit("Z"))))
            .when(text.rlike(SPACE_NAIVE), F.try_to_timestamp(F.concat(full, F.lit("Z")))))
