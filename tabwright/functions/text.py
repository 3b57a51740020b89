"""Extract tokens from free-text fields: name titles, cabin decks and ticket prefixes."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType

# A title is a run of letters, digits or underscores between a comma-space and a period.
TITLE_PATTERN = r", ([\p{L}\p{N}_]*+)\."

# Placeholders for an unknown title, a missing cabin and a ticket without a prefix.
OTHER_TITLE = "Other"
NO_CABIN = "None"
NO_PREFIX = "none"


def raw_title(name: Column) -> Column:
    """Extract the first title in a name, which may be empty. Return null if none matches (e.g. two-word titles)."""
    return F.get(F.regexp_extract_all(name, F.lit(TITLE_PATTERN), 1), 0)


def extract_known_title(
    name: Column, titles: Sequence[str], default: str = OTHER_TITLE
) -> Column:
    """Extract the first title if the name contains any of ``titles``; otherwise return ``default``.

    For a name with two titles, the first is returned even if only the second is in ``titles``.
    """
    if not titles:
        return F.lit(default)
    titles_regex = "|".join(re.escape(title) for title in titles)
    return F.when(
        name.rlike(rf", (?:{titles_regex})\."), F.regexp_extract(name, TITLE_PATTERN, 1)
    ).otherwise(default)


def cabin_deck(cabin: Column) -> Column:
    """Return the cabin's first uppercase ASCII letter, null if it has none, or ``NO_CABIN`` for a null cabin."""
    return F.when(cabin.isNull(), NO_CABIN).otherwise(
        F.regexp_substr(cabin, F.lit("[A-Z]"))
    )


def ticket_prefix(ticket: Column) -> Column:
    """Return the text before the first space, or ``NO_PREFIX`` if the ticket is null or has no space."""
    return F.when(ticket.contains(" "), F.substring_index(ticket, " ", 1)).otherwise(
        NO_PREFIX
    )


def format_category(value: Column, data_type: DataType) -> Column:
    """Format a categorical value for reports and indicator names, e.g. ``3`` or ``True``."""
    if isinstance(data_type, BooleanType):
        return F.when(value, "True").when(~value, "False")
    return value.cast("string")
