"""Column expressions for the business rules shared by several reports.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repopulse.schemas import (
    BOT_LOGIN_PREFIXES,
    BOT_LOGIN_SUBSTRING,
    CARD_LABEL_WIDTH,
    LABEL_STRIP_TEXT,
    LABEL_WIDTH,
    WANTED_EVENT_TYPES,
)

_DIGITS = r"^[0-9]+\z"  # "$" would also match before a final line break


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_bot_login(login: Column | str) -> Column:
    """True when the name rule calls a login a bot; null for a null login.

    The rule lower-cases the login (no trimming, no other folding) and looks for
    the literal text ``bot`` anywhere, which also covers ``[bot]`` and
    ``dependabot``, or one of the known automation prefixes.  Literal
    ``contains``/``startswith`` are used instead of ``LIKE`` or regular
    expressions, so brackets and underscores are never wildcards.
    """
    lowered = F.lower(_col(login))
    rule = lowered.contains(BOT_LOGIN_SUBSTRING)
    for prefix in BOT_LOGIN_PREFIXES:
        rule = rule | lowered.startswith(prefix)
    return rule


def contributor_type(login: Column | str) -> Column:
    """``'bot'`` or ``'human'`` by the name rule; null for a null login."""
    login = _col(login)
    return (
        F.when(login.isNull(), F.lit(None).cast("string"))
        .when(is_bot_login(login), F.lit("bot"))
        .otherwise(F.lit("human"))
    )


def is_decimal_id(raw_id: Column | str) -> Column:
    """True when text is a 64-bit decimal integer (digits only, leading zeros allowed)."""
    raw_id = _col(raw_id)
    return raw_id.rlike(_DIGITS) & raw_id.try_cast("long").isNotNull()


def parse_event_id(raw_id: Column | str) -> Column:
    """Strict id cast: digits to a long, null stays null, anything else fails the job.

    Spark's own cast trims white space and accepts a sign, so the text is
    checked first; ``raise_error`` keeps the failure inside generated code.
    """
    raw_id = _col(raw_id)
    return (
        F.when(raw_id.isNull(), F.lit(None).cast("long"))
        .when(is_decimal_id(raw_id), raw_id.try_cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit("malformed event id: "), raw_id)).cast("long"))
    )


def is_wanted_type(event_type: Column | str) -> Column:
    """Exact, case-sensitive match against the five loaded event types; null is not wanted."""
    return F.coalesce(_col(event_type).isin(*WANTED_EVENT_TYPES), F.lit(False))


def repo_label(repo_name: Column | str, width: int = LABEL_WIDTH) -> Column:
    """Chart label: drop every literal ``owner/`` from the name, then keep ``width`` characters."""
    stripped = F.replace(_col(repo_name), F.lit(LABEL_STRIP_TEXT), F.lit(""))
    return F.substring(stripped, 1, width)


def card_label(repo_name: Column | str, width: int = CARD_LABEL_WIDTH) -> Column:
    """Leaderboard card label: the first ``width`` characters of the name."""
    return F.substring(_col(repo_name), 1, width)


def count_type(event_type: str, column: str = "event_type") -> Column:
    """Number of rows of one event type, as a long (0 for no such rows)."""
    return F.count_if(F.col(column) == F.lit(event_type)).cast("long")
