"""Combined-format web access-log fields as JVM-side column expressions.

Each field is an independent leftmost search of the whole line (Java regular
expressions), so a damaged line still yields its other fields; a pattern that
does not match gives the empty string.  Everything stays inside whole-stage
code generation: no Python worker sees a log line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field patterns of the combined log format (Java regular expressions).
HOST_PATTERN = r"(^\S+\.[\S+\.]+\S+)\s"
TIMESTAMP_PATTERN = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]"
REQUEST_PATTERN = r'"(\S+)\s(\S+)\s*(\S*)"'
STATUS_PATTERN = r"\s(\d{3})\s"
STATUS_SIZE_PATTERN = r"\s(\d{3})\s(\S*)"
REFERRER_PATTERN = r'"(\S+)"'
AGENT_PATTERN = r'(?s)^(?>.*" ")(.*)"\z'
BROWSER_PATTERN = r"^(\S+)/(\d.*)$"
EVENT_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# A line that follows the combined format exactly, single spaces between parts: up to the
# referrer, then two quoted fields once escaped characters are taken out of them.
COMBINED_HEAD_PATTERN = (
    r"^\S+ \S+ \S+ \[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] "
    r'"[^"]*" \d{3} \S+ '
)
ESCAPED_PATTERN = r"\\."
QUOTED_FIELDS_PATTERN = r'^"[^"\\]*" "[^"\\]*"\z'

LOG_FIELDS = ["host", "timestamp", "method", "endpoint", "protocol", "status", "url",
              "browser", "others"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_host(line: Column | str) -> Column:
    return F.regexp_extract(_col(line), HOST_PATTERN, 1)


def log_timestamp(line: Column | str) -> Column:
    """The bracketed ``dd/MMM/yyyy:HH:mm:ss +hhmm`` text."""
    return F.regexp_extract(_col(line), TIMESTAMP_PATTERN, 1)


def log_request(line: Column | str) -> tuple[Column, Column, Column]:
    """``method``, ``endpoint`` and ``protocol`` from the quoted request."""
    c = _col(line)
    return tuple(F.regexp_extract(c, REQUEST_PATTERN, i) for i in (1, 2, 3))


def log_status(line: Column | str) -> Column:
    """First three-digit token between white space, as INT; NULL without one."""
    return F.regexp_extract(_col(line), STATUS_PATTERN, 1).try_cast("int")


def log_size(line: Column | str) -> Column:
    """Token right after the status as BIGINT; NULL for ``-``, nothing or overflow."""
    token = F.regexp_extract(_col(line), STATUS_SIZE_PATTERN, 2)
    return F.when(token.rlike(r"^[0-9]+$"), token.try_cast("bigint"))


def log_referrer(line: Column | str) -> Column:
    """First quoted token without white space (``-`` is kept)."""
    return F.regexp_extract(_col(line), REFERRER_PATTERN, 1)


def log_agent(line: Column | str) -> Column:
    """Text after the last ``" "`` up to the quote that ends the line, else ``''``.

    The group that finds the delimiter gives nothing back, so no earlier one is tried.
    """
    return F.coalesce(F.regexp_extract(_col(line), AGENT_PATTERN, 1), F.lit(""))


def agent_tail(line: Column) -> Column:
    """Text after the last ``" "`` (the whole line when there is none).

    The delimiter reads the same backwards, so its first occurrence in the
    reversed line is its last occurrence in the line.
    """
    return F.reverse(F.substring_index(F.reverse(line), '" "', 1))


def agent_from_tail(tail: Column, found: Column) -> Column:
    return (F.when(found & tail.endswith('"'), tail.substr(F.lit(1), F.length(tail) - 1))
            .otherwise(F.lit("")))


def log_browser(agent: Column) -> tuple[Column, Column]:
    """``browser`` and ``others``: the agent split at its first slash-digit."""
    return (F.regexp_extract(agent, BROWSER_PATTERN, 1),
            F.regexp_extract(agent, BROWSER_PATTERN, 2))


def event_time(line: Column | str) -> Column:
    """The line's bracketed time read at its own offset, as a UTC instant.

    NULL when absent or invalid (such as day 31 of a 30-day month).
    """
    return F.try_to_timestamp(log_timestamp(line), F.lit(EVENT_TIME_FORMAT))


def fits_combined_format(line: Column | str) -> Column:
    """Whether a line of any length has all parts of the combined format.

    No pattern repeats a choice between alternatives: Java would go one call deeper for each
    character, and a long agent would overflow the stack.
    """
    c = _col(line)
    fields = F.regexp_replace(F.regexp_replace(c, COMBINED_HEAD_PATTERN, ""), ESCAPED_PATTERN, "")
    return F.coalesce(c.rlike(COMBINED_HEAD_PATTERN) & fields.rlike(QUOTED_FIELDS_PATTERN), F.lit(False))


def referrer_domain(url: Column | str) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII-lower-cased."""
    raw = F.regexp_extract(_col(url), r"^.*?://([^/?#]*)", 1)
    return F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def parse_line_columns(line: Column | str) -> list[Column]:
    """The nine parsed fields of a line, named as in :data:`LOG_FIELDS`.

    For whole tables prefer :func:`parse_fields`, which derives the agent once.
    """
    c = _col(line)
    method, endpoint, protocol = log_request(c)
    browser, others = log_browser(log_agent(c))
    return [log_host(c).alias("host"), log_timestamp(c).alias("timestamp"),
            method.alias("method"), endpoint.alias("endpoint"), protocol.alias("protocol"),
            log_status(c).alias("status"), log_referrer(c).alias("url"),
            browser.alias("browser"), others.alias("others")]


def parse_fields(df, line: str = "value", keep=(), extra=()):
    """``keep`` columns, the nine fields and ``extra`` columns (expressions of ``line``).

    Three projections: the agent's tail, then the agent, are each computed
    once, and Catalyst does not merge a projection that would repeat them.
    """
    c = F.col(line)
    method, endpoint, protocol = log_request(c)
    names = [k if isinstance(k, str) else None for k in keep]
    extra_names = [e._jc.toString().split(" AS ")[-1].strip("`") for e in extra]
    head = [n for n in names if n] + extra_names
    fields = ["host", "timestamp", "method", "endpoint", "protocol", "status", "url"]
    first = df.select(*keep, *[e for e in extra], log_host(c).alias("host"),
                      log_timestamp(c).alias("timestamp"), method.alias("method"),
                      endpoint.alias("endpoint"), protocol.alias("protocol"),
                      log_status(c).alias("status"), log_referrer(c).alias("url"),
                      agent_tail(c).alias("__tail"), c.contains('" "').alias("__found"))
    second = first.select(*head, *fields, agent_from_tail(F.col("__tail"), F.col("__found")).alias("__agent"))
    browser, others = log_browser(F.col("__agent"))
    return second.select(*head, *fields, browser.alias("browser"), others.alias("others"))
