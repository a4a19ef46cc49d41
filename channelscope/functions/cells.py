"""Typed views of landed text and snapshot cells.

Everything here is a native Spark expression.  Parsing is gated by a regular
expression first and then done with a ``try_`` cast, so malformed text becomes
null instead of failing an ANSI-mode query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed counters: ASCII digits only.
DIGITS = r"^[0-9]+\z"
# Snapshot counters: a decimal number whose fraction, if any, is zero ("1234.0").
WHOLE_DECIMAL = r"^[+-]?[0-9]+(\.0+)?\z"
# Snapshot ratios and seconds: a plain or scientific decimal ("1.5", "2.0E-5").
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER = r"^[+-]?[0-9]+\z"
# Landed publish time: yyyy-MM-ddTHH:mm:ssZ.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
# Snapshot publish time: yyyy-MM-dd HH:mm:ss followed by an +HH:MM / -HH:MM offset.
OFFSET_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"

# ISO 8601 duration with weeks, days, hours, minutes and (fractional) seconds.
# Years and months have no fixed length and are rejected.
ISO_DURATION = (
    r"^P(?:([0-9]+)W)?(?:([0-9]+)D)?"
    r"(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?\z"
)
# Seconds per unit, in the group order of ISO_DURATION: W, D, H, M, S.
DURATION_UNIT_SECONDS = [604800, 86400, 3600, 60, 1]

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_long(c: Column | str) -> Column:
    """Landed counter text of ASCII digits only as a long; anything else null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def whole_number_cell(c: Column | str) -> Column:
    """Snapshot counter cell ("1234.0") as a long; other text null."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_DECIMAL), F.regexp_extract(c, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))


def finite_double_cell(c: Column | str) -> Column:
    """Decimal text as a finite double; ``inf``, ``nan`` and junk are null."""
    c = _col(c)
    v = F.when(c.rlike(DECIMAL), c.try_cast("double"))
    return F.when(F.abs(v) < F.lit(_INF), v)


def integer_cell(c: Column | str) -> Column:
    """Integer text as an int; other text or overflow null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER), c.try_cast("int"))


def boolean_cell(c: Column | str) -> Column:
    """``true`` / ``false`` in any letter case as a boolean; anything else null.

    Case-insensitive patterns instead of ``lower``: the same answer for these
    two words, without loading collation-aware case mapping.
    """
    c = _col(c)
    return F.when(c.rlike(r"^(?i:true)\z"), F.lit(True)).when(c.rlike(r"^(?i:false)\z"), F.lit(False))


def iso_published_at(c: Column | str) -> Column:
    """Landed ``yyyy-MM-ddTHH:mm:ssZ`` text as a UTC instant; other text null."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def snapshot_timestamp(c: Column | str) -> Column:
    """Snapshot ``yyyy-MM-dd HH:mm:ss+HH:MM`` text as the instant it names."""
    c = _col(c)
    return F.when(c.rlike(OFFSET_INSTANT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name (Monday .. Sunday) in the session time zone (UTC)."""
    return F.date_format(_col(ts), "EEEE")


def iso_duration_seconds(c: Column | str) -> Column:
    """Seconds of an ISO 8601 duration such as ``PT1H2M3S``, ``P1DT2H`` or ``PT1.5S``.

    The text must match the week/day/time pattern and end in a unit letter, so
    ``P``, ``PT`` and ``P1DT`` are null, as are years, months and lower case.
    """
    c = _col(c)
    seconds = None
    for group, weight in enumerate(DURATION_UNIT_SECONDS, start=1):
        part = F.coalesce(F.regexp_extract(c, ISO_DURATION, group).try_cast("double"), F.lit(0.0))
        term = part * F.lit(float(weight))
        seconds = term if seconds is None else seconds + term
    return F.when(c.rlike(ISO_DURATION) & c.rlike(r"[WDHMS]\z"), seconds)


def tags_count(tags: Column | str) -> Column:
    """Number of tags, counting empty and repeated ones; 0 when the list is null."""
    return F.coalesce(F.size(_col(tags)), F.lit(0)).cast("int")


def tags_to_text(tags: Column | str) -> Column:
    """Tag list as compact JSON array text (``["a","it's"]``); null list stays null."""
    return F.to_json(_col(tags))


def title_length(title: Column | str) -> Column:
    """Title length in Unicode code points; an emoji or a CJK character counts 1."""
    return F.length(_col(title)).cast("int")


def per_thousand(numerator: Column | str, views: Column | str) -> Column:
    """``numerator / views * 1000`` as a double; null when either is null or views is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(views).cast("double")) * F.lit(1000.0)


# A quoted list element as Python writes it: single or double quotes, with
# valid backslash escapes inside; half a surrogate pair is no character.  The
# repeats are possessive, so long lists and texts do not exhaust the stack.
_HEX = "[0-9a-fA-F]"
_ESCAPE = (
    rf"\\(?:[^xuU]|x{_HEX}{{2}}|u(?![dD][89a-fA-F]){_HEX}{{4}}"
    rf"|U(?!0000[dD][89a-fA-F])00(?:0{_HEX}|10){_HEX}{{4}})"
)
_QUOTED = rf"""'(?:[^'\\]|{_ESCAPE})*+'|"(?:[^"\\]|{_ESCAPE})*+\""""
_QUOTED_LIST = r"(?s)^\[(?:(?:" + _QUOTED + r")(?: *, *(?:" + _QUOTED + r"))*+)?\]\z"
# One escape sequence or a run of plain characters.
_ESCAPE_PIECE = r"(?s)\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|.)|[^\\]+"
# Single-letter escapes and the characters they stand for.
_SIMPLE_ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "0": "\x00", "a": "\x07", "b": "\b", "f": "\f", "v": "\x0b"}


def _unescape(body: Column) -> Column:
    pieces = F.regexp_extract_all(body, F.lit(_ESCAPE_PIECE), 0)

    def decode(p: Column) -> Column:
        kind = F.substring(p, 2, 1)
        hex_digits = F.substring(p, 3, 8)
        branch = F.when(~p.startswith("\\"), p)
        for letter, char in _SIMPLE_ESCAPES.items():
            branch = branch.when(p == F.lit("\\" + letter), F.lit(char))
        return (
            branch.when(kind == "x", F.decode(F.unhex(F.concat(F.lit("00"), hex_digits)), "UTF-16BE"))
            .when(kind == "u", F.decode(F.unhex(hex_digits), "UTF-16BE"))
            .when(kind == "U", F.decode(F.unhex(hex_digits), "UTF-32"))
            .otherwise(kind)
        )

    return F.array_join(F.transform(pieces, decode), "")


def tags_text_to_array(c: Column | str) -> Column:
    """Read list text such as ``['a', "it's"]`` back into an array of strings.

    Elements may use single or double quotes with backslash escapes and are
    separated by a comma with optional spaces.  ``[]`` gives an empty list;
    null, ``N/A`` and any other text give null.
    """
    c = _col(c)
    tokens = F.regexp_extract_all(c, F.lit("(?s)" + _QUOTED), 0)
    elements = F.transform(tokens, lambda t: _unescape(F.substring(t, F.lit(2), F.length(t) - 2)))
    return F.when(c.rlike(_QUOTED_LIST), elements)
