"""Personal data in text: patterns propose spans, checksums confirm them, context words adjust their score.

The text is split at the matches of each kind, so the lengths of the pieces
give the offsets.  Context words may stand before or after a match, and one
announces a whole list of numbers.  Everything is a column expression evaluated
where the text is read; nothing is shuffled.

Base kinds (email, ip, card, phone) are reported whenever pattern and checks
agree.  Further kinds need the score: an IBAN is confirmed by its remainder of
97, while plain phone and identity numbers count only beside a word that
announces them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a match in which context words are looked for.
CONTEXT_CHARACTERS = 40
#: What may stand between two numbers of one list: no letters but those of one short word, such as "and".
LIST_GAP = r"(?s)^(?=.{0,40}$)[^\p{L}]*+(?:\p{L}{1,3}+[^\p{L}]*+)?$"
#: Score from which a span is reported; context words add CONTEXT_SCORE.
LEAST_SCORE = 0.5
CONTEXT_SCORE = 0.4


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(number: Column) -> Column:
    """Checksum of card numbers: every second digit from the right is doubled."""
    reverse = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(reverse, i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def iban_valid(match: Column) -> Column:
    """First four characters moved to the end, letters as 10 to 35: remainder 1 of 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, i: Column) -> Column:
        value = F.conv(F.substring(turned, i, F.lit(1)), 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def ip_valid(match: Column) -> Column:
    """Every part is 255 at most, leading zeros aside."""

    def small(part: Column) -> Column:
        number = F.regexp_replace(part, "^0+", "")
        return (F.length(number) <= 3) & (F.lpad(number, 3, "0") <= "255")

    return F.forall(F.split(match, r"\."), small)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes it, confirms it and announces it."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    base: bool = True


# Patterns start where a run of their first characters starts, or where the last
# match ended, so that long runs are not tried again from each of their
# characters; repeated groups give nothing back, which keeps the stack flat.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.9,
        "mail",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ip_valid, 0.6, "address|server|host|login"),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda m: F.length(digits(m)).between(14, 19) & luhn_valid(digits(m)),
        0.8,
        "card|visa|credit|payment",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(digits(m)).between(10, 15),
        0.7,
        "phone|call|tel|mobile|fax",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        lambda m: F.length(F.replace(m, F.lit(" "), F.lit(""))).between(15, 34) & iban_valid(m),
        0.8,
        "iban|account|bank",
        base=False,
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda m: F.lit(True),
        0.2,
        "ssn|social security|identity",
        base=False,
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+()-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
        lambda m: F.lit(True),
        0.2,
        "phone|call|tel|mobile|fax",
        base=False,
    ),
)

#: Matches whose spans are gathered in one array before they join the others.
BLOCK = 256
#: What became of numbers from earlier blocks that waited for a context word.
WAIT, REPORT, DROP = 0, 1, 2
_SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


def _with_context(pieces: Column) -> Column:
    """Pieces of a text, each with the text that follows its match, across later matches."""

    def near(text: Column) -> Column:
        return F.left(F.coalesce(text, F.lit("")), F.lit(CONTEXT_CHARACTERS))

    def followed(all_pieces: Column) -> Column:
        def add(piece: Column, i: Column) -> Column:
            later = [F.get(all_pieces, i + k) for k in range(1, 5)]
            after = near(F.concat(*[near(p[part]) for p in later for part in ("before", "match")]))
            return F.struct(piece["before"].alias("before"), piece["match"].alias("match"), after.alias("after"))

        return F.transform(all_pieces, add)

    # As a lambda's argument the pieces are computed once, not again for each match.
    return F.flatten(F.transform(F.array(pieces), followed))


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Spans of one kind in order, as an array of ``_SPAN``."""
    pieces = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"),
    )
    none = F.array().cast(f"array<{_SPAN}>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        read = F.right(F.concat(state["read"], piece["before"]), F.lit(CONTEXT_CHARACTERS))
        listed = (state["at"] > 0) & piece["before"].rlike(LIST_GAP)
        announced = F.lower(F.concat_ws("\n", read, piece["after"])).rlike(kind.context) | (listed & state["announced"])
        score = F.lit(kind.score) + F.when(announced, CONTEXT_SCORE).otherwise(0.0)

        def span(score: Column) -> Column:
            return F.struct(
                start.alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(kind.name).alias("kind"),
                F.least(score, F.lit(1.0)).alias("score"),
            ).cast(_SPAN)

        # Numbers that need a context word wait for one until their list ends.
        found = piece["match"].isNotNull() & kind.valid(piece["match"])
        waiting = F.when(listed, state["waiting"]).otherwise(none)
        earlier = F.when(listed | (state["earlier"] != WAIT), state["earlier"]).otherwise(F.lit(DROP))
        reported = score >= LEAST_SCORE
        return F.struct(
            end.alias("at"),
            F.right(F.concat(read, F.coalesce(piece["match"], F.lit(""))), F.lit(CONTEXT_CHARACTERS)).alias("read"),
            announced.alias("announced"),
            F.when(found & reported & (earlier == WAIT), F.lit(REPORT)).otherwise(earlier).alias("earlier"),
            F.when(found & ~reported, F.concat(waiting, F.array(span(F.lit(kind.score + CONTEXT_SCORE)))))
            .when(found, none)
            .otherwise(waiting)
            .alias("waiting"),
            F.when(found & reported, F.concat(state["spans"], waiting, F.array(span(score))))
            .otherwise(state["spans"])
            .alias("spans"),
        )

    def add_block(total: Column, block: Column) -> Column:
        begin = F.struct(
            total["at"].alias("at"),
            total["read"].alias("read"),
            total["announced"].alias("announced"),
            F.lit(WAIT).alias("earlier"),
            none.alias("waiting"),
            none.alias("spans"),
        )

        def joined(b: Column) -> Column:
            told = F.when(b["earlier"] == REPORT, total["waiting"]).otherwise(nothing)
            waiting = F.when(b["earlier"] == WAIT, total["waiting"]).otherwise(nothing)
            return F.struct(
                b["at"].alias("at"),
                b["read"].alias("read"),
                b["announced"].alias("announced"),
                F.concat(waiting, F.array(b["waiting"])).alias("waiting"),
                F.concat(total["spans"], told, F.array(b["spans"])).alias("spans"),
            )

        return F.aggregate(block, begin, add, joined)

    def in_blocks(all_pieces: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_pieces), F.lit(BLOCK))
        return F.transform(starts, lambda start: F.slice(all_pieces, start, F.lit(BLOCK)))

    nothing = F.array().cast(f"array<array<{_SPAN}>>")
    start = F.struct(
        F.lit(0).alias("at"), F.lit("").alias("read"), F.lit(False).alias("announced"), nothing.alias("waiting"), nothing.alias("spans")
    )
    # Appending copies an array, so each block of matches fills a short one of its own.
    blocks = F.flatten(F.transform(F.array(_with_context(pieces)), in_blocks))
    found = F.aggregate(blocks, start, add_block, lambda s: F.flatten(s["spans"]))
    return F.when(text.rlike(kind.pattern), found).otherwise(none)


def find_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``personal_data`` to every row: an array of start, rank, end, kind and score.

    Offsets count code points, the end is exclusive, spans are ordered by start
    and then by kind.  Matches of one kind do not overlap, those of different
    kinds may.  A null or empty text has an empty array.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = [_spans(text, kind, rank) for rank, kind in enumerate(KINDS)]
    return documents.withColumn("personal_data", F.array_sort(F.concat(*found)))


def _digest(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def personal_data_report(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of the base kinds, a digest of their spans and the list of all spans, one row per input row."""
    found = find_personal_data(documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")))
    base = F.filter("personal_data", lambda s: s["rank"] < sum(k.base for k in KINDS))

    def count(name: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == name)).cast("long")

    return found.select(
        "doc_id",
        *[count(k.name).alias(f"n_{k.name}") for k in KINDS if k.base],
        F.sha2(_digest(base), 256).alias("base_sha256"),
        _digest(F.col("personal_data")).alias("spans"),
    )
