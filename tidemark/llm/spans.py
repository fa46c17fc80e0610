"""Finding pattern matches with their positions, as column expressions.

Spark can extract all matches of a pattern but not say where they stand.  The
text between matches can be had by splitting at the same pattern, and the
lengths of the pieces, added up in turn, give every position.

Adding to an array copies it, so long lists of hits are worked on in blocks: the
work grows with the number of hits, not with its square.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``rank`` orders kinds that begin at the same place.
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"

#: Hits worked on together.
BLOCK = 256

#: Characters before a match that its score can look at.
CONTEXT_CHARS = 40


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed a single time however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements; an empty one gives one empty block."""
    def cut(whole: Column) -> Column:
        last = F.greatest(F.lit(0), F.floor((F.size(whole) - 1) / BLOCK).cast("int"))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(whole, i * BLOCK + 1, BLOCK))

    return once(items, cut)


def spans(
    text: Column, pattern: str, kind: str, rank: int, score: Callable[[Column, Column], Column], needs: str = ""
) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that ``score`` gives a number.

    ``score`` gets the match and the characters before it, back to the previous
    match at most; where it returns null, the match is dropped and the search
    goes on behind it.  Positions count code points, ends are exclusive.
    ``needs`` is a cheaper pattern that every text with a match contains; other
    texts are not searched further.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        one = F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            score(piece["hit"], F.right(piece["gap"], F.lit(CONTEXT_CHARS))).alias("score"),
        )
        scored = F.filter(F.array(one), lambda x: x["score"].isNotNull())
        found = F.concat(state["found"], scored).cast(SPANS)
        return F.when(piece["hit"].isNull(), state).otherwise(F.struct(end.alias("at"), found.alias("found")))

    def block(state: Column, some: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("found"))
        return once(F.aggregate(some, start, step), lambda end: F.struct(
            end["at"].alias("at"), F.concat(state["found"], F.array(end["found"])).cast(f"array<{SPANS}>").alias("found")
        ))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("found"))
    found = F.aggregate(in_blocks(pieces), start, block, lambda state: F.flatten(state["found"]))
    return F.when(text.rlike(needs), found).otherwise(F.array().cast(SPANS)) if needs else found


def joined(found: Column) -> Column:
    """Spans as text: ``kind:start:end`` by start, then rank, with commas between."""
    return F.array_join(
        F.transform(F.array_sort(found), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )


def apart_from(found: Column, others: Column) -> Column:
    """The spans of ``found``, which is in order and without overlaps, that overlap none of ``others``."""
    def overlap(x: Column, y: Column) -> Column:
        return (x["start"] < y["end"]) & (y["start"] < x["end"])

    def apart(some: Column) -> Column:
        extent = F.struct(F.get(some, F.lit(0))["start"].alias("start"), F.get(some, F.size(some) - 1)["end"].alias("end"))
        near = once(extent, lambda whole: F.filter(others, lambda y: overlap(whole, y)))
        return once(near, lambda these: F.filter(some, lambda x: ~F.exists(these, lambda y: overlap(x, y))))

    return F.flatten(F.transform(in_blocks(found), apart))


def count_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("bigint")
