"""Positions of regular-expression matches, with built-in SQL functions only.

Spark returns the matches of a pattern but not where they are.  Splitting the text at the same
pattern gives the gaps between them, so running lengths of gaps and matches are the positions.
Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:bigint,end:bigint,value:string>"


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))


def located(matches: Column, gaps: Column) -> Column:
    """Spans from the matches in order and the gaps before and after them."""
    first = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), first.alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.transform(matches, lambda m, i: F.struct(m.alias("match"), gaps[i].alias("gap")))
    return F.aggregate(pairs, start, step, lambda state: state["spans"])


def with_spans(rows: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add, per pattern, a column of all its leftmost non-overlapping matches as spans.

    Patterns must not match the empty text.  Texts without a match, the most, are searched once.
    """
    found = rows.withColumns({name: _matches(F.col(text), p) for name, p in patterns.items()})
    return found.withColumns({
        name: F.when(F.size(name) > 0, located(F.col(name), F.split(F.col(text), p, -1)))
        .otherwise(F.array().cast(f"array<{SPAN}>")) for name, p in patterns.items()})


def labelled(kind: str, spans: Column) -> Column:
    """``kind:start:end`` of each span."""
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
