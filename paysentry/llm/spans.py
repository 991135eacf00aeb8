"""Matches of patterns in texts with their positions, inside the JVM.

Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a list of spans is typed.
SPANS = "array<struct<start:bigint,end:bigint,value:string>>"


def with_matches(df: DataFrame, text: str, patterns: dict[str, str | Column], where: dict[str, Column] | None = None) -> DataFrame:
    """``df`` with a column for each name in ``patterns``: the leftmost matches in
    ``text``, none overlapping, as ``SPANS`` in order. ``where`` gives cheap
    conditions without which a pattern can't match. NULL texts have no matches."""
    where = where or {}
    values = {f"{name}_values": F.when(where.get(name, F.lit(True)), F.regexp_extract_all(
        F.col(text), pattern if isinstance(pattern, Column) else F.lit(pattern), F.lit(0))) for name, pattern in patterns.items()}
    spans = {name: F.when(F.size(f"{name}_values") > 0, _located(F.split(F.col(text), pattern, -1), F.col(f"{name}_values")))
             .otherwise(F.expr(f"CAST(array() AS {SPANS})")) for name, pattern in patterns.items()}
    return df.withColumns(values).withColumns(spans).drop(*values)


def _located(pieces: Column, values: Column) -> Column:
    """Positions of ``values``, given the ``pieces`` of text between them."""
    steps = F.zip_with(F.slice(pieces, 1, F.size(values)), values,
                       lambda gap, value: F.struct(F.length(gap).cast("long").alias("gap"), value.alias("value")))
    start = F.expr(f"named_struct('at', 0L, 'spans', CAST(array() AS {SPANS}))")

    def add(found: Column, step: Column) -> Column:
        first = found["at"] + step["gap"]
        last = first + F.length(step["value"])
        span = F.struct(first.alias("start"), last.alias("end"), step["value"].alias("value"))
        return F.struct(last.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

    return F.aggregate(steps, start, add, lambda found: found["spans"])


def labelled(kinds: list[str]) -> Column:
    """The spans in the columns ``kinds`` as one list of ``kind, start, end``, by
    kind as listed, then by start."""
    def as_kind(rank: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end")))

    return F.concat(*[as_kind(rank, kind) for rank, kind in enumerate(kinds)])


def written(spans: Column) -> Column:
    """Labelled spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with every stretch covered by labelled ``spans`` replaced by the kind
    of the first span in it, such as ``<EMAIL>``."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.expr("named_struct('at', 0L, 'parts', CAST(array() AS array<string>))")
    between = lambda first, last: F.substr(text, (first + 1).cast("int"), F.greatest(last - first, F.lit(0)).cast("int"))

    def add(done: Column, span: Column) -> Column:
        new = F.array(between(done["at"], span["start"]), F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")))
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], new)).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substr(text, (done["at"] + 1).cast("int"))))).otherwise(text)


def blanked(text: Column, spans: Column) -> Column:
    """``text`` with a space for every character covered by labelled ``spans``, so
    that positions stay the same."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"])))
    start = F.expr("named_struct('at', 0L, 'parts', CAST(array() AS array<string>))")
    between = lambda first, last: F.substr(text, (first + 1).cast("int"), F.greatest(last - first, F.lit(0)).cast("int"))

    def add(done: Column, span: Column) -> Column:
        covered = F.greatest(span["end"] - F.greatest(done["at"], span["start"]), F.lit(0)).cast("int")
        new = F.array(between(done["at"], span["start"]), F.repeat(F.lit(" "), covered))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["parts"], new).alias("parts"))

    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substr(text, (done["at"] + 1).cast("int"))))).otherwise(text)
