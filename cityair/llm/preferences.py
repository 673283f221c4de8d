"""Preference pairs rendered for training: one prompt and two masked completions.

Everything is column expressions on the rows of pairs, so nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How a turn is written: `start`, its role, `between`, its text and `end`; only texts and ends of `learned` roles bear loss."""

    start: str = "<|"
    between: str = "|>\n"
    end: str = "<|end|>\n"
    learned: str = "assistant"
    unknown_role: str = "user"


def rendered(turns: Column, template: Template) -> Column:
    """The turns (role, text) as one string."""
    text = lambda t: F.concat(F.lit(template.start), F.coalesce(t["role"], F.lit(template.unknown_role)), F.lit(template.between), F.coalesce(t["text"], F.lit("")), F.lit(template.end))
    return F.array_join(F.transform(turns, text), "")


def learned_spans(turns: Column, template: Template) -> Column:
    """(start, end) code points of the rendered turns that bear loss."""
    head = lambda t: F.length(F.coalesce(t["role"], F.lit(template.unknown_role))) + len(template.start) + len(template.between)
    body = lambda t: F.length(F.coalesce(t["text"], F.lit(""))) + len(template.end)
    none = F.array().cast("array<struct<start:int,end:int,learned:boolean>>")

    def add(done: Column, t: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + head(t)
        span = F.struct(start.alias("start"), (start + body(t)).alias("end"), F.coalesce(t["role"] == template.learned, F.lit(False)).alias("learned"))
        return F.concat(done, F.array(span))

    spans = F.filter(F.aggregate(turns, none, add), lambda s: s["learned"])
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def format_preferences(pairs: DataFrame, id_column: str, chosen: str = "chosen", rejected: str = "rejected", template: Template = Template()) -> DataFrame:
    """One row per pair: its id, `prompt`, `chosen`, `chosen_mask`, `rejected` and `rejected_mask`.

    Both conversations are arrays of (role, text) turns. Their longest common prefix of turns is rendered once,
    as `prompt`; what follows in each is its completion, and the masks hold the code points of a completion
    that bear loss. A null conversation counts as having no turns, a null role is the user's and a null text is empty;
    equal conversations give a prompt and two empty completions. Rows repeated are
    formatted each, other columns are ignored, and an empty table gives an empty result.
    """
    turns = "array<struct<role:string,text:string>>"
    bare = lambda c: F.coalesce(F.transform(F.col(c), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))), F.array()).cast(turns)
    pairs = pairs.select(F.col(id_column).alias("id"), bare(chosen).alias("a"), bare(rejected).alias("b"))
    differs = F.array_position(F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y)), F.lit(False))
    pairs = pairs.withColumn("shared", F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int"))
    rest = lambda c: F.slice(c, F.col("shared") + 1, F.greatest(F.size(c) - F.col("shared"), F.lit(0)))
    pairs = pairs.select("id", F.slice("a", F.lit(1), F.col("shared")).alias("prompt"), rest("a").alias("a"), rest("b").alias("b"))
    return pairs.select(F.col("id").alias(id_column), rendered(F.col("prompt"), template).alias("prompt"),
                        rendered(F.col("a"), template).alias("chosen"), learned_spans(F.col("a"), template).alias("chosen_mask"),
                        rendered(F.col("b"), template).alias("rejected"), learned_spans(F.col("b"), template).alias("rejected_mask"))
