"""Format chosen/rejected conversation pairs as a shared prompt and two completions with loss masks.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    greatest,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from dialtally.llm.tasks import store
from dialtally.operators.unions import union_labelled

# Each row covers this many consecutive turn numbers, so no task has to hold an arbitrarily long conversation.
TURNS_PER_PART = 1024

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `opening`, role, `after_role`, text, `closing` and `separator`. The default is ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"

    def header(self, turn: Column) -> Column:
        """Render the role header that precedes a turn's text."""
        return concat(lit(self.opening), turn.role, lit(self.after_role))

    def render(self, turn: Column) -> Column:
        """Render a complete turn."""
        return concat(self.header(turn), turn.text, lit(self.closing + self.separator))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    **options,
) -> DataFrame:
    """Union the chosen and rejected turns and format them with `format_sided_turns`."""
    sides = {
        side: turns.select("conv_id", "turn", "role", "text")
        for side, turns in zip(SIDES, (chosen, rejected))
    }
    return format_sided_turns(union_labelled(sides, "side"), template, **options)


def format_sided_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render preference pairs from turns (`conv_id`, `side`, `turn`, `role`, `text`), where `side` is in `SIDES`.

    Each task partially aggregates a pair's turns before the shuffle. When both sides are in the same file, the two
    copies of the prompt are therefore adjacent in the shuffle data and compress to one.

    Returns, per `conv_id` and `part`:

    - `prompt`, `prompt_turns`: the longest common prefix of turns, compared by turn number, role and text
    - `chosen`, `chosen_turns`, `rejected`, `rejected_turns`: the remaining turns on each side
    - `chosen_mask`, `rejected_mask`: each completion's loss mask, as spans of character offsets `begin` and `end`.
      The spans cover the text and closing delimiter of each turn whose role is in `trained_roles`.

    A pair produces a single row (part 0) unless its turn numbers reach `turns_per_part`. Longer pairs are split into
    multiple parts; concatenate them in order to get the full prompt and completions.

    Identical conversations have empty completions, and an unpaired conversation has an empty prompt. Null text is
    treated as empty and a null role as `unknown`. Null turn numbers sort first, ties are broken by role and text,
    and duplicate rows are removed. Rows with a null `conv_id` or an invalid `side` are dropped. Texts are never
    truncated. Extra input columns are ignored, and empty input produces empty output.
    """
    turns = turns.filter(col("conv_id").isNotNull() & col("side").isin(*SIDES)).select(
        "conv_id",
        "side",
        col("turn").cast("long").alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turns = turns.withColumn("part", expr(f"greatest(turn, 0) div {turns_per_part:d}"))

    parts = _group_turns_by_part(turns).join(
        store(_find_early_divergences(turns)), "conv_id", "left"
    )
    parts = parts.withColumn(
        "prompt_turns", when(col("part") > col("fork"), 0).otherwise(col("common"))
    )
    parts = parts.withColumn("prompt", F.slice("chosen", 1, col("prompt_turns")))
    parts = parts.withColumns(
        {side: F.slice(side, col("prompt_turns") + 1, size(side)) for side in SIDES}
    )

    def render_turns(column_name: str) -> Column:
        return array_join(transform(column_name, template.render), "").alias(
            column_name
        )

    completions = [
        (
            render_turns(side),
            size(side).alias(f"{side}_turns"),
            _mask(side, template, trained_roles).alias(f"{side}_mask"),
        )
        for side in SIDES
    ]
    return parts.select(
        "conv_id",
        "part",
        render_turns("prompt"),
        "prompt_turns",
        *completions[0],
        *completions[1],
    )


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per part and add the length of their common prefix as `common`."""
    turn = struct("turn", "role", "text")
    grouped = turns.groupBy("conv_id", "part").agg(
        *(
            sort_array(collect_set(when(col("side") == side, turn))).alias(side)
            for side in SIDES
        )
    )
    is_equal = zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected))
    return grouped.withColumn(
        "common", (array_position(array_append(is_equal, False), False) - 1).cast("int")
    )


def _find_early_divergences(turns: DataFrame) -> DataFrame:
    """Return each pair's first diverging part as `fork`, unless it is the last. Only text digests are shuffled."""
    multipart_ids = turns.filter(col("part") > 0).select("conv_id").distinct()
    digests = turns.join(store(multipart_ids), "conv_id", "left_semi").withColumn(
        "text", sha2("text", 256)
    )
    sides_differ = col("common") < greatest(*(size(side) for side in SIDES))
    divergences = _group_turns_by_part(digests).groupBy("conv_id")
    divergences = divergences.agg(
        F.min(when(sides_differ, col("part"))).alias("fork"),
        F.max("part").alias("last"),
    )
    return divergences.filter(col("fork") < col("last")).drop("last")


def _mask(side: str, template: ChatTemplate, trained_roles: Sequence[str]) -> Column:
    """Build a side's loss mask: the character spans of the rendered turns whose role is in `trained_roles`."""

    def add_turn(acc: Column, turn: Column) -> Column:
        end = acc.length + length(template.render(turn))
        begin = acc.length + length(template.header(turn))
        span = struct(
            begin.alias("begin"), (end - len(template.separator)).alias("end")
        )
        spans = when(
            turn.role.isin(*trained_roles), array_append(acc.spans, span)
        ).otherwise(acc.spans)
        return struct(end.alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<begin: int, end: int>>").alias("spans"),
    )
    return aggregate(side, initial, add_turn, lambda acc: acc.spans)
