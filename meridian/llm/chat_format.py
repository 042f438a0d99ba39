"""Conversations as training text with a loss mask.

A declarative template says what stands before and after each turn and which
roles are learned. Roles are checked by a finite-state machine. Everything is
a Spark expression, so the rows never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``opening`` + role + ``middle`` + text + ``closing`` per turn. None of
    the three may be blank or hold a backslash or digit.

    ``allowed`` maps a state (the last role, or ``start``) to the roles that
    may follow; texts of the ``learned`` roles carry the loss."""

    opening: str = "### "
    middle: str = ": "
    closing: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    allowed: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


DEFAULT = Template()


def _codes(template: Template, in_role: bool) -> list[tuple[str, str]]:
    """Control strings and what stands for them inside a text. The backslash
    comes first, so a code in the output never stems from the text itself."""
    codes = [("\\", "\\0"), (template.opening.strip(), "\\1"), (template.closing.strip(), "\\2")]
    return codes + [(template.middle.strip(), "\\3")] * in_role


def escape(text: Column, template: Template, in_role: bool = False) -> Column:
    for control, code in _codes(template, in_role):
        text = F.replace(text, F.lit(control), F.lit(code))
    return text


def unescape(text: Column, template: Template, in_role: bool = False) -> Column:
    for control, code in reversed(_codes(template, in_role)):
        text = F.replace(text, F.lit(code), F.lit(control))
    return text


def _valid_order(turns: Column, template: Template) -> Column:
    steps = F.create_map(
        *(part for state, roles in template.allowed.items() for part in (F.lit(state), F.array(*(F.lit(r) for r in roles))))
    )
    step = lambda state, turn: F.when(
        F.coalesce(F.array_contains(F.try_element_at(steps, state), turn["role"]), F.lit(False)), turn["role"]
    ).otherwise(F.lit("rejected"))
    # A conversation is complete when a learned role has the last word.
    return F.aggregate(turns, F.lit("start"), step).isin(*template.learned)


def format_conversations(turns: DataFrame, template: Template = DEFAULT) -> DataFrame:
    """One row per conv_id: ``valid`` (the turn order is allowed and ends with
    a learned role), ``segments`` (array of text and loss flag) and
    ``formatted``, the segments in one string.

    ``turns`` has conv_id, turn, role and text. Turns are put in order by
    turn, then role, then text; repeated rows stay, as further turns. A null
    text or role is written as an empty one; a null conv_id is a conversation
    of its own. Conversations out of order are formatted too and marked."""
    said = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("_turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "_turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.opening), escape(t["role"], template, in_role=True), F.lit(template.middle)), F.lit(False)),
                segment(escape(t["text"], template), t["role"].isin(*template.learned)),
                segment(F.lit(template.closing), F.lit(False)),
            ),
        )
    )
    return talks.select(
        "conv_id", _valid_order(F.col("_turns"), template).alias("valid"), segments.alias("segments")
    ).withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column, template: Template = DEFAULT) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.split(formatted, f"\\Q{template.closing}\\E")
    opening, gap = len(template.opening), len(template.middle)

    def turn(part: Column) -> Column:
        middle = F.locate(template.middle, part)
        return F.struct(
            unescape(F.substring(part, opening + 1, middle - opening - 1), template, in_role=True).alias("role"),
            unescape(F.substring(part, middle + gap, F.length(part)), template).alias("text"),
        )

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learned_text(segments: Column, template: Template = DEFAULT) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(
        F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), ""
    )


def formatting_digest(turns: DataFrame, template: Template = DEFAULT) -> DataFrame:
    """Per conversation, digests of what its formatted output says: all turns
    as read back from it, and the text under the loss mask."""
    back = format_conversations(turns, template).withColumns(
        {"_back": read_turns(F.col("formatted"), template), "_learned": learned_text(F.col("segments"), template)}
    )
    said = F.array_join(F.transform("_back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("_back").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
