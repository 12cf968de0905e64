"""Conversations as training text: turn order, a declarative template, and loss flags.

A finite-state machine over roles tells whether the turns come in a valid order.
The template puts marks around each turn.  Wherever a text holds a control string, a
backslash is put after the string's first character, so a text can never close its
own turn; existing backslashes at that place are counted, which makes it reversible.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written and which roles are learned.

    ``moves`` maps (state, role) to the next state; a missing move is an invalid order.
    ``control`` lists what texts must not contain unescaped: the marks of the
    template and those of other common ones.
    """

    open: str = "<|im_start|>"
    close: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    start: str = "start"
    final: tuple[str, ...] = ("answered",)
    moves: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "instructed",
            ("start", "user"): "asked",
            ("instructed", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )


CHAT = Template()


def quoted(text: str) -> str:
    """A literal for Java's regular expressions."""
    return "".join(c if c.isalnum() or c in " _" else "\\" + c for c in text)


def control_pattern(template: Template, backslashes: str) -> str:
    firsts = sorted({c[0] for c in template.control})
    return "|".join(f"(?<={quoted(f)}){backslashes}(?=\\\\*(?:{'|'.join(quoted(c[1:]) for c in template.control if c[0] == f)}))" for f in firsts)


def escaped(text: Column, template: Template = CHAT) -> Column:
    return F.regexp_replace(text, control_pattern(template, ""), r"\\")


def unescaped(text: Column, template: Template = CHAT) -> Column:
    return F.regexp_replace(text, control_pattern(template, r"\\"), "")


def one_line(role: Column) -> Column:
    """A role without line breaks, which end it in the output; ``as_given`` brings them back."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def as_given(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row a conversation: ``segments`` with loss flags, their ``formatted`` text, and ``valid``.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by number, nulls
    first, then by role and text; repeated rows are separate turns.  A null role or
    text counts as empty; a line break in a role is written as ``%0A``.  ``valid`` is false
    if the roles break the order that the template allows or end early; such
    conversations are formatted all the same.  A
    conversation becomes one row, so it must fit a task's memory.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select("conv_id", F.struct(F.col("turn"), one_line(text("role")).alias("role"), text("text").alias("text")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    moves = F.create_map(*(F.lit(x) for (state, role), after in template.moves.items() for x in (f"{state} {role}", after)))
    end = F.aggregate("turns", F.lit(template.start), lambda state, t: F.coalesce(F.try_element_at(moves, F.concat(state, F.lit(" "), t["role"])), F.lit("invalid")))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.open), escaped(t["role"], template), F.lit("\n")), F.lit(False)),
                segment(escaped(t["text"], template), t["role"].isin(*template.learned)),
                segment(F.lit(template.close + "\n"), F.lit(False)),
            ),
        )
    )
    out = grouped.select("conv_id", segments.alias("segments"), end.isin(*template.final).alias("valid"))
    return out.select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "valid")


def read_back(formatted: Column, template: Template = CHAT) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    bodies = F.split(formatted, quoted(template.close) + "\n")
    turns = F.slice(bodies, 1, F.size(bodies) - 1)

    def turn(body: Column) -> Column:
        cut = F.instr(body, "\n")
        start = len(template.open) + 1
        return F.struct(
            as_given(unescaped(body.substr(F.lit(start), cut - start), template)).alias("role"), unescaped(body.substr(cut + 1, F.length(body)), template).alias("text")
        )

    return F.transform(turns, turn)


def summarize(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """What formatted conversations hold, read back from them: turns, learned text and total length."""
    turns = read_back(F.col("formatted"), template)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template)), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return conversations.select("conv_id", "valid", turns.alias("turns"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )
