"""Conversations as training text: turns in a template, with a loss flag for each segment.

The template is a table: what opens and closes a turn of each role, and whether the model learns
to write it. A finite-state machine over the roles says whether the turns follow each other as
they should. Texts cannot imitate the template: strings that open or close a turn are escaped, and
reading the output back gives the original turns.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    opening: str
    closing: str
    loss: bool


START, END = "<s>", "</s>"

TEMPLATE = {
    "system": Turn("[SYS] ", " [/SYS]", False),
    "user": Turn("[INST] ", " [/INST]", False),
    "assistant": Turn("[OUT] ", " [/OUT]", True),
}

#: Any other role is written out between these.
OTHER_ROLE = ("[ROLE] ", " [TEXT] ", " [/TEXT]")

#: The state after each role, by the state before it. A conversation may end in ACCEPTED states.
TRANSITIONS = {
    ("start", "system"): "instructed", ("start", "user"): "asked",
    ("instructed", "user"): "asked", ("asked", "assistant"): "answered",
    ("answered", "user"): "asked",
}
ACCEPTED = ("answered",)


def control_strings() -> list[str]:
    """Every string of the template that a text must not hold."""
    parts = [START, END, *OTHER_ROLE, *(x for turn in TEMPLATE.values() for x in turn[:2])]
    return sorted({part.strip() for part in parts})


def escaped(text: Column) -> Column:
    """A backslash becomes backslash-0; backslash-1 is put into every control string."""
    pattern = "|".join(f"(?<={re.escape(x[0])})(?={re.escape(x[1:])})" for x in control_strings())
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\0")), pattern, "\\\\1")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.replace(F.replace(text, F.lit("\\1"), F.lit("")), F.lit("\\0"), F.lit("\\"))


def turn_segments(role: Column, text: Column) -> Column:
    """The segments (text, loss) of one turn; only a learned turn's own text has the loss flag."""
    def segments(opening, body, closing, loss):
        return F.array(*[F.struct(part.alias("text"), F.lit(flag).alias("loss")) for part, flag in (
            (opening, False), (body, loss), (closing, False))])

    role_part, text_part, close = OTHER_ROLE
    made = segments(F.concat(F.lit(START + role_part), escaped(role), F.lit(text_part)),
                    escaped(text), F.lit(close + END), False)
    for name, turn in TEMPLATE.items():
        made = F.when(role == name, segments(F.lit(START + turn.opening), escaped(text),
                                             F.lit(turn.closing + END), turn.loss)).otherwise(made)
    return made


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``segments``, ``formatted`` (their text) and ``valid``.

    ``turns`` has conv_id, turn, role and text. Turns are taken in order of ``turn`` (nulls first;
    equal ones by role, then text), repeated rows each time; null roles and texts count as empty.
    Conversations whose turns do not follow the state machine are formatted too and not valid.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    collected = (turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"))
                              .alias("turn"))
                 .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    next_state = F.create_map(*[F.lit(x) for (state, role), after in TRANSITIONS.items()
                                for x in (f"{state} {role}", after)])
    state = F.aggregate("turns", F.lit("start"), lambda state, turn: F.coalesce(
        F.try_element_at(next_state, F.concat(state, F.lit(" "), turn["role"])), F.lit("broken")))
    segments = F.flatten(F.transform(
        "turns", lambda turn: turn_segments(turn["role"], turn["text"])))
    return (collected.select("conv_id", segments.alias("segments"),
                             state.isin(*ACCEPTED).alias("valid"))
            .withColumn("formatted", F.array_join(
                F.transform("segments", lambda segment: segment["text"]), "")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    def body(turn, opening, closing):
        return unescaped(F.substring(turn, F.lit(len(opening) + 1),
                                     F.length(turn) - len(opening) - len(closing)))

    def read(turn):
        role_part, text_part, close = OTHER_ROLE
        role = F.substring_index(turn, text_part, 1)
        made = F.struct(body(role, role_part, "").alias("role"), unescaped(F.substring(
            turn, F.length(role) + len(text_part) + 1,
            F.length(turn) - F.length(role) - len(text_part) - len(close + END))).alias("text"))
        for name, kind in TEMPLATE.items():
            made = F.when(turn.startswith(kind.opening), F.struct(
                F.lit(name).alias("role"),
                body(turn, kind.opening, kind.closing + END).alias("text"))).otherwise(made)
        return made

    turns = F.split(formatted, re.escape(START))
    return F.transform(F.slice(turns, 2, F.greatest(F.size(turns) - 1, F.lit(0))), read)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what the formatted conversations hold, read back from them."""
    learned = F.array_join(F.transform(F.filter("segments", lambda x: x["loss"]),
                                       lambda x: unescaped(x["text"])), "")
    told = F.array_join(F.transform("turns", lambda x: F.concat(
        x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return (formatted.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(told, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid"))
