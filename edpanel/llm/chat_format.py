"""Chat formatting from a declarative template, in DataFrame functions only.

A finite-state machine over the roles checks the order of turns, and every
conversation becomes text segments, each with a flag that says whether the
training loss covers it.  Control marks inside roles and texts are escaped, so
that the formatted string can be read back turn by turn.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around turns, the roles whose text is learnt, and the allowed turn order.

    Marks begin with ``<|`` and end with ``|>``.  `transitions` maps a state and
    a role to the next state; a pair that is missing makes the order invalid.
    """

    turn_open: str = "<|turn|>"
    text_open: str = "<|text|>"
    turn_close: str = "<|end|>"
    learnt_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    final_states: tuple[str, ...] = ("answered",)
    transitions: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "instructed",
        ("start", "user"): "asked",
        ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })


CHAT_TEMPLATE = ChatTemplate()


def escape_marks(text: Column) -> Column:
    r"""Make ``<|`` impossible: ``<`` + n backslashes + ``|`` gets one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_marks(text: Column) -> Column:
    """The inverse of `escape_marks`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def final_state(roles: Column, template: ChatTemplate) -> Column:
    """The state after all roles of an array, or null where a step isn't allowed."""
    steps = F.create_map(*[F.lit(x) for (state, role), after in template.transitions.items()
                           for x in (f"{state}\n{role}", after)])
    return F.aggregate(roles, F.lit(template.start),
                       lambda state, role: F.element_at(steps, F.concat(state, F.lit("\n"), role)))


def format_chats(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE,
                 conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per conversation: its key, valid_order, segments and formatted.

    `segments` is an array of (text, loss) whose texts, joined, are `formatted`.
    Turns are taken by `turn`, ties by role and text; a repeated row is a turn
    of its own.  A null text or role counts as empty, rows with a null key form
    one conversation, and other columns are left out.  A conversation with
    turns in a forbidden order is formatted too, with valid_order false.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))
    gathered = turns.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(said)).alias("said"))

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("said", lambda t: F.array(
        segment(F.concat(F.lit(template.turn_open), escape_marks(t["role"]),
                         F.lit(template.text_open)), F.lit(False)),
        segment(escape_marks(t["text"]), t["role"].isin(*template.learnt_roles)),
        segment(F.lit(template.turn_close), F.lit(False)))))
    state = final_state(F.transform("said", lambda t: t["role"]), template)
    return (gathered
            .select(conversation, F.coalesce(state.isin(*template.final_states), F.lit(False)).alias("valid_order"),
                    segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_chat(formatted: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    """The turns of a formatted chat, as an array of (role, text), unescaped."""
    def literal(mark: str) -> str:
        return rf"\Q{mark}\E"

    closed = F.split(formatted, literal(template.turn_close))
    pieces = F.slice(closed, 1, F.size(closed) - 1)

    def turn(piece: Column) -> Column:
        halves = F.split(piece, literal(template.text_open), 2)
        role = F.substr(halves[0], F.lit(len(template.turn_open) + 1))
        return F.struct(unescape_marks(role).alias("role"), unescape_marks(halves[1]).alias("text"))

    return F.transform(pieces, turn)


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape_marks(s["text"])), "")
