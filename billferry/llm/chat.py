"""Format conversations for training, using only built-in Spark functions.

A template defines the turn delimiters and a finite-state machine whose state is the previous turn's role.
Each turn advances the state and emits three segments, each with a loss flag: header, text and end marker.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.llm.documents import text_of
from billferry.operators.ordered import Latest, Sum, with_running_aggregate
from billferry.operators.skew import KeySizes

# An escape sequence is this character, the index of the escaped string, and a semicolon.
_ESCAPE = "\N{SYMBOL FOR ESCAPE}"


@dataclass(frozen=True)
class Role:
    """Rules for a role: which roles may follow, whether to train on its text, and whether it may end a conversation."""

    then: tuple[str, ...]
    trained: bool = False
    final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, newline, text, ``turn_end``, newline."""

    turn_start: str
    turn_end: str
    opening_roles: tuple[str, ...]
    roles: Mapping[str, Role]
    train_on_turn_end: bool = False
    other_control_strings: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        referenced_roles = {
            *self.opening_roles,
            *(name for role in self.roles.values() for name in role.then),
        }
        if not self.opening_roles or not referenced_roles <= self.roles.keys():
            raise ValueError(
                "A template needs an opening role, and must declare every role that it names."
            )
        # Prevent text from combining with an adjacent delimiter or escape sequence to form a control string.
        inner_chars = "".join(token[1:] for token in self._controls) + "0123456789;"
        if any(
            token[:1] in inner_chars or _ESCAPE in token or "\n" in token
            for token in self._controls
        ):
            raise ValueError(
                "A control string must be one line, whose first character is inside no control string."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.other_control_strings)

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (token, f"{_ESCAPE}{index};")
            for index, token in enumerate((_ESCAPE, *self._controls, "\n"))
        ]

    def escape(self, text: Column, *, one_line: bool = False) -> Column:
        """Escape control strings in the text, and also newlines if ``one_line`` is set."""
        for token, sequence in self._escapes()[: None if one_line else -1]:
            text = F.replace(text, F.lit(token), F.lit(sequence))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        for token, sequence in reversed(self._escapes()):
            text = F.replace(text, F.lit(sequence), F.lit(token))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether ``role`` is a valid transition from ``state``, which is null before the first turn."""
        allowed = F.when(state.isNull(), role.isin(*self.opening_roles))
        for name, rule in self.roles.items():
            allowed = allowed.when(state == name, role.isin(*rule.then))
        return allowed.otherwise(False)

    def accepts(self, state: Column) -> Column:
        """Return whether a conversation may end in ``state``."""
        return state.isin([name for name, rule in self.roles.items() if rule.final])

    def segments(self, role: Column, text: Column) -> Column:
        """Render one turn as an array of (text, loss) segments."""
        is_trained = role.isin(
            [name for name, rule in self.roles.items() if rule.trained]
        )
        rendered = (
            (
                F.concat(
                    F.lit(self.turn_start),
                    self.escape(role, one_line=True),
                    F.lit("\n"),
                ),
                F.lit(False),
            ),
            (self.escape(text), is_trained),
            (F.lit(self.turn_end + "\n"), is_trained & F.lit(self.train_on_turn_end)),
        )
        return F.array(
            *(
                F.struct(segment.alias("text"), loss.alias("loss"))
                for segment, loss in rendered
            )
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of (role, text)."""

        def parse_turn(turn: Column) -> Column:
            role_and_text = F.split(
                F.substr(turn, F.lit(len(self.turn_start) + 1)), "\n", 2
            )
            role, text = (self.unescape(role_and_text[index]) for index in (0, 1))
            return F.struct(role.alias("role"), text.alias("text"))

        end_pattern = "".join(
            f"\\x{{{ord(character):x}}}" for character in self.turn_end + "\n"
        )
        return F.transform(
            F.array_remove(F.split(formatted, end_pattern), ""), parse_turn
        )


CHAT_MARKUP = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    other_control_strings=("<|endoftext|>",),
    opening_roles=("system", "user"),
    roles={
        "system": Role(then=("user",)),
        "user": Role(then=("assistant",)),
        "assistant": Role(then=("user", "tool"), trained=True, final=True),
        "tool": Role(then=("assistant", "tool")),
    },
)


def _run_state_machine(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    df = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        text_of("role").alias("role"),
        text_of().alias("text"),
        F.lit(1).alias("one"),
    )
    sizes = KeySizes(df, ["conversation"], F.octet_length("text"))
    order_by = ["unnumbered", "turn", "role", "text"]
    indexed = with_running_aggregate(
        df, ["conversation"], order_by, "position", Sum("one"), sized_by=sizes
    )
    states = with_running_aggregate(
        indexed, ["conversation"], ["position"], "state", Latest("role"), sized_by=sizes
    )
    return states.select(
        "conversation",
        "position",
        "role",
        template.allows(F.col("state"), F.col("role")).alias("allowed"),
        template.segments(F.col("role"), F.col("text")).alias("segments"),
    )


def format_turns(turns: DataFrame, template: ChatTemplate = CHAT_MARKUP) -> DataFrame:
    """Convert rows of (conv_id, turn, role, text) to (conv_id, position, role, allowed, segments).

    ``position`` is zero-based and ordered by ``turn`` with nulls last; ties are broken by role, then text.
    Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation. A null
    role or text is treated as empty. Turns with an invalid role transition or an undeclared role are still
    rendered, with ``allowed`` set to false. Other columns are ignored. Oversized conversations are split
    across tasks.
    """
    return _run_state_machine(turns, template).select(
        "conversation.conv_id", "position", "role", "allowed", "segments"
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHAT_MARKUP,
    *,
    turns_per_row: int = 4_096,
) -> DataFrame:
    """Concatenate the turns from :func:`format_turns` into training examples.

    Returns ``conv_id``, ``part``, ``n_turns``, the formatted ``text``, its (text, loss) ``segments``,
    ``first_violation`` (the position of the first invalid turn, or null) and ``complete``
    (whether the last turn may end a conversation). Conversations longer than ``turns_per_row`` turns
    are split into parts, numbered from 0, to limit row size.
    """
    parts = (
        _run_state_machine(turns, template)
        .groupBy(
            "conversation", F.floor(F.col("position") / turns_per_row).alias("part")
        )
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("position", "segments")))[
                    "segments"
                ]
            ).alias("segments"),
            F.count("*").alias("n_turns"),
            F.min(F.when(~F.col("allowed"), F.col("position"))).alias(
                "first_violation"
            ),
            F.max_by(template.accepts(F.col("role")), "position").alias("complete"),
        )
    )
    text = F.array_join("segments.text", "").alias("text")
    return parts.select(
        "conversation.conv_id",
        "part",
        "n_turns",
        text,
        "segments",
        "first_violation",
        "complete",
    )
