"""Format chat conversations as training text with a loss mask.

A :class:`ChatTemplate` defines the turn markers and a finite-state machine over roles. Both are
compiled into column expressions, so only built-in DataFrame functions are used.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.rows import text_or_empty
from txnlake.scaling.sequences import with_previous

START_STATE = "start"
_INVALID_STATE = "lost"


@dataclass(frozen=True)
class Role:
    """A chat role that is allowed in the ``after`` states and transitions to state ``enters``."""

    name: str
    after: tuple[str, ...]
    enters: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text, ``closing``.

    To prevent turn injection, the ``escape`` character, both markers and the ``reserved`` strings
    are replaced in the text with the escape character followed by a digit. A conversation must end
    in one of the ``accepting`` states. ``loss_on_closing`` includes the closing marker in the loss,
    so the model also learns to end its turns.
    """

    opening: str = "<turn>"
    separator: str = "\n"
    closing: str = "</turn>\n"
    escape: str = "\\"
    reserved: tuple[str, ...] = ("###",)
    roles: tuple[Role, ...] = (
        Role("system", after=(START_STATE,), enters="briefed"),
        Role("user", after=(START_STATE, "briefed", "answered"), enters="asked"),
        Role("assistant", after=("asked", "informed"), enters="answered", loss=True),
        Role("tool", after=("answered", "informed"), enters="informed"),
    )
    accepting: tuple[str, ...] = ("answered",)
    loss_on_closing: bool = False

    def __post_init__(self) -> None:
        escape, *controls = self._controls(in_role=True)
        if len(escape) != 1 or len(self.separator) != 1 or len(controls) > 9:
            raise ValueError(
                "Give one character each to escape and separate, and reserve up to 6."
            )
        invalid_controls = [
            c for c in controls if not c or escape in c or c[0].isdigit()
        ]
        if invalid_controls or escape.isdigit():
            raise ValueError(
                "Markers must not be blank, hold the escape or begin with a digit."
            )
        first, rest = self.opening[0], self.opening[1:]
        if first in rest + self.separator + self.closing[1:] or self.closing[0] in rest:
            raise ValueError("The opening must begin with a character of its own.")

    def escaped(self, text: Column, in_role: bool = False) -> Column:
        """Escape the control strings in ``text``, including the separator if ``in_role`` is set."""
        for digit, control in enumerate(self._controls(in_role)):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{digit}"))
        return text

    def unescaped(self, text: Column) -> Column:
        """Restore the control strings replaced by :meth:`escaped`."""
        for digit, control in reversed(list(enumerate(self._controls(in_role=True)))):
            text = F.replace(text, F.lit(f"{self.escape}{digit}"), F.lit(control))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(raw_turn: Column) -> Column:
            role = F.substring_index(raw_turn, self.separator, 1)
            length = F.length(raw_turn) - F.length(role) - 1 - len(self.closing)
            text = F.substring(raw_turn, F.length(role) + 2, length)
            return F.struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        raw_turns = F.split(formatted, re.escape(self.opening), -1)
        return F.transform(F.filter(raw_turns, lambda _, index: index > 0), parse_turn)

    def _controls(self, in_role: bool) -> list[str]:
        markers = [
            self.escape,
            self.opening.strip(),
            self.closing.strip(),
            *self.reserved,
        ]
        return [*markers, self.separator] if in_role else markers


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format and validate each row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per turn with ``conv_id``, the sort key ``place``, the ``state`` after the turn,
    a ``problem`` if the transition is invalid, and ``segments`` of ``text`` and ``loss``. Each
    state depends only on the turn that produced it, so slices of an arbitrarily long conversation
    can be validated in parallel.

    Null turn numbers sort last, and ties are broken by role, then text. Duplicate rows are kept as
    separate turns. A null role or text is treated as an empty string. Other columns are ignored.
    """
    role = F.col("place.role")
    return with_previous(_with_turn_order(turns), ["chat"], ["place"]).select(
        "chat.conv_id",
        "place",
        _next_state(template, role).alias("state"),
        _transition_error(template, F.col("previous.place.role"), role).alias(
            "problem"
        ),
        _build_segments(template, role, F.col("place.text")).alias("segments"),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row per ``conv_id`` with formatted ``text``, ``segments`` and a ``valid`` flag.

    Invalid conversations are still formatted, with their first error in ``problem``. Rows with a
    null ``conv_id`` are grouped into one conversation. Each conversation must fit in a single row;
    :func:`format_turns` produces the same segments without that limit.
    """
    roles = F.col("roles")
    errors = F.transform(
        roles, lambda role, i: _transition_error(template, F.get(roles, i - 1), role)
    )
    final_state = _next_state(template, F.element_at(roles, -1))
    final_state_error = F.when(
        ~final_state.isin(*template.accepting),
        F.concat(F.lit("ends in state "), final_state),
    )
    segments = F.transform(
        "turns", lambda turn: _build_segments(template, turn.role, turn.text)
    )
    return (
        _with_turn_order(turns)
        .groupBy("chat.conv_id")
        .agg(F.sort_array(F.collect_list("place")).alias("turns"))
        .withColumns({"roles": F.col("turns.role"), "segments": F.flatten(segments)})
        .withColumn(
            "problem", F.coalesce(F.get(F.array_compact(errors), 0), final_state_error)
        )
        .select(
            "conv_id",
            F.array_join("segments.text", "").alias("text"),
            "segments",
            F.isnull("problem").alias("valid"),
            "problem",
        )
    )


def _with_turn_order(turns: DataFrame) -> DataFrame:
    role = text_or_empty("role")
    text = text_or_empty()
    sort_key = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.col("turn"),
        role.alias("role"),
        text.alias("text"),
    )
    return turns.select(F.struct("conv_id").alias("chat"), sort_key.alias("place"))


def _next_state(template: ChatTemplate, role: Column) -> Column:
    """Return the state after a turn by ``role``, or the start state if ``role`` is null."""
    state_cases = [F.when(role == spec.name, spec.enters) for spec in template.roles]
    return F.when(role.isNull(), START_STATE).otherwise(
        F.coalesce(*state_cases, F.lit(_INVALID_STATE))
    )


def _transition_error(
    template: ChatTemplate, previous_role: Column, role: Column
) -> Column:
    """Return an error message if ``role`` cannot follow ``previous_role``, otherwise null."""
    state = _next_state(template, previous_role)
    role_checks = [
        F.when(role == spec.name, state.isin(*spec.after)) for spec in template.roles
    ]
    is_allowed = F.coalesce(*role_checks)
    return F.when(is_allowed.isNull(), "unknown role").when(
        ~is_allowed, F.format_string("%s in state %s", role, state)
    )


def _build_segments(template: ChatTemplate, role: Column, text: Column) -> Column:
    def segment(content: Column, loss: Column) -> Column:
        return F.struct(content.alias("text"), loss.alias("loss"))

    has_loss = role.isin([spec.name for spec in template.roles if spec.loss])
    name = template.escaped(role, in_role=True)
    return F.array(
        segment(
            F.concat(F.lit(template.opening), name, F.lit(template.separator)),
            F.lit(False),
        ),
        segment(template.escaped(text), has_loss),
        segment(F.lit(template.closing), has_loss & F.lit(template.loss_on_closing)),
    )
