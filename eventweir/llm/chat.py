"""Format conversations as text segments with a loss mask, validating role order with a state machine.

Input rows have the columns ``conv_id``, ``turn``, ``role`` and ``text``. Every row is a turn, including duplicates.
Rows with a null ``turn`` sort last, and ties are broken by a content hash. A null role or text is treated as an
empty string, and rows with a null ``conv_id`` form a single conversation. Invalid conversations are still formatted
in full, so the caller can decide how to handle them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.custom.keyed import SplittableProcessor, process_keyed
from eventweir.custom.records import map_tuples
from eventweir.llm.tables import sanitized_text

_LAST_TURN = 2**63 - 1
_UNKNOWN_ROLE = "?"


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the roles to train on and the allowed role order.

    A turn consists of ``turn_start``, the role's label, ``text_start``, the escaped text and ``turn_end``. A role
    without a label is written as ``?`` followed by its hex-encoded bytes. To prevent text from injecting a turn,
    each control string in ``escapes`` is replaced by the ``escape`` character and its code, and the escape character
    itself is doubled.

    ``transitions`` maps a state and role to the next state. A conversation is valid if it leads from ``start`` to
    one of the ``accepting`` states. The loss mask covers the text of ``trained_roles``, and also their ``turn_end``
    if ``train_turn_end`` is set.
    """

    labels: Mapping[str, str]
    trained_roles: Collection[str]
    start: str
    transitions: Mapping[str, Mapping[str, str]]
    accepting: Collection[str]
    turn_start: str
    text_start: str
    turn_end: str
    escapes: Mapping[str, str]
    escape: str = "\\"
    train_turn_end: bool = False

    def __post_init__(self) -> None:
        codes = [self.escape, *self.escapes.values()]
        end = self.turn_end
        if len(set(codes)) != len(codes) or any(
            len(code) != 1 or code in "".join(self.escapes) for code in codes
        ):
            raise ValueError(
                "the escape character and the codes must be distinct characters of no control string"
            )
        if not any(control in end for control in self.escapes) or self.escape in end:
            raise ValueError(
                "turn_end must hold a control string, and not the escape character"
            )
        if any(end.endswith(end[:length]) for length in range(1, len(end))):
            raise ValueError("turn_end must not end as it begins")
        if len(self._roles) != len(self.labels) or any(
            self.text_start in label for label in self._roles
        ):
            raise ValueError("labels must be distinct and must not hold text_start")

    def next_state(self, state: str | None, role: str) -> str | None:
        """Return the state after a turn by ``role``, or ``None`` from the first invalid transition onwards."""
        return self.transitions.get(state, {}).get(role)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Return a turn's header, escaped text and terminator, each with its loss flag."""
        is_trained = role in self.trained_roles
        label = self.labels.get(role, _UNKNOWN_ROLE + role.encode().hex())
        escaped = self._controls.sub(
            lambda match: self.escape + self.escapes.get(match[0], self.escape), text
        )
        header = self.turn_start + label + self.text_start
        return [
            (header, False),
            (escaped, is_trained),
            (self.turn_end, is_trained and self.train_turn_end),
        ]

    def unescape(self, escaped: str) -> str:
        """Restore the original text from its escaped form."""
        return re.sub(
            f"{re.escape(self.escape)}(.)",
            lambda match: self._originals[match[1]],
            escaped,
        )

    def parse(self, formatted: str) -> tuple[list[tuple[str, str]], str]:
        """Return the role and text of each complete turn in ``formatted``, and the unparsed remainder."""
        *turns, remainder = formatted.split(self.turn_end)
        parts = (
            turn.removeprefix(self.turn_start).split(self.text_start, 1)
            for turn in turns
        )
        return [
            (self._role(label), self.unescape(text)) for label, text in parts
        ], remainder

    def _role(self, label: str) -> str:
        return (
            self._roles[label]
            if label in self._roles
            else bytes.fromhex(label.removeprefix(_UNKNOWN_ROLE)).decode()
        )

    @property
    def _roles(self) -> dict[str, str]:
        return {label: role for role, label in self.labels.items()}

    @property
    def _originals(self) -> dict[str, str]:
        return {code: control for control, code in self.escapes.items()} | {
            self.escape: self.escape
        }

    @property
    def _controls(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._originals.values())))


# An optional system turn, then alternating user and assistant turns, ending with the assistant.
DEFAULT_TEMPLATE = ChatTemplate(
    labels={"system": "System", "user": "User", "assistant": "Assistant"},
    trained_roles={"assistant"},
    start="opening",
    transitions={
        "opening": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting={"answered"},
    turn_start="### ",
    text_start=": ",
    turn_end="</turn>\n",
    escapes={"###": "S", "</turn>": "E"},
)


class _Formatter(SplittableProcessor):
    """Formats turns and runs the state machine. A chunk's summary maps each start state to its end state."""

    state_schema = "state string, turns long"
    output_schema = (
        "conv_id long, turn_no long, part int, text string, loss boolean, state string"
    )

    def __init__(self, template: ChatTemplate) -> None:
        self._template = template

    def step(self, key, state, row, emit):
        prev_state, n_turns = state or (self._template.start, 0)
        next_state = self._template.next_state(prev_state, row.role)
        for part, (text, loss) in enumerate(
            self._template.segments(row.role, row.text)
        ):
            emit((row.conv_id, n_turns, part, text, loss, next_state))
        return next_state, n_turns + 1

    def summarize(self, key, rows):
        end_states, n_turns = {state: state for state in self._template.transitions}, 0
        for row in rows:
            end_states = {
                start: self._template.next_state(state, row.role)
                for start, state in end_states.items()
            }
            n_turns += 1
        return end_states, n_turns

    def advance(self, key, state, summary):
        (prev_state, n_turns), (end_states, n_chunk_turns) = (
            state or (self._template.start, 0),
            summary,
        )
        return end_states.get(prev_state), n_turns + n_chunk_turns


def format_conversations(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return one row per segment, with ``conv_id``, ``turn_no``, ``part``, ``text``, ``loss`` and ``state``.

    Concatenating segments by ``turn_no`` and ``part`` (both zero-based) gives the conversation's text. ``state`` is
    the state machine's state after the turn. Very long conversations are split across tasks.
    """
    role = F.make_valid_utf8(F.coalesce(F.col("role").cast("string"), F.lit(""))).alias(
        "role"
    )
    turn_order = F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias(
        "place"
    )
    normalized = turns.select(
        F.col("conv_id").cast("long"), turn_order, role, sanitized_text()
    )
    normalized = normalized.withColumn("tie", F.xxhash64("role", "text"))
    return process_keyed(
        normalized, ["conv_id"], ["place", "tie"], _Formatter(template)
    )


def validate_conversations(
    segments: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return ``valid`` and ``first_bad_turn`` per ``conv_id``. Ending too early does not set ``first_bad_turn``."""
    is_valid = F.max_by("state", "turn_no").isin(*template.accepting).eqNullSafe(True)
    first_bad_turn = F.min(F.when(F.isnull("state"), F.col("turn_no")))
    return segments.groupBy("conv_id").agg(
        is_valid.alias("valid"), first_bad_turn.alias("first_bad_turn")
    )


def parse_formatted_conversations(
    segments: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse the formatted text and summarize each conversation, as a round-trip check of the template.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns`` turns. ``loss_chars`` and
    ``loss_sha256`` are the length and hash of the unescaped text under the loss mask. The output also includes
    ``formatted_chars`` and ``valid``. Hashing is sequential, so each conversation streams through a single task,
    which buffers one turn at a time.
    """

    def summarize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            unparsed = ""
            valid = False
            for _, text, loss, state in conv_rows:
                turns, unparsed = template.parse(unparsed + text)
                loss_text = template.unescape(text) if loss else ""
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
                valid = state in template.accepting
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, valid

    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn_no", "part"
    )
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, valid boolean"
    )
    return map_tuples(
        sorted_segments.select("conv_id", "text", "loss", "state"),
        summarize_partition,
        schema,
    )
