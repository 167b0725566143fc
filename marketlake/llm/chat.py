"""Formatting conversations for training: a role automaton, a declarative template and loss flags.

A conversation is never gathered in one place. Its turns stay rows, and since the automaton's state is the
role last seen, each turn is checked against the one before it, in ranges if the conversation is huge.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    lit,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.llm.workers import prepare_workers
from marketlake.operators.running import (
    WindowEvaluator,
    group_count,
    group_sum,
    apply_per_group,
    previous_non_null,
    running_count,
)

START_STATE = "<start>"
ESCAPE = "\\"

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "valid boolean, complete boolean"
)


@dataclass(frozen=True)
class RoleAutomaton:
    """The roles that may follow each role, or `START`, and those on which a finished conversation ends."""

    transitions: Mapping[str, tuple[str, ...]]
    final: tuple[str, ...]

    def allows(self, state: Column, role: Column) -> Column:
        """Whether `role` may follow `state`, which is null before the first turn."""
        allowed = lit(False)
        for source, roles in self.transitions.items():
            in_state = (
                state.isNull() if source == START_STATE else state.eqNullSafe(source)
            )
            allowed = allowed | (in_state & role.isin(*roles))
        return allowed


@dataclass(frozen=True)
class TurnFormat:
    """The markers around a turn's text, and whether the text and the closing marker are trained on."""

    opening: str
    closing: str
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written. A role that `turns` lacks is written as `other`, with its name and `name_end` first.

    Inside texts, a backslash is put after the first character of every marker and `reserved` string, and
    after every backslash. So a text cannot end its turn or open another, and `unescape` gives it back.
    Reserve the model's special tokens, also those that the markers are made of, and no text can spell one.
    """

    turns: Mapping[str, TurnFormat]
    other: TurnFormat = TurnFormat("[ROLE]", "[/ROLE]")
    name_end: str = "[SAYS]"
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        for control in self.controls:
            if len(control) < 2 or ESCAPE in control:
                raise ValueError(
                    f"a control string needs two characters and no backslash: {control!r}"
                )
            for other in self.controls:
                overlap = any(
                    other.startswith(control[cut:]) for cut in range(1, len(control))
                )
                if overlap or (
                    other != control and other in control and other in self.markers
                ):
                    raise ValueError(
                        f"{control!r} and {other!r} overlap, so turns could not be read back"
                    )

    @cached_property
    def markers(self) -> list[str]:
        turns = *self.turns.values(), self.other
        return sorted(
            {
                self.name_end,
                *(marker for turn in turns for marker in (turn.opening, turn.closing)),
            }
        )

    @cached_property
    def controls(self) -> list[str]:
        return sorted({*self.markers, *self.reserved})

    def escape(self, text: Column) -> Column:
        firsts = [
            f"{_escape_regex(control[0])}(?={_escape_regex(control[1:])})"
            for control in self.controls
        ]
        return regexp_replace(text, "|".join([_escape_regex(ESCAPE), *firsts]), r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def segments(self, role: Column, text: Column) -> Column:
        """One turn as an array of `text` and `loss`."""

        def written(turn: TurnFormat, *naming: Column) -> Column:
            parts = [(lit(turn.opening), False), *((name, False) for name in naming)]
            parts += [
                (self.escape(text), turn.loss),
                (lit(turn.closing), turn.loss_on_closing),
            ]
            return array(
                *(
                    struct(part.alias("text"), lit(loss).alias("loss"))
                    for part, loss in parts
                )
            )

        known = (when(role == name, written(turn)) for name, turn in self.turns.items())
        return coalesce(
            *known, written(self.other, self.escape(role), lit(self.name_end))
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """The role and text of each turn, read from formatted text by its markers alone."""
        roles = {turn.opening: name for name, turn in self.turns.items()}
        pieces = iter(self._any_marker.split(formatted)[1:])
        for opening in pieces:
            role = roles.get(opening)
            if role is None:
                role = self.unescape(next(pieces))
                _ = next(pieces)
            text = next(pieces)
            closing = next(pieces, None)
            between = next(pieces, None)
            if closing != self.turns.get(role, self.other).closing or between:
                raise ValueError(
                    f"a turn of {role!r} is not closed as the template says"
                )
            yield role, self.unescape(text)

    @cached_property
    def _any_marker(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.markers))})")


ALTERNATING = RoleAutomaton(
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    },
    final=("assistant",),
)

INSTRUCT = ChatTemplate(
    turns={
        "system": TurnFormat("[SYS]", "[/SYS]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[ANSWER]", "</s>", loss=True),
        "tool": TurnFormat("[TOOL]", "[/TOOL]"),
    },
    reserved=("<s>",),
)

# The ChatML format. The end of an answer is trained on too, so that the model learns to stop.
CHATML = ChatTemplate(
    turns={
        role: TurnFormat(
            f"<|im_start|>{role}\n",
            "<|im_end|>\n",
            loss=trained,
            loss_on_closing=trained,
        )
        for role, trained in {
            "system": False,
            "user": False,
            "assistant": True,
            "tool": False,
        }.items()
    },
    other=TurnFormat("<|im_start|>role=", "<|im_end|>\n"),
    name_end="<|im_sep|>",
    reserved=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)

TEMPLATES = {"instruct": INSTRUCT, "chatml": CHATML}


def parse_chat_format(description: Mapping) -> tuple[ChatTemplate, RoleAutomaton]:
    """The template and the automaton that plain data describes, as read from a JSON file.

    Its keys are the fields of `ChatTemplate`, and optionally `order` with those of `RoleAutomaton`.
    """
    fields = dict(description)
    automaton = (
        RoleAutomaton(**fields.pop("order")) if "order" in fields else ALTERNATING
    )
    fields["turns"] = {
        role: TurnFormat(**turn) for role, turn in fields["turns"].items()
    }
    if "other" in fields:
        fields["other"] = TurnFormat(**fields["other"])
    return ChatTemplate(**fields), automaton


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    automaton: RoleAutomaton = ALTERNATING,
) -> DataFrame:
    """One row for each row of `conv_id`, `turn`, `role` and `text`; other columns are not read. Runs a job when called.

    Returns `conv_id`, `position` from 1, `role`, the turn's `segments`, whether it is `in_order`,
    and whether its conversation is `valid` (all turns in order) and `complete` (valid, and ending on
    a final role). Every turn is formatted, so that the caller decides what to do with faulty conversations.

    A null text or role is empty, and rows without `conv_id` form one conversation. Turns go by
    `turn`, null last, and ties by role and text. Repeated rows are repeated turns.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    rows = turns.select("conv_id", "turn", role, text)
    order = [asc_nulls_last("turn"), "role", "text"]

    def walk(part: DataFrame, running: WindowEvaluator) -> DataFrame:
        part = running(
            part,
            order,
            position=running_count(),
            state=previous_non_null("role"),
            turn_count=group_count(),
        )
        part = part.withColumn("in_order", automaton.allows(col("state"), col("role")))
        accepted = (col("position") == col("turn_count")) & col("role").isin(
            *automaton.final
        )
        faults = (~col("in_order")).cast("int")
        return running(
            part,
            ["position"],
            faults=group_sum(faults),
            accepted=group_sum(accepted.cast("int")),
        )

    valid = col("faults") == 0
    return apply_per_group(rows, ["conv_id"], walk).select(
        "conv_id",
        "position",
        "role",
        template.segments(col("role"), col("text")).alias("segments"),
        "in_order",
        valid.alias("valid"),
        (valid & (col("accepted") > 0)).alias("complete"),
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Audit the result of `format_conversations`: what a reader of the formatted text finds in each conversation.

    `turns_sha256` covers role, line feed, text and line feed of each turn, and `loss_sha256` the unescaped
    text under the loss mask. A digest has to be taken in order, so a conversation streams through one task.
    """
    prepare_workers(formatted.sparkSession)
    schema = StructType.fromDDL(_DIGEST_SCHEMA)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(turns, template)
            for _, turns in groupby(rows, itemgetter("conv_id"))
        )
        while some := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(some, to_arrow_schema(schema))

    in_order = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return in_order.select("conv_id", "segments", "valid", "complete").mapInArrow(
        digest, schema
    )


def _digest_conversation(rows: Iterable[dict], template: ChatTemplate) -> dict:
    turns = hashlib.sha256()
    trained = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for row in rows:
        written = "".join(segment["text"] for segment in row["segments"])
        counts["formatted_chars"] += len(written)
        for role, text in template.parse(written):
            counts["n_turns"] += 1
            turns.update(f"{role}\n{text}\n".encode())
        masked = "".join(
            template.unescape(segment["text"])
            for segment in row["segments"]
            if segment["loss"]
        )
        counts["loss_chars"] += len(masked)
        trained.update(masked.encode())
    return (
        row
        | counts
        | {"turns_sha256": turns.hexdigest(), "loss_sha256": trained.hexdigest()}
    )


def _escape_regex(text: str) -> str:
    """A Java pattern that matches just `text`."""
    return "".join(rf"\x{{{ord(char):x}}}" for char in text)
