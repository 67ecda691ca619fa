"""Format conversations as training examples, treating the chat template as a black box.

The template renders the first turn, then the first two, and so on. The text that each output
appends to the previous one is that turn's span. Rendering the turn again with a sentinel in place
of its text locates the text within the span, which determines the loss mask.

Some templates rewrite history, for example by dropping the reasoning from earlier answers or moving
an end token. The previous output is then no longer a prefix of the current one, which invalidates
the span offsets found so far. In that case the previous output is emitted as its own example and a
new example begins, so each turn is still trained on exactly once, in its original context.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import count, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse.llm import chatml
from forgepulse.llm.batches import CHUNK_BYTES, iter_texts
from forgepulse.llm.chatml import Turn
from forgepulse.llm.expressions import empty_if_null
from forgepulse.operators.joins import broadcast_if_small
from forgepulse.sources.storage import materialize

Template = Callable[[Sequence[Turn]], str]
_TurnGroups = Iterator[tuple[tuple, Iterator[Turn]]]

SECTION_TURNS = 512

_SECTION_KEY = ("conv_id", "section")
_TURNS_SCHEMA = "conv_id bigint, section bigint, is_context boolean, turn bigint, role string, text string"
_EXAMPLES_SCHEMA = """
    conv_id bigint, section bigint, example int, text string,
    spans array<struct<
        role string, start int, text_start int, text_end int, end int, loss boolean
    >>,
    rewrites_history boolean
"""


class Span(NamedTuple):
    """Zero-based, end-exclusive code point offsets of a turn and its text within an example."""

    role: str
    start: int
    text_start: int
    text_end: int
    end: int
    loss: bool


class Example(NamedTuple):
    text: str
    spans: list[Span]
    rewrites_history: bool


def format_conversations(
    turns: DataFrame,
    template: Template = chatml.render,
    loss_roles: Collection[str] = ("assistant",),
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to training examples, ignoring other columns.

    Returns ``conv_id, section, example, text, spans, rewrites_history``. The loss mask covers the
    text of each :class:`Span` with ``loss`` set. ``rewrites_history`` flags an example that was
    started because the template changed its earlier output.

    A conversation of up to ``section_turns`` rows is one section, regardless of turn numbering.
    A longer one is split by turn number into sections that are rendered in parallel, and no turn is
    dropped. Null turn numbers sort last; in a long conversation their section is null. Ties in
    ``turn`` are broken by role and text, and duplicate rows are kept as repeated turns. A null role
    or text is treated as empty, and null is a valid ``conv_id``. Text is never truncated, and empty
    input produces no examples.

    Each later section is prefixed with context, which has no spans and therefore no loss: the
    preceding system turns, and the preceding exchange starting at the latest user turn. Older
    exchanges are not repeated. If either part exceeds ``section_turns`` turns, only its first turn
    and its latest ``section_turns`` turns are kept.
    """

    def iter_examples(
        group_turns: Iterator[Turn], context: list[Turn]
    ) -> Iterator[Example]:
        for chunk in _chunk_turns(group_turns, section_turns):
            yield from locate_turns(chunk, template, loss_roles, context)
            context = _carryover_context([*context, *chunk], section_turns)

    def render_sections(groups: _TurnGroups) -> Iterator[tuple]:
        context = []
        for (*key, is_context), group_turns in groups:
            if is_context:
                context = list(group_turns)
                continue
            for index, example in enumerate(iter_examples(group_turns, context)):
                yield *key, index, *example
            context = []

    sections = _assign_sections(turns, section_turns).withColumn(
        "is_context", F.lit(False)
    )
    contexts = _build_section_contexts(
        sections.where("length IS NOT NULL").drop("length"), section_turns
    )
    return _map_sections(
        sections.drop("length").unionByName(contexts),
        _SECTION_KEY,
        render_sections,
        _EXAMPLES_SCHEMA,
    )


def locate_turns(
    turns: Sequence[Turn],
    template: Template,
    loss_roles: Collection[str],
    context: Sequence[Turn] = (),
) -> Iterator[Example]:
    """Render successive prefixes of ``turns`` after ``context`` and diff them to find each span."""
    previous = template(context) if context else ""
    spans = []
    rewrites_history = False
    turns = [*context, *turns]
    for index, turn in islice(enumerate(turns), len(context), None):
        current = template(turns[: index + 1])
        start = _common_prefix_length(previous, current)
        if start < len(previous):
            if spans:
                yield Example(previous, spans, rewrites_history)
            spans, rewrites_history = [], True

        probe = template(
            [*turns[:index], Turn(turn.role, _find_sentinel_char(turn.text))]
        )
        text_start = _common_prefix_length(current, probe)
        suffix_length = _common_prefix_length(
            current[text_start:][::-1], probe[text_start:][::-1]
        )
        end, loss = len(current), turn.role in loss_roles
        spans.append(
            Span(
                turn.role,
                min(start, text_start),
                text_start,
                end - suffix_length,
                end,
                loss,
            )
        )
        previous = current
    yield Example(previous, spans, rewrites_history)


def _assign_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """Add ``section``: an equal-width bucket of turn numbers in long conversations, otherwise 0.

    Also adds ``length``, the row count of a long conversation, which is null for all others.
    """
    turn_number = F.col("turn").cast("double")
    avg_step = F.try_divide(
        F.max(turn_number) - F.min(turn_number), F.count("turn") - 1
    )
    conv_stats = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.count("*").alias("length"),
        F.min(turn_number).alias("first"),
        (F.greatest(avg_step, F.lit(1)) * section_turns).alias("stretch"),
    )
    long_convs = broadcast_if_small(
        materialize(conv_stats.where(F.col("length") > section_turns))
    )
    normalized = turns.select(
        "conv_id", "turn", *(empty_if_null(name).alias(name) for name in Turn._fields)
    )
    bucket = F.floor((turn_number - F.col("first")) / F.col("stretch"))
    section = F.when(F.col("length").isNull(), 0).otherwise(bucket).alias("section")
    with_stats = normalized.join(long_convs, F.expr("conv_id <=> long_id"), "left")
    return with_stats.select(*normalized.columns, section, "length")


def _build_section_contexts(sections: DataFrame, section_turns: int) -> DataFrame:
    """Return each section's context turns as rows keyed by that section.

    Each section is first reduced to its carryover turns, so only those are shuffled by ``conv_id``.
    """

    def extract_carryover(groups: _TurnGroups) -> Iterator[tuple]:
        for key, group_turns in groups:
            context = []
            for chunk in _chunk_turns(group_turns, section_turns):
                context = _carryover_context([*context, *chunk], section_turns)
            yield from ((*key, index, *turn) for index, turn in enumerate(context))

    def propagate_context(groups: _TurnGroups) -> Iterator[tuple]:
        for _, conversation in groupby(groups, lambda group: group[0][0]):
            context = []
            for (*key, _), group_turns in conversation:
                yield from (
                    (*key, True, index, *turn) for index, turn in enumerate(context)
                )
                context = _carryover_context([*context, *group_turns], section_turns)

    carryover = _map_sections(sections, _SECTION_KEY, extract_carryover, _TURNS_SCHEMA)
    return _map_sections(carryover, ["conv_id"], propagate_context, _TURNS_SCHEMA)


def _carryover_context(turns: Sequence[Turn], limit: int) -> list[Turn]:
    """Return the system turns and last exchange, each capped at its first turn plus latest ``limit``."""
    system_indices = [
        index for index, turn in enumerate(turns) if turn.role == "system"
    ]
    last_user = [index for index, turn in enumerate(turns) if turn.role == "user"][-1:]
    exchange_indices = range(max(last_user, default=0), len(turns))
    context_indices = {
        *system_indices[:1],
        *system_indices[-limit:],
        *last_user,
        *exchange_indices[-limit:],
    }
    return [turns[index] for index in sorted(context_indices)]


def _map_sections(
    turns: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[_TurnGroups], Iterator[tuple]],
    ddl: str,
) -> DataFrame:
    """Repartition by ``key_cols`` and pass ``func`` each section, preceded by its context."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_iter_keyed_turns(batches), itemgetter(0))
        pending, pending_chars = [], 0
        for row in func((key, map(itemgetter(1), rows)) for key, rows in groups):
            pending.append(dict(zip(arrow_schema.names, row)))
            pending_chars += len(pending[-1]["text"])
            if pending_chars >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                pending, pending_chars = [], 0
        yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    section_order = F.asc_nulls_last("section")
    turn_order = F.asc_nulls_last("turn")
    sort_cols = [
        "conv_id",
        section_order,
        F.desc("is_context"),
        turn_order,
        "role",
        "text",
    ]
    return (
        turns.repartition(*key_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(map_partition, schema)
    )


def _iter_keyed_turns(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Turn]]:
    for batch in batches:
        keys = zip(*(batch[name].to_pylist() for name in (*_SECTION_KEY, "is_context")))
        yield from zip(
            keys, map(Turn, iter_texts(batch["role"]), iter_texts(batch["text"]))
        )


def _chunk_turns(turns: Iterator[Turn], chunk_size: int) -> Iterator[list[Turn]]:
    """Split a section into bounded chunks, as duplicate turn numbers can make it arbitrarily long."""
    while chunk := list(islice(turns, chunk_size)):
        yield chunk


def _find_sentinel_char(text: str) -> str:
    """Return the first character not in ``text``, searching from the Unicode Private Use Area."""
    return next(char for char in map(chr, count(0xE000)) if char not in text)


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        mid = (low + high + 1) // 2
        if left.startswith(right[low:mid], low):
            low = mid
        else:
            high = mid - 1
    return low
