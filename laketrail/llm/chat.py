"""Chat formatting by incremental black-box rendering.

A template is any function from turns to text; nothing is assumed about its delimiters. A turn's span
is the output added by rendering one more turn, and its text is located by diffing two renderings
with different placeholder texts. A template rewrites history if adding a turn changes the earlier
output: the model would then be trained on a context that it never sees at inference time.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from functools import wraps

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from laketrail.llm.documents import MAX_LONG, make_row_udf
from laketrail.operators.joins import Lookup, lookup_join
from laketrail.session import write_scratch_table

# A (role, text) pair.
Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

CONTEXT_TURNS = 2

# Spark samples the keys for range partitioning, so only a prefix of the text goes into the key.
_RANGE_KEY_CHARS = 128
_MARKED_TURN_PATTERN = re.compile(r"### ((?:[^\\:]|\\.)*+): (.*?)</turn>\n", re.DOTALL)
_ESCAPED_CHAR_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_RENDERED_SCHEMA = """struct<
    text: string,
    turns: array<struct<role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean>>,
    rewrites_history: boolean>"""


def escape(text: str) -> str:
    """Backslash-escape the text so that it contains neither ``##`` nor ``</turn>``."""
    escaped = text.replace("\\", "\\\\").replace("</turn>", "<\\/turn>")
    return re.sub("(?<=#)#", r"\\#", escaped) if "##" in escaped else escaped


def unescape(text: str) -> str:
    """Remove the backslashes added by ``escape``."""
    return _ESCAPED_CHAR_PATTERN.sub(r"\1", text)


def local_template(template: Template) -> Template:
    """Mark ``template`` as safe to render in parts.

    The template must never rewrite history, and its output for a turn must depend only on that turn
    and the previous two. This has to be declared because black-box testing cannot prove it.
    """

    @wraps(template)
    def wrapper(turns: Sequence[Turn]) -> str:
        return template(turns)

    wrapper.local_form_of = template
    return wrapper


def _is_local_template(template: Template) -> bool:
    """Return whether the template is marked local. Wrappers that only copied its attributes do not count."""
    return (
        hasattr(template, "local_form_of")
        and template.local_form_of is template.__wrapped__
    )


@local_template
def marked_turns(turns: Sequence[Turn]) -> str:
    """Render each turn as ``### role: text</turn>`` followed by a newline. This is the default template."""
    roles = (escape(role).replace(":", "\\:") for role, _ in turns)
    return "".join(
        f"### {role}: {escape(text)}</turn>\n" for role, (_, text) in zip(roles, turns)
    )


def parse_marked_turns(rendered: str) -> list[Turn]:
    """Parse the output of ``marked_turns`` back into turns."""
    return [
        (unescape(role), unescape(text))
        for role, text in _MARKED_TURN_PATTERN.findall(rendered)
    ]


def format_conversations(
    conversations: DataFrame,
    template: Template = marked_turns,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 128,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, text, turns, rewrites_history, is_whole)``.

    ``turns`` holds the span of each turn and of its text, as code point offsets into ``text``;
    ``loss`` indicates whether that text contributes to the training loss.

    Every turn is rendered with all preceding turns, so a conversation must fit in one task and takes
    quadratic time. Only with a ``local_template`` is a conversation of more than ``turns_per_part``
    turns split across tasks; concatenating its texts in ``part`` order gives the full rendering.
    The part size limit holds even if all rows share a turn number. ``is_whole`` is true for
    conversations with a single part.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """

    def render_part(rows: list[dict], is_whole: bool) -> tuple:
        context = [(row["role"], row["text"]) for row in rows if not row["is_own"]]
        turns = [(row["role"], row["text"]) for row in rows if row["is_own"]]
        text, spans, rewrites_history = locate_turns(template, turns, context)
        if rewrites_history and not is_whole:
            raise ValueError(
                "A template that rewrites history cannot be a local_template"
            )
        return (
            text,
            [
                (role, *span, role in trained_roles)
                for (role, _), span in zip(turns, spans)
            ],
            rewrites_history,
        )

    def render_parts(parts: DataFrame, is_whole: bool) -> DataFrame:
        rendering = make_row_udf(
            lambda rows: render_part(rows, is_whole), _RENDERED_SCHEMA
        )("rows")
        return (
            parts.groupBy("conversation", "part")
            .agg(
                sort_array(
                    collect_list(struct("turn", "role", "text", "is_own"))
                ).alias("rows")
            )
            .filter(array_contains("rows.is_own", True))
            .select("conversation.conv_id", "part", rendering.alias("rendering"))
            .select("conv_id", "part", "rendering.*", lit(is_whole).alias("is_whole"))
        )

    turns = conversations.select(
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("bigint"), lit(MAX_LONG)).alias("turn"),
        *(
            coalesce(make_valid_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    turn_counts = turns.groupBy("conversation").count()
    single_part_columns = {"part": expr("0L"), "is_own": lit(True)}
    if not _is_local_template(template):
        return render_parts(turns.withColumns(single_part_columns), is_whole=True)
    long_conversations = Lookup.store(
        turn_counts.filter(col("count") > turns_per_part).drop("count"),
        ["conversation"],
    )
    if long_conversations.rows.isEmpty():
        return render_parts(turns.withColumns(single_part_columns), is_whole=True)
    unsplit = render_parts(
        long_conversations.join(turns, "left_anti").withColumns(single_part_columns),
        is_whole=True,
    )
    return unsplit.union(
        render_parts(
            _split_into_parts(
                long_conversations.join(turns, "left_semi"), turns_per_part
            ),
            is_whole=False,
        )
    )


def _split_into_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Assign each turn to a ``part`` and replicate it to any later parts that need it as context."""
    part_ids_sql = (
        f"sequence(place div {part_size}, (place + {CONTEXT_TURNS}) div {part_size})"
    )
    return (
        _add_turn_positions(turns)
        .withColumn("part", explode(expr(part_ids_sql)))
        .withColumn("is_own", expr(f"part = place div {part_size}"))
    )


def _add_turn_positions(turns: DataFrame) -> DataFrame:
    """Add ``place``, the turn's index in its conversation, using a sort that spreads a conversation across tasks."""
    # The order of duplicate rows does not matter, so salt the range key with the input partition ID.
    salt = when(length("text") <= _RANGE_KEY_CHARS, spark_partition_id()).otherwise(
        MAX_LONG
    )
    sorted_turns = (
        turns.withColumn("copy", salt)
        .repartitionByRange(
            "conversation",
            "turn",
            "role",
            substring("text", 1, _RANGE_KEY_CHARS),
            "copy",
        )
        .sortWithinPartitions("conversation", "turn", "role", "text")
        .select(
            *turns.columns,
            spark_partition_id().alias("task"),
            monotonically_increasing_id().alias("row"),
        )
    )
    sorted_turns = write_scratch_table(sorted_turns, "long-conversations")
    running_count = F.sum("size").over(
        Window.partitionBy("conversation").orderBy("task")
    )
    offsets = (
        sorted_turns.groupBy("conversation", "task")
        .agg(count("*").alias("size"), F.min("row").alias("first"))
        .select(
            "conversation",
            "task",
            (running_count - col("size") - col("first")).alias("shift"),
        )
    )
    return lookup_join(sorted_turns, offsets, ["conversation", "task"]).selectExpr(
        *turns.columns, "row + shift AS place"
    )


def locate_turns(
    template: Template, turns: Sequence[Turn], context: Sequence[Turn] = ()
) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """Render ``turns`` after ``context`` and return the added text, the spans in it, and whether history changed.

    A span is ``(start, end, text_start, text_end)``. If the template rewrites history, the turns are
    rendered without context, and each span covers only the turn's text that remains in the final output.
    """
    history = list(context)
    previous = template(history) if history else ""
    base_offset, spans = len(previous), []
    for turn in turns:
        history.append(turn)
        current = template(history)
        if not current.startswith(previous):
            return *_locate_in_final_output(template, turns), True
        text_span = _find_text_span(template, history, len(history) - 1, current) or (
            len(current),
            len(current),
        )
        spans.append(
            tuple(
                offset - base_offset
                for offset in (len(previous), len(current), *text_span)
            )
        )
        previous = current
    return previous[base_offset:], spans, False


def _locate_in_final_output(
    template: Template, turns: Sequence[Turn]
) -> tuple[str, list[tuple]]:
    rendered, spans, end = template(turns), [], 0
    for index in range(len(turns)):
        start, end = _find_text_span(template, turns, index, rendered) or (end, end)
        spans.append((start, end, start, end))
    return rendered, spans


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, rendered: str
) -> tuple | None:
    """Return the span of a turn's text in ``rendered``, or None if the template omits it."""
    role = turns[index][0]
    probe_a, probe_b = (
        template([*turns[:index], (role, placeholder), *turns[index + 1 :]])
        for placeholder in "ab"
    )
    if probe_a == probe_b:
        return None
    start = min(_common_prefix_length(probe_a, probe_b), len(rendered))
    return start, max(
        start, len(rendered) - _common_prefix_length(probe_a[::-1], probe_b[::-1])
    )


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(len(left)),
        True,
        key=lambda index: not right.startswith(left[: index + 1]),
    )
