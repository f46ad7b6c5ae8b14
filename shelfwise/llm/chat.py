"""Pack conversations into training windows within a token budget, using only Spark built-ins.

A window is `<s>` followed by `[ROLE]role[/ROLE]text</s>` for each of its turns. It starts with
context: the conversation's first system turn and a few turns of history. Then come as many new
turns as fit. The loss covers only new assistant turns, so no response is trained on twice.

Turns are packed per segment, a range of turn numbers identified by the `stretch` column. Each
segment gets a copy of its preceding context, so a long conversation is distributed across tasks;
only its segment list, without text, is sorted in a single task. Windows end at segment boundaries,
so large gaps in turn numbers make them shorter, but history carries across any gap.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.common import record
from shelfwise.llm.frames import checkpoint

BEGIN = "<s>"
END = "</s>"
ROLE = "[ROLE]"
END_ROLE = "[/ROLE]"
# The template's own markers, and others that common tokenizers read as control tokens.
CONTROL_STRINGS = (BEGIN, END, ROLE, END_ROLE, "<unk>", "[INST]", "[/INST]")

_CONTROL_SUFFIXES = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
# Per-turn token overhead: three markers and the role.
_MARKER_TOKENS = 4
_SEGMENT_KEY = ("conv_id", "stretch")


@dataclass(frozen=True)
class WindowSettings:
    """Token budget and history limits for a training window.

    With `learn_end`, the loss also covers the end marker of each assistant response.
    """

    max_tokens: int = 1_024
    history_turns: int = 2
    history_tokens: int = 256
    learn_end: bool = False
    stretch_turns: int = 256

    def __post_init__(self) -> None:
        if self.max_tokens < 1 or not 0 <= self.history_turns < self.stretch_turns:
            raise ValueError(
                "Expected max_tokens >= 1 and 0 <= history_turns < stretch_turns"
            )


def escape(text: Column) -> Column:
    """Insert a backslash after each control string's first character, even if already escaped."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*+(?:{_CONTROL_SUFFIXES}))", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIXES}))", "$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count as one per run of letters or other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"\p{L}++|\S"))


def _history(new_turns: DataFrame, settings: WindowSettings) -> DataFrame:
    """Copy the last `history_turns` preceding turns into each segment, from any earlier segment."""
    lookback = settings.history_turns
    segment_window = Window.partitionBy("conv_id").orderBy("stretch")
    segment_counts = (
        new_turns.groupBy(*_SEGMENT_KEY)
        .count()
        .withColumn("end", F.sum("count").over(segment_window))
    )
    target_segment = record(
        stretch=F.col("stretch"), start=F.col("end") - F.col("count")
    )
    target_segments = F.collect_list(target_segment).over(
        segment_window.rowsBetween(1, max(lookback, 1))
    )
    segment_map = segment_counts.select(
        F.struct(*_SEGMENT_KEY).alias("source"), "end", target_segments.alias("heirs")
    )
    segment_map = checkpoint(segment_map.filter(F.size("heirs") > 0))
    source_turns = new_turns.join(
        segment_map, F.struct(*_SEGMENT_KEY) == F.col("source")
    )

    latest_first = Window.partitionBy(*_SEGMENT_KEY).orderBy(
        *map(F.desc, ("turn", "role", "text"))
    )
    indexed_turns = source_turns.withColumn(
        "index", F.col("end") - F.row_number().over(latest_first)
    )
    candidates = indexed_turns.withColumn("heir", F.explode("heirs"))
    recent_turns = candidates.filter(F.col("heir.start") - F.col("index") <= lookback)
    history = recent_turns.withColumns(
        {"stretch": F.col("heir.stretch"), "is_new": F.lit(False)}
    )
    return history.select(new_turns.columns)


def _with_context_turns(turns: DataFrame, settings: WindowSettings) -> DataFrame:
    """Assign each turn to a segment as `is_new`, and copy it to segments that need the context."""
    offset = F.pmod("turn", F.lit(settings.stretch_turns))
    segment_start = F.coalesce(F.col("turn") - offset, F.lit(2**63 - 1))
    new_turns = turns.withColumns({"stretch": segment_start, "is_new": F.lit(True)})
    history = _history(new_turns, settings)
    first_system_turns = (
        new_turns.filter(F.col("role") == "system")
        .groupBy("conv_id")
        .agg(
            F.min(F.struct("stretch", "turn", "role", "text", "tokens")).alias("opener")
        )
        .withColumnRenamed("conv_id", "opened")
    )
    is_later_segment = F.col("conv_id").eqNullSafe(F.col("opened")) & F.expr(
        "stretch > opener.stretch"
    )
    system_context = (
        new_turns.select(*_SEGMENT_KEY)
        .distinct()
        .join(first_system_turns, is_later_segment)
        .select(
            *_SEGMENT_KEY, "opener.turn", "opener.role", "opener.text", "opener.tokens"
        )
        .withColumn("is_new", F.lit(False))
    )
    return new_turns.union(history).union(
        system_context.select(new_turns.columns).subtract(history)
    )


def _group_segments(turns: DataFrame) -> DataFrame:
    """Aggregate each segment into ordered `turns`, token prefix `sums` and the `system` index."""
    turn_window = Window.partitionBy(*_SEGMENT_KEY).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_tokens = F.sum("tokens").over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("running", "role", "text", "is_new"))
    )
    grouped = (
        turns.withColumn("running", cumulative_tokens)
        .groupBy(*_SEGMENT_KEY)
        .agg(sorted_turns.alias("turns"))
    )
    return grouped.filter(F.array_contains("turns.is_new", True)).withColumns(
        {
            "sums": F.array_prepend("turns.running", F.lit(0).cast("long")),
            "system": (F.array_position("turns.role", "system") - 1).cast("int"),
        }
    )


def _repeats_system_turn(history_start: Column) -> Column:
    return F.col("system").between(0, history_start - 1)


def _window_token_count(history_start: Column, end: Column) -> Column:
    """Count the tokens in a window over turns [`history_start`, `end`), including `BEGIN`."""
    prefix_sums = F.col("sums")
    system_index = F.col("system")
    system_tokens = F.when(
        _repeats_system_turn(history_start),
        prefix_sums[system_index + 1] - prefix_sums[system_index],
    ).otherwise(0)
    return 1 + system_tokens + prefix_sums[end] - prefix_sums[history_start]


def _window_spans(settings: WindowSettings) -> Column:
    """Compute each window's `history` start index and the `start` and `end` of its new turns."""
    prefix_sums = F.col("sums")

    def start_window(turn_index: Column) -> Column:
        def fits_budget(history_start: Column) -> Column:
            history_fits = (
                prefix_sums[turn_index] - prefix_sums[history_start]
                <= settings.history_tokens
            )
            return history_fits & (
                _window_token_count(history_start, turn_index + 1)
                <= settings.max_tokens
            )

        candidates = F.sequence(
            F.greatest(turn_index - settings.history_turns, F.lit(0)), turn_index
        )
        history_start = F.coalesce(
            F.array_min(F.filter(candidates, fits_budget)), turn_index
        )
        return record(history=history_start, start=turn_index, end=turn_index + 1)

    def add_turn(spans: Column, turn_index: Column) -> Column:
        last_span = F.element_at(spans, -1)
        completed_spans = F.slice(spans, 1, F.size(spans) - 1)
        extended_spans = F.array_append(
            completed_spans, last_span.withField("end", turn_index + 1)
        )
        fits = (
            _window_token_count(last_span.history, turn_index + 1)
            <= settings.max_tokens
        )
        return F.when(fits, extended_spans).otherwise(
            F.array_append(spans, start_window(turn_index))
        )

    first_new_index = (F.array_position("turns.is_new", True) - 1).cast("int")
    remaining_indices = F.array_remove(
        F.sequence(first_new_index, F.size("turns") - 1), first_new_index
    )
    return F.aggregate(
        remaining_indices, F.array(start_window(first_new_index)), add_turn
    )


def _render_windows(windows: DataFrame, settings: WindowSettings) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        return F.concat(F.lit(ROLE), turn.role, F.lit(END_ROLE), turn.text, F.lit(END))

    def add_loss_span(state: Column, turn: Column) -> Column:
        start = state.chars + len(ROLE + END_ROLE) + F.length(turn.role)
        end = start + F.length(turn.text)
        span = record(start=start, end=end + len(END) * settings.learn_end)
        is_target = turn.is_new & (turn.role == "assistant")
        spans = F.when(is_target, F.array_append(state.spans, span)).otherwise(
            state.spans
        )
        return record(chars=end + len(END), spans=spans)

    initial_state = record(
        chars=len(BEGIN), spans=F.array().cast("array<struct<start: int, end: int>>")
    )
    return windows.select(
        *_SEGMENT_KEY,
        "window_no",
        F.concat(
            F.lit(BEGIN), F.array_join(F.transform("turns", render_turn), "")
        ).alias("text"),
        F.aggregate("turns", initial_state, add_loss_span).spans.alias("loss_spans"),
        "n_context",
        "n_tokens",
        (F.col("n_tokens") > settings.max_tokens).alias("over_budget"),
    )


def format_windows(
    conversations: DataFrame,
    settings: WindowSettings = WindowSettings(),
    tokens: Column | None = None,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into training windows.

    A conversation's windows are ordered by `stretch` and `window_no`. Each has `text`, `loss_spans`
    (zero-based code point ranges), `n_context` (the number of leading context turns), `n_tokens`
    and `over_budget`. Turns are never truncated: an oversized turn gets an over-budget window.
    `tokens` gives the exact token count of a row's text; where it is null, the count is estimated.

    A null role or text is treated as empty, and null ids form one conversation. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows count as separate turns.
    Other columns are ignored.
    """
    role, text = (escape(F.coalesce(name, F.lit(""))) for name in ("role", "text"))
    token_count = F.greatest(F.coalesce(F.lit(tokens), estimate_tokens(text)), F.lit(0))
    turns = conversations.select(
        "conv_id",
        F.col("turn").cast("long"),
        role.alias("role"),
        text.alias("text"),
        (token_count + _MARKER_TOKENS).alias("tokens"),
    )
    segments = _group_segments(_with_context_turns(turns, settings))

    def build_window(span: Column) -> Column:
        system_indices = F.array_repeat(
            F.col("system"), _repeats_system_turn(span.history).cast("int")
        )
        turn_indices = F.concat(system_indices, F.sequence(span.history, span.end - 1))
        return record(
            turns=F.transform(
                turn_indices,
                lambda i: F.col("turns")[i].withField("is_new", i >= span.start),
            ),
            n_context=F.size(system_indices) + span.start - span.history,
            n_tokens=_window_token_count(span.history, span.end),
        )

    exploded_windows = F.posexplode(
        F.transform(_window_spans(settings), build_window)
    ).alias("window_no", "window")
    windows = segments.select(*_SEGMENT_KEY, exploded_windows).select(
        *_SEGMENT_KEY, "window_no", "window.*"
    )
    return _render_windows(windows, settings)


def parse_turns(text: Column) -> Column:
    """Parse a window's text into turns with unescaped `role` and `text` fields."""

    def parse_turn(part: Column) -> Column:
        body = F.substring_index(F.substring_index(part, END_ROLE, -1), END, 1)
        return record(
            role=unescape(F.substring_index(part, END_ROLE, 1)), text=unescape(body)
        )

    return F.transform(
        F.filter(F.split(text, re.escape(ROLE)), lambda _, i: i > 0), parse_turn
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the substrings of a window's text covered by the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substring(text, span.start + 1, span.end - span.start)),
    )
