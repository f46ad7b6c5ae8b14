"""Exact substring deduplication: remove long spans that also start earlier in the corpus.

Identical windows share a trigger, so sorting the corpus suffixes splits into one small problem per
trigger. Each step is materialised in the shared checkpoint directory:

1. Parse all texts and count their triggers. A trigger that occurs once has no repeated window.
2. For recurring triggers, emit parse entries: the phrase and the following bytes its windows cover.
3. Deduplicate entries, keeping the earliest. Map-side aggregation merges copies before the shuffle.
4. Per trigger, combine dictionary and parse suffix arrays to find each window's first occurrence.
5. Join the repeated windows back to their texts and remove them.

Hashes are only used to distribute the work. Matching compares bytes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.cluster import release_materialized
from shelfwise.llm import arrays
from shelfwise.llm.frames import (
    KEY,
    hint_shuffle_hash,
    join_results,
    select_keyed_texts,
    checkpoint,
    text_or_empty,
)
from shelfwise.llm.prefix_free import PrefixFreeParser, substrings

Batches = Iterable[pa.RecordBatch]

_POSITION_COLUMNS = (*KEY, "start")
_WINDOW_RUN_SCHEMA = "doc_id bigint, text_key bigint, start bigint, windows bigint"
# `windows` holds the total for a run of adjacent entries on its first entry, and 0 on the others.
_ENTRY_SCHEMA = f"{_WINDOW_RUN_SCHEMA}, trigger bigint, phrase binary, following binary"
_REMOVAL_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, kept binary"
_ENTRIES_PER_CHUNK = 2_048


def _extract_triggers(
    parser: PrefixFreeParser, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunk_by_text_bytes(batches, arrays.MEGABYTE):
        phrases = parser.parse(*arrays.to_bytes(chunk["text"]))
        runs = arrays.run_offsets(phrases.row, phrases.trigger)
        first_phrases = phrases.take(runs[:-1])
        join_keys = chunk["route"].take(first_phrases.row)
        yield pa.record_batch(
            {
                "route": join_keys,
                "trigger": first_phrases.trigger,
                "uses": np.diff(runs),
            }
        )


def _extract_entries(
    parser: PrefixFreeParser, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunk_by_text_bytes(batches, arrays.MEGABYTE):
        data, offsets = arrays.to_bytes(chunk["text"])
        phrases = parser.parse(data, offsets)
        phrases = phrases.take(
            np.isin(phrases.trigger, chunk["recurring"].flatten().to_numpy())
        )
        window_offsets = arrays.lengths_to_offsets(phrases.windows)
        runs = arrays.run_offsets(phrases.row, phrases.start - window_offsets[:-1])
        run_windows = np.zeros(len(phrases.row), np.int64)
        run_windows[runs[:-1]] = np.diff(window_offsets[runs])
        for batch_start in range(0, len(run_windows), _ENTRIES_PER_CHUNK):
            batch_slice = slice(batch_start, batch_start + _ENTRIES_PER_CHUNK)
            row, start, end, windows, trigger = phrases.take(batch_slice)
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(row) for name in KEY},
                    "start": start - offsets[row],
                    "windows": run_windows[batch_slice],
                    "trigger": trigger,
                    "phrase": substrings(data, start, end),
                    "following": substrings(
                        data, end, start + windows + parser.min_bytes - 1
                    ),
                }
            )


def _find_recurring_entries(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return checkpointed parse entries for all triggers that occur more than once."""
    keyed_texts = texts.withColumn("route", F.xxhash64(*KEY))
    trigger_counts = checkpoint(
        keyed_texts.select("route", "text").mapInArrow(
            partial(_extract_triggers, parser),
            "route bigint, trigger bigint, uses bigint",
        )
    )
    totals = trigger_counts.groupBy("trigger").agg(F.sum("uses").alias("uses"))
    recurring = checkpoint(totals.filter("uses > 1").select("trigger"))
    triggers_by_text = checkpoint(
        trigger_counts.join(recurring, "trigger", "left_semi")
        .groupBy("route")
        .agg(F.collect_list("trigger").alias("recurring"))
    )
    release_materialized(trigger_counts)
    release_materialized(recurring)
    candidate_texts = keyed_texts.join(hint_shuffle_hash(triggers_by_text), "route")
    entries = checkpoint(
        candidate_texts.mapInArrow(partial(_extract_entries, parser), _ENTRY_SCHEMA)
    )
    release_materialized(triggers_by_text)
    return entries


def _first_window_runs(
    parser: PrefixFreeParser, batches: Batches
) -> Iterator[pa.RecordBatch]:
    corpus_order = [(name, "ascending") for name in _POSITION_COLUMNS]
    for chunk in arrays.chunk_by_group(batches, ["trigger"], _ENTRIES_PER_CHUNK):
        chunk = chunk.sort_by(corpus_order, null_placement="at_start")
        counts = parser.window_counts(chunk["phrase"], chunk["following"])
        triggers = arrays.factorize(chunk["trigger"])
        shares_trigger = np.bincount(triggers)[triggers] > 1
        is_first = np.ones(counts.sum(), bool)
        if shares_trigger.any():
            candidates = chunk.filter(shares_trigger)
            first_window_mask = parser.first_windows(
                candidates["phrase"], candidates["following"]
            )
            is_first[np.repeat(shares_trigger, counts)] = first_window_mask

        window_offsets = arrays.lengths_to_offsets(counts)
        window_to_entry = arrays.offsets_to_row_indices(window_offsets)
        runs = arrays.run_offsets(window_to_entry, is_first)
        run_starts = runs[:-1][is_first[runs[:-1]]]
        lengths = np.diff(runs)[is_first[runs[:-1]]]
        entry_idx = window_to_entry[run_starts]
        start = (
            chunk["start"].to_numpy()[entry_idx]
            + run_starts
            - window_offsets[entry_idx]
        )
        keys = {name: chunk[name].take(entry_idx) for name in KEY}
        yield pa.record_batch({**keys, "start": start, "windows": lengths})


def _keep_first_occurrences(entries: DataFrame, *dedup_cols: str) -> DataFrame:
    earliest = entries.groupBy(*dedup_cols).agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("first")
    )
    return earliest.select("first.*", *dedup_cols)


def _first_single_windows(entries: DataFrame, min_bytes: int) -> DataFrame:
    """Find first occurrences by grouping on window bytes, for triggers too skewed for one task."""
    text = F.concat("phrase", "following")
    shift = F.col("shift")
    shifts = F.sequence(F.lit(0), F.length(text) - min_bytes)
    windows = entries.withColumn("shift", F.explode(shifts)).withColumns(
        {
            "start": F.col("start") + shift,
            "window": F.substring(text, shift + 1, min_bytes),
        }
    )
    return _keep_first_occurrences(windows, "window").select(
        *_POSITION_COLUMNS, F.lit(1).alias("windows")
    )


def _mark_repeated_windows(
    texts: DataFrame, parser: PrefixFreeParser, max_group_size: int
) -> DataFrame:
    """Return each text's signed window runs, which sum to 1 exactly on its repeated windows."""
    entries = _find_recurring_entries(texts, parser)
    deduped = checkpoint(
        _keep_first_occurrences(entries, "trigger", "phrase", "following")
    )
    skewed_triggers = checkpoint(
        deduped.groupBy("trigger").count().filter(F.col("count") > max_group_size)
    )
    first_runs = (
        deduped.join(skewed_triggers, "trigger", "left_anti")
        .repartition("trigger")
        .sortWithinPartitions("trigger")
        .mapInArrow(partial(_first_window_runs, parser), _WINDOW_RUN_SCHEMA)
        .unionByName(
            _first_single_windows(
                deduped.join(skewed_triggers, "trigger", "left_semi"), parser.min_bytes
            )
        )
    )
    candidate_runs = entries.filter("windows > 0").select(
        *_POSITION_COLUMNS, "windows", F.lit(1).alias("sign")
    )
    markers = checkpoint(
        candidate_runs.unionByName(first_runs.withColumn("sign", F.lit(-1)))
        .groupBy(*KEY)
        .agg(F.collect_set(F.struct("start", "windows", "sign")).alias("removed"))
    )
    for df in (entries, deduped, skewed_triggers):
        release_materialized(df)
    return markers


def _remove_marked_spans(
    texts: pa.Array, marker_lists: pa.Array, min_bytes: int
) -> pa.Array:
    """Return the byte ranges covered by repeated windows in each text, and the remaining bytes."""
    data, offsets = arrays.to_bytes(texts)
    markers, marker_offsets = arrays.to_ragged(marker_lists)
    start, windows, sign = (field.to_numpy() for field in markers.flatten())
    start = start + offsets[arrays.offsets_to_row_indices(marker_offsets)]
    positions = np.concatenate([start, start + windows])
    order = np.argsort(positions)
    positions = positions[order]
    coverage = np.concatenate([sign, -sign])[order].cumsum()
    repeated = np.flatnonzero((coverage[:-1] > 0) & (np.diff(positions) > 0))
    starts = positions[repeated]
    ends = positions[repeated + 1] + min_bytes - 1

    rows = np.searchsorted(offsets, starts, side="right") - 1
    span_ids = np.cumsum(starts > np.roll(ends, 1))
    runs = arrays.run_offsets(rows, span_ids)
    rows = rows[runs[:-1]]
    starts = starts[runs[:-1]]
    ends = ends[runs[1:] - 1]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    spans = pc.make_struct(
        *([starts, ends] - offsets[rows]), field_names=["start", "end"]
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    kept_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    kept_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
    columns = [
        arrays.to_lists(spans, span_offsets),
        arrays.from_bytes(kept_bytes, kept_offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])


def remove_repeats(
    docs: DataFrame,
    parser: PrefixFreeParser = PrefixFreeParser(),
    max_group_size: int = 1_024,
) -> DataFrame:
    """Add `removed`, the maximal repeated UTF-8 byte ranges, and `kept`, the remaining bytes.

    A byte is removed if it lies in a substring of length `parser.min_bytes` that also starts in a
    document with a smaller id, or earlier in the same document. Matches never cross documents. A
    removal may split a character, so `kept` is binary. No task sorts more than `max_group_size`
    distinct entries per trigger.

    Null ids sort first, and different texts with the same id are ordered by hash. Rows with the
    same id and text are treated as one document and get the same result.
    """

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans(texts: pa.Array, markers: pa.Array) -> pa.Array:
        return _remove_marked_spans(texts, markers, parser.min_bytes)

    marked = join_results(
        docs, _mark_repeated_windows(select_keyed_texts(docs), parser, max_group_size)
    )
    result = marked.withColumn("removed", remove_spans(text_or_empty(), "removed"))
    return result.withColumns(
        {"removed": F.col("removed.removed"), "kept": F.col("removed.kept")}
    )
