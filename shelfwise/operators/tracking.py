"""Flatten registry entries into a long-format table of parameters and metrics to compare models."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.json_text import load_object

TRACKED_FIELDS_SCHEMA = (
    "entry_id bigint, experiment_id bigint, model_name string, field_kind string,"
    " field_name string, metric_value double, param_value string"
)
METRIC, PARAM = "metric", "param"

Fields = Iterator[tuple[str, str]]


def _flatten_metrics(document: dict[str, Any], prefix: str = "") -> Fields:
    """Yield each number with its flattened key. The cutoff replaces k in keys like 'ndcg_at_k'."""
    for key, value in document.items():
        if isinstance(value, dict):
            yield from _flatten_metrics(
                value, prefix + (key[:-1] if key.endswith("_at_k") else f"{key}_")
            )
        elif type(value) in (int, float):
            yield prefix + key, json.dumps(value)


def _serialize_settings(document: dict[str, Any]) -> Fields:
    for key, value in document.items():
        as_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        yield key, value if isinstance(value, str) else as_json


def _parse_json_fields(
    json_col: Column, extract_fields: Callable[[dict[str, Any]], Fields]
) -> Column:
    """Parse a JSON column into a map of fields, keeping the last value for duplicate keys.

    This requires keys in document order at any depth, which Spark's JSON parsers do not provide.
    """

    def encode_utf8(text: str) -> bytes:
        # JSON can represent unpaired surrogates, which are invalid in UTF-8.
        return text.encode(errors="replace")

    @F.arrow_udf("map<string, string>")
    def flatten_json(texts: pa.Array) -> pa.Array:
        parsed = (extract_fields(load_object(text) or {}) for text in texts.to_pylist())
        maps = [
            {encode_utf8(name): encode_utf8(value) for name, value in fields}
            for fields in parsed
        ]
        return pa.array(maps, pa.map_(pa.string(), pa.string()))

    return flatten_json(json_col)


def extract_tracked_fields(entries: DataFrame) -> DataFrame:
    """Return one row per entry and metric or parameter, skipping text that is not a JSON object."""
    fields_by_kind = F.create_map(
        F.lit(METRIC),
        _parse_json_fields(F.col("metrics_json"), _flatten_metrics),
        F.lit(PARAM),
        _parse_json_fields(F.col("hyperparameters_json"), _serialize_settings),
    )
    id_cols = ("entry_id", "experiment_id", "model_name")
    exploded = entries.select(
        *id_cols, F.explode(fields_by_kind).alias("field_kind", "fields")
    )
    fields = exploded.select(
        *id_cols, "field_kind", F.explode("fields").alias("field_name", "value")
    )
    is_metric = fields.field_kind == METRIC
    value_cols = {
        "metric_value": F.when(is_metric, fields.value.cast("double")),
        "param_value": F.when(~is_metric, fields.value),
    }
    return fields.withColumns(value_cols).drop("value")
