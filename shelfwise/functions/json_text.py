"""Strictly typed access to JSON documents using Spark variants."""

from __future__ import annotations

import json
from typing import Any, NoReturn

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.common import let


def _keep_last_values(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    """Deduplicate keys, keeping the value and position of the last occurrence."""
    deduplicated = {}
    for key, value in pairs:
        deduplicated.pop(key, None)
        deduplicated[key] = value
    return deduplicated


def _reject_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def load_object(text: str | None) -> dict[str, Any] | None:
    """Parse text into a dict, or return None unless it is exactly one valid JSON object."""
    try:
        value = json.loads(
            text or "",
            object_pairs_hook=_keep_last_values,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _deduplicate_keys(texts: pa.Array) -> pa.Array:
    documents = map(load_object, texts.drop_null().to_pylist())
    serialized = pa.array([json.dumps(document) for document in documents], texts.type)
    return pc.replace_with_mask(texts, texts.is_valid(), serialized)


def parse_objects(df: DataFrame, *columns: str) -> DataFrame:
    """Parse JSON string columns into variants. Anything but a single valid object becomes null.

    Duplicate keys keep their last value. Spark rejects duplicate keys, so values it cannot parse
    are first normalized by a Python UDF.
    """
    dedup_udf = F.arrow_udf(_deduplicate_keys, "string")
    unparsed = {
        name: F.when(F.try_parse_json(name).isNull(), F.col(name)) for name in columns
    }
    normalized_df = df.withColumns(
        {name: F.coalesce(dedup_udf(unparsed[name]), name) for name in columns}
    )
    return normalized_df.withColumns(
        {name: _parse_object(F.col(name)) for name in columns}
    )


def _parse_object(text: Column) -> Column:
    """Parse exactly one JSON object with Spark's native parser.

    Spark stops parsing after the first value and would accept '{} junk'. To detect trailing
    content, the text is wrapped in an array with its own hash as a sentinel second element.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "long") == sentinel,
            get_variant(pair, "$[0]"),
        )

    return F.when(text.rlike(r"\A\s*\{"), let(wrapped, unwrap))


def get_variant(document: Column, path: str) -> Column:
    """Return the variant at a JSON path, or null if the path does not exist."""
    return F.try_variant_get(document, path, "variant")


def members(document: Column, path: str) -> Column:
    """Return the object at a JSON path as a map of variants, or null if it is not an object."""
    return F.try_variant_get(document, path, "map<string,variant>")


def number(document: Column, path: str = "$") -> Column:
    """Return the number at a JSON path. Booleans, numeric strings and other types give null."""
    value_type = F.schema_of_variant(get_variant(document, path))
    is_number = value_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get(document, path, "double"))


def string(document: Column, path: str) -> Column:
    """Return the string at a JSON path, or null for any other type."""
    is_string = F.schema_of_variant(get_variant(document, path)) == "STRING"
    return F.when(is_string, F.try_variant_get(document, path, "string"))
