"""Cleaning and word count functions for review text."""

import html
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

UNICODE_SPACE = r"\p{IsWhite_Space}"
_ASCII_SPACE = r"\s"
_URL_PREFIX = r"(?:https?://|www\.)"
# The second alternative captures and preserves an unclosed '<' and the remaining text in one
# match. Without it, every subsequent '<' would rescan to the end of the text.
_TAG_OR_UNCLOSED_REST = r"<[^>]++>|(<[^>]*+\z)"
# Skip the common case of a single space after a word, which needs no replacement.
_IRREGULAR_SEPARATOR = "[^a-z]++(?<![a-z] )"
# Eight digits already exceed the Unicode range, and Python rejects very long integer strings.
_LONG_DECIMAL_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _decode_entities(texts: pa.Array) -> pa.Array:
    decoded = [
        text and html.unescape(_LONG_DECIMAL_ENTITY.sub(r"&#\1", text))
        for text in texts.to_pylist()
    ]
    return pa.array(decoded, texts.type)


def _strip_markup(lower_text: Column, space_pattern: str) -> Column:
    without_urls = F.regexp_replace(
        lower_text, f"{_URL_PREFIX}[^{space_pattern}]+", " "
    )
    has_url = lower_text.contains("://") | lower_text.contains("www.")

    def strip_tags(text: Column) -> Column:
        return F.regexp_replace(text, _TAG_OR_UNCLOSED_REST, " $1")

    return (
        F.when(has_url, strip_tags(without_urls))
        .when(lower_text.contains("<"), strip_tags(lower_text))
        .otherwise(lower_text)
    )


def normalize_text(text: Column, decode_entities: bool) -> Column:
    """Lowercase text and strip URLs and HTML tags, preserving digits and punctuation.

    Spark has no HTML entity decoder, so decoding uses a Python UDF, only for text containing '&'.
    """
    if not decode_entities:
        return _strip_markup(F.lower(text), _ASCII_SPACE)
    decoded = F.arrow_udf(_decode_entities, StringType())(
        F.when(text.contains("&"), F.lower(text))
    )
    return _strip_markup(F.coalesce(decoded, F.lower(text)), UNICODE_SPACE)


def keep_alpha_words(prose: Column) -> Column:
    """Keep only sequences of a-z, separated by single spaces."""
    return F.trim(F.regexp_replace(prose, _IRREGULAR_SEPARATOR, " "))


def plain_words_of_batch(prose: pa.Array) -> pa.Array:
    """Apply a byte-level `keep_alpha_words` to text already in Python. Nulls become empty strings."""
    texts = prose.fill_null("").cast(pa.large_string())
    _, offsets_buf, data_buf = texts.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buf, np.uint8)[offsets[0] : offsets[-1]]
    is_sep = (data < ord("a")) | (data > ord("z"))
    extra_seps = np.flatnonzero(is_sep[1:] & is_sep[:-1]) + 1
    cleaned = np.delete(np.maximum(data * ~is_sep, ord(" ")), extra_seps)
    offsets = offsets - offsets[0]
    buffers = [
        None,
        pa.py_buffer(offsets - np.searchsorted(extra_seps, offsets)),
        pa.py_buffer(cleaned),
    ]
    untrimmed = pa.Array.from_buffers(texts.type, len(texts), buffers)
    return pc.ascii_trim(untrimmed, " ").cast(prose.type)


def clean_basic(text: Column) -> Column:
    """Lowercase text, strip URLs and tags, and keep a-z words. HTML entities are not decoded."""
    return keep_alpha_words(normalize_text(text, decode_entities=False))


def clean_full(text: Column) -> Column:
    """Clean like `clean_basic`, but decode HTML5 entities and end URLs at any Unicode whitespace."""
    return keep_alpha_words(normalize_text(text, decode_entities=True))


def word_count(text: Column) -> Column:
    """Count words delimited by Unicode whitespace."""
    return F.regexp_count(text, F.lit(f"[^{UNICODE_SPACE}]+")).cast("long")


def parse_quoted_names(list_text: Column) -> Column:
    """Extract distinct names from a stringified list, such as ['Travel', "Children's Verse"]."""
    is_list = list_text.startswith("[") & list_text.endswith("]")
    quoted = F.regexp_extract_all(list_text, F.lit("'[^']*'|\"[^\"]*\""), 0)
    names = F.transform(quoted, lambda name: F.substring(name, 2, F.length(name) - 2))
    return F.when(is_list, F.array_distinct(F.array_remove(names, "")))
