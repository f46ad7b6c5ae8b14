"""Remove boilerplate lines by mining templates with a fixed-depth parse tree, as in log parsing.

Each line is tokenized, and tokens containing a digit are masked with a wildcard. The tree routes
the line to a leaf by token count and then by leading tokens (He et al., 2017). Within a leaf, a
token is variable if its support (the number of texts with it at that position) is much lower than
that of the line's other tokens. The rest form the template. Results do not depend on row order.

A distinctive template is recurring once it appears in two texts that are not near-duplicates.
Very short or mostly variable templates can match by chance, so they must be common to qualify.

Only Spark built-ins are used. Each step first aggregates identical lines into one row with a count,
and joins use checkpointed tables, so AQE can split partitions skewed by a frequent line or leaf.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.cluster import scratch_scope
from shelfwise.functions.common import let
from shelfwise.llm.frames import (
    KEY,
    WORD_PATTERN,
    hint_shuffle_hash,
    join_results,
    select_keyed_texts,
    checkpoint,
    unique_column_name,
)

WILDCARD = "<*>"

_OTHER_SPACES = "\t\x0b\x0c\r"
_TOKEN_WITH_DIGIT_PATTERN = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
# Leaves with at most this many lines are prefiltered in a single row. Affects only performance.
_SMALL_LEAF_SIZE = 16
_SKETCH_SIZE = 256


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for detecting recurring line templates.

    `similarity` is the fraction of a template's tokens that stay fixed. A template is common if it
    appears in at least `min_texts` distinct texts, and distinctive if at least `distinctive_words`
    of its tokens, and at least half, are not wildcards. Texts are near-duplicates if the Jaccard
    similarity of their word trigrams is at least `copy_similarity`.
    """

    min_texts: int = 10
    leading_tokens: int = 2
    similarity: float = 0.7
    distinctive_words: int = 3
    copy_similarity: float = 0.8

    def __post_init__(self) -> None:
        if (
            self.min_texts < 2
            or self.leading_tokens < 0
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "Expected min_texts >= 2, leading_tokens >= 0 and 0 < similarity <= 1"
            )
        if self.distinctive_words < 1 or not 0 < self.copy_similarity <= 1:
            raise ValueError(
                "Expected distinctive_words >= 1 and 0 < copy_similarity <= 1"
            )


def _normalize_whitespace(line: Column) -> Column:
    """Trim and collapse whitespace. Most lines are already single-spaced and skip the regex."""
    needs_normalization = F.contains(line, F.lit("  "))
    for space in _OTHER_SPACES:
        needs_normalization |= F.contains(line, F.lit(space))
    normalized = F.regexp_replace(line, f"[ {_OTHER_SPACES}]+", " ")
    return F.trim(F.when(needs_normalization, normalized).otherwise(line))


def _mask_digit_tokens(normalized_line: Column) -> Column:
    return F.regexp_replace(normalized_line, _TOKEN_WITH_DIGIT_PATTERN, WILDCARD)


def _fixed_token_count(tokens: Column, settings: TemplateSettings) -> Column:
    return F.ceil(F.round(F.size(tokens) * settings.similarity, 9)).cast("int")


def _is_distinctive(template_col: str, settings: TemplateSettings) -> Column:
    tokens = F.split(template_col, " ")
    min_literal_tokens = F.greatest(
        F.lit(settings.distinctive_words), F.size(tokens) / 2
    )
    return F.size(F.array_remove(tokens, WILDCARD)) >= min_literal_tokens


def _shared(lines: DataFrame, group_col: str) -> DataFrame:
    """Return groups found in multiple texts, with `texts` and `lines` counts and the `first` key."""
    per_text = lines.groupBy(group_col, "text_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("lines")
    )
    first_key = F.min(F.struct(F.isnull("doc_id").alias("is_null"), *KEY)).dropFields(
        "is_null"
    )
    totals = per_text.groupBy(group_col).agg(
        F.count("*").alias("texts"),
        F.sum("lines").alias("lines"),
        first_key.alias("first"),
    )
    return totals.filter(F.col("texts") > 1)


def _multi_text_leaf_lines(texts: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the masked lines of leaves shared by multiple texts, with an `is_small` leaf flag.

    Leaves are counted without the line text, which is fetched only for shared leaves.
    """
    lines = texts.select(
        *KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", _normalize_whitespace(F.col("line")))
    token_count = (
        1 + F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    )
    prefix = _mask_digit_tokens(F.substring_index("line", " ", settings.leading_tokens))
    leaf = F.when(F.col("line") != "", F.xxhash64(token_count, prefix)).alias("leaf")
    leaf_assignments = checkpoint(lines.select(*KEY, "line_no", leaf))

    is_small = (F.col("lines") <= _SMALL_LEAF_SIZE).alias("is_small")
    shared_leaves = checkpoint(
        _shared(leaf_assignments.dropna(subset="leaf"), "leaf").select("leaf", is_small)
    )
    line_refs = (
        leaf_assignments.join(shared_leaves, "leaf")
        .groupBy(*KEY)
        .agg(F.collect_set(F.struct("line_no", "leaf", "is_small")).alias("wanted"))
    )

    def attach_line_text(all_lines: Column) -> Column:
        return F.transform(
            "wanted", lambda ref: ref.withField("line", all_lines[ref.line_no])
        )

    matched_texts = join_results(texts, line_refs, "inner")
    candidate_lines = matched_texts.select(
        *KEY, F.inline(let(F.split("text", "\n"), attach_line_text))
    )
    masked_lines = candidate_lines.withColumn(
        "line", _mask_digit_tokens(_normalize_whitespace(F.col("line")))
    )
    return masked_lines.withColumn("line_key", F.xxhash64("line"))


def _prune_small_leaves(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Filter out small leaves in which no two lines can share a template.

    A match requires duplicate tokens in at least as many positions as a template has fixed tokens.
    Most small leaves fail this check, which avoids shuffling their tokens individually.
    """

    def can_share_template(tokenized_lines: Column) -> Column:
        def has_duplicate_token(_: Column, position: Column) -> Column:
            position_tokens = F.transform(
                tokenized_lines, lambda tokens: tokens[position]
            )
            return F.size(F.array_distinct(position_tokens)) < F.size(tokenized_lines)

        return F.size(
            F.filter(tokenized_lines[0], has_duplicate_token)
        ) >= _fixed_token_count(tokenized_lines[0], settings)

    members = F.collect_list(F.struct(*lines.columns)).alias("members")
    small_leaves = lines.filter("is_small").groupBy("leaf").agg(members)
    tokens = F.transform("members", lambda member: F.split(member.line, " "))
    candidate_lines = small_leaves.filter(let(tokens, can_share_template)).select(
        F.inline("members")
    )
    return (
        lines.filter(~F.col("is_small")).unionByName(candidate_lines).drop("is_small")
    )


def _extract_templates(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the `template` and `is_distinctive` flag for each distinct `line_key`.

    A distinctive line found in multiple texts is flagged even if its template is not distinctive.
    """
    text_count = F.count_distinct("text_key").alias("texts")
    distinct_lines = checkpoint(
        lines.groupBy("leaf", "line_key", "line").agg(text_count)
    )
    tokens = distinct_lines.select(
        "*", F.posexplode(F.split("line", " ")).alias("position", "token")
    )
    slots = tokens.withColumn("slot", F.xxhash64("leaf", "position", "token"))
    slot_support = checkpoint(
        slots.groupBy("slot").agg(F.sum("texts").alias("support"))
    )
    support_by_position = F.sort_array(
        F.collect_list(F.struct("position", "support"))
    ).support
    line_supports = (
        slots.join(slot_support, "slot")
        .groupBy("line_key")
        .agg(support_by_position.alias("supports"))
    )

    # Find the minimum support among the top `similarity` fraction of the line's tokens.
    n_fixed_tokens = _fixed_token_count(F.col("supports"), settings)
    min_fixed_support = F.element_at(
        F.sort_array("supports", asc=False), n_fixed_tokens
    )

    def mask_variable_tokens(baseline_support: Column) -> Column:
        return F.zip_with(
            F.split("line", " "),
            "supports",
            lambda token, support: F.when(
                2 * support > baseline_support, token
            ).otherwise(WILDCARD),
        )

    template = F.array_join(let(min_fixed_support, mask_variable_tokens), " ").alias(
        "template"
    )
    parsed = distinct_lines.join(line_supports, "line_key").select(
        "line_key", "line", "texts", template
    )
    is_verbatim = (F.col("texts") > 1) & _is_distinctive("line", settings)
    is_distinctive = is_verbatim | _is_distinctive("template", settings)
    return parsed.select("line_key", "template", is_distinctive.alias("is_distinctive"))


def _bottom_k_sketch(text: Column) -> Column:
    """Return the `_SKETCH_SIZE` smallest distinct hashes of a text's lowercased word trigrams."""

    def hash_trigrams(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0)))
        return F.transform(
            starts, lambda start: F.hash(*(F.get(words, start + n) for n in range(3)))
        )

    words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    return F.slice(
        F.sort_array(F.array_distinct(let(words, hash_trigrams))), 1, _SKETCH_SIZE
    )


def _find_near_duplicates_of_first(
    lines: DataFrame, texts: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the (`text_key`, `first`) pairs in `lines` whose texts are near-duplicates.

    Similarity is estimated from sketches to avoid shuffling the full text for each pair.
    """
    non_first_lines = lines.filter(F.col("text_key") != F.col("first.text_key"))
    pairs = checkpoint(
        non_first_lines.groupBy("text_key", "first").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    candidate_keys = pairs.select(*KEY).union(pairs.select("first.*")).distinct()
    candidate_texts = join_results(texts, candidate_keys, "left_semi")
    sketches = checkpoint(
        candidate_texts.select(
            "text_key", _bottom_k_sketch(F.col("text")).alias("sketch")
        )
    )
    left_sketches = sketches.toDF("text_key", "own")
    right_sketches = sketches.toDF("first_key", "other")
    sketch_pairs = pairs.join(hint_shuffle_hash(left_sketches), "text_key").join(
        hint_shuffle_hash(right_sketches), F.col("first.text_key") == F.col("first_key")
    )
    union_sketch = F.slice(F.sort_array(F.array_union("own", "other")), 1, _SKETCH_SIZE)
    intersection = F.array_intersect(union_sketch, F.array_intersect("own", "other"))
    near_duplicates = sketch_pairs.filter(
        F.size(intersection) / F.size(union_sketch) >= settings.copy_similarity
    )
    return near_duplicates.select("text_key", "first").distinct()


def _find_shared_lines(texts: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return lines whose `template` appears in multiple `texts`, with the `first` text's key."""
    with scratch_scope() as keep:
        lines = keep(
            checkpoint(
                _prune_small_leaves(
                    checkpoint(_multi_text_leaf_lines(texts, settings)), settings
                )
            )
        )
    templates = checkpoint(
        _extract_templates(lines, settings).withColumn(
            "template", F.xxhash64("template")
        )
    )
    parsed = lines.join(templates, "line_key").select(
        *KEY, "line_no", "template", "is_distinctive"
    )
    parsed = checkpoint(parsed)
    return parsed.join(
        checkpoint(_shared(parsed, "template").drop("lines")), "template"
    )


def find_recurring_lines(
    docs: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return `KEY`, zero-based `line_no` and `is_first` for each line with a recurring template.

    `is_first` marks lines in the text with the lowest document id for that template. Unless the
    template is common, near-duplicates of that text are treated as the same text.
    """
    texts = select_keyed_texts(docs)
    lines = checkpoint(_find_shared_lines(texts, settings))
    lines = lines.withColumn("is_first", F.col("text_key") == F.col("first.text_key"))
    is_common = F.col("texts") >= settings.min_texts

    rare_lines = lines.filter(~is_common & F.col("is_distinctive"))
    near_duplicates = checkpoint(
        _find_near_duplicates_of_first(rare_lines, texts, settings)
    ).withColumn("is_copy", F.lit(True))
    flagged_lines = rare_lines.join(near_duplicates, ["text_key", "first"], "left")
    flagged_lines = checkpoint(
        flagged_lines.withColumn("is_first", F.coalesce("is_copy", "is_first"))
    )
    recurring_templates = (
        flagged_lines.filter(~F.col("is_first")).select("template").distinct()
    )

    output_cols = (*KEY, "line_no", "is_first")
    recurring_lines = flagged_lines.join(recurring_templates, "template", "left_semi")
    return (
        lines.filter(is_common)
        .select(*output_cols)
        .union(recurring_lines.select(*output_cols))
    )


def drop_recurring_lines(
    docs: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    keep_first: bool = False,
    keep_emptied: bool = True,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines that match a recurring template from `text`.

    With `keep_first`, a template's lines are kept in the text with the lowest id (nulls last).
    Without `keep_emptied`, documents left with no words by the removal are dropped.
    `count_as` names an optional output column with the number of lines removed.

    Identical texts count once and get identical results, so duplicates do not empty each other.
    Groups of fewer than `min_texts` near-duplicates are also left intact for near-deduplication.
    Lines are split on line feeds. Blank lines are preserved, and null text stays null.
    """
    dropped_col = unique_column_name(docs, "dropped_lines")
    with scratch_scope() as keep:
        lines = find_recurring_lines(docs, settings)
        lines_to_drop = lines.filter(~F.col("is_first")) if keep_first else lines
        dropped_by_doc = keep(
            checkpoint(
                lines_to_drop.groupBy(*KEY).agg(
                    F.collect_set("line_no").alias(dropped_col)
                )
            )
        )

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_col
        )
        return F.array_join(
            F.transform(remaining_indices, lambda line_no: all_lines[line_no]), "\n"
        )

    cleaned_text = F.when(
        F.isnotnull(dropped_col), let(F.split("text", "\n"), join_remaining_lines)
    )
    cleaned = join_results(docs, dropped_by_doc).withColumn(
        "text", F.coalesce(cleaned_text, "text")
    )
    if not keep_emptied:
        cleaned = cleaned.filter(
            F.isnull(dropped_col) | F.col("text").rlike(WORD_PATTERN)
        )
    if count_as:
        cleaned = cleaned.withColumn(
            count_as, F.zeroifnull(F.array_size(dropped_col)).cast("long")
        )
    return cleaned if count_as == dropped_col else cleaned.drop(dropped_col)
