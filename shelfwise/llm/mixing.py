"""Mix sources to target weights using balanced sampling with the cube method.

Every document in a source has the same, usually fractional, expected number of copies. The integer
part is always included. The fractional parts are inclusion probabilities, which a random walk moves
through the null space of two constraints, the source's word and document counts, until each is 0
or 1 (Deville and Tillé, 2004). This flight phase runs in bounded blocks and leaves at most two
documents per block undecided. Those are pooled and the phase repeats until at most two per source
remain for the landing phase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.cluster import release_materialized
from shelfwise.functions.common import ratio_or_zero
from shelfwise.llm import arrays
from shelfwise.llm.frames import (
    KEY,
    hint_shuffle_hash,
    checkpoint,
    text_key,
    text_or_empty,
)
from shelfwise.ordering import with_global_row_number

_NUM_CONSTRAINTS = 2
_TOLERANCE = 1e-9
# Accepted relative error from a source's target after the landing phase. Only sources with few
# documents need more than one attempt to meet it.
_ACCEPTED_MISS, _MAX_ATTEMPTS = 0.005, 64


def _null_space_directions(constraints: np.ndarray) -> np.ndarray:
    """Return, for each triple of units, a probability update direction that preserves both totals."""
    rows = constraints[..., 0]
    words = constraints[..., 1]
    directions = np.cross(rows, words)
    equal_sizes = ~directions.any(axis=1)
    directions[equal_sizes] = np.cross(rows[equal_sizes], [0.0, 0.0, 1.0])
    return directions


def run_flight_phase(
    probs: np.ndarray, constraints: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but at most two inclusion probabilities to 0 or 1.

    Preserves each unit's expectation and the weighted totals of both constraint columns. Large
    units are processed first, each pair with one small unit, to keep the landing error small.
    """
    probs = probs.copy()
    units = np.argsort(-constraints[:, 1], kind="stable")
    while (
        len(units := units[(probs[units] > 0) & (probs[units] < 1)]) > _NUM_CONSTRAINTS
    ):
        num_triples = max(1, len(units) // 16)
        triples = np.column_stack(
            [units[: 2 * num_triples].reshape(num_triples, 2), units[-num_triples:]]
        )
        current = probs[triples]
        directions = _null_space_directions(constraints[triples])
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(directions > 0, 1 - current, current) / abs(directions)
            ).min(axis=1)
            max_back = (
                np.where(directions > 0, current, 1 - current) / abs(directions)
            ).min(axis=1)
        steps = np.where(
            rng.random(num_triples) * (max_forward + max_back) < max_back,
            max_forward,
            -max_back,
        )
        updated = current + steps[:, None] * directions
        probs[triples] = np.where(
            abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
        )
    return probs


def run_landing_phase(probs: np.ndarray, constraints: np.ndarray) -> np.ndarray:
    """Round the few undecided units to minimize word count error, then document count error."""
    units = np.flatnonzero(probs % 1)
    roundings = np.array(list(product((0.0, 1.0), repeat=len(units))))
    errors = abs((roundings - probs[units]) @ constraints[units])
    sample = probs.copy()
    sample[units] = roundings[np.lexsort(errors.T)[0]]
    return sample


def draw_balanced_sample(
    probs: np.ndarray,
    constraints: np.ndarray,
    rng: np.random.Generator,
    accepted_miss: float,
) -> np.ndarray:
    """Return the first sample within `accepted_miss` words of the target, or else the best attempt."""

    def word_count_error(sample: np.ndarray) -> float:
        return abs((sample - probs) @ constraints[:, 1])

    samples = [
        run_landing_phase(run_flight_phase(probs, constraints, rng), constraints)
    ]
    while (
        word_count_error(samples[-1]) > accepted_miss and len(samples) < _MAX_ATTEMPTS
    ):
        samples.append(
            run_landing_phase(run_flight_phase(probs, constraints, rng), constraints)
        )
    return min(samples, key=word_count_error)


def _sample_blocks(
    level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunk_by_group(batches, ["source_no", "block"], 8_192):
        names = ("rows", "size", "copies", "draw", "blocks", "target")
        rows, size, expected_copies, seeds, num_blocks, target = (
            chunk[name].to_numpy() for name in names
        )
        constraints = np.column_stack([rows, rows * size]).astype(float)
        base_copies, probs = np.divmod(expected_copies, 1)
        block_offsets = arrays.run_offsets(
            chunk["source_no"].to_numpy(), chunk["block"].to_numpy()
        )
        for block in (slice(*bounds) for bounds in pairwise(block_offsets)):
            rng = np.random.default_rng([level, int(seeds[block.start]) % 2**64])
            sampler_args = probs[block], constraints[block], rng
            if num_blocks[block.start] > 1:
                probs[block] = run_flight_phase(*sampler_args)
            else:
                probs[block] = draw_balanced_sample(
                    *sampler_args, _ACCEPTED_MISS * target[block.start]
                )
        copies_index = chunk.schema.get_field_index("copies")
        yield chunk.set_column(copies_index, "copies", pa.array(base_copies + probs))


def _null_safe_join_on_source(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on `source` using null-safe equality."""
    renamed = right.withColumnRenamed("source", "same_source")
    return left.join(renamed, F.expr("source <=> same_source"), how).drop("same_source")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    numbered = with_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "n", 0
    )
    weights = F.lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", weights[(F.col("n") % len(cycle)).cast("int")].alias("weight")
    )


def _allocate_budget(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its cap."""
    cap = max_copies * F.col("source_size")
    weight = F.col("weight")
    per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * per_weight >= cap)
        total, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * per_weight, cap.cast("double"))
            )
        per_weight = max(
            per_weight, (fraction * total - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _build_sampling_units(docs: DataFrame) -> DataFrame:
    """Checkpoint the distinct documents with their word count (`size`) and row count (`rows`)."""

    def count_words(texts: pa.Array) -> pa.Array:
        data, offsets = arrays.to_bytes(texts)
        in_word = (data != arrays.SPACE) & (data - ord("\t") > ord("\r") - ord("\t"))
        after_space = np.append(True, ~in_word)
        after_space[offsets] = True
        starts = np.flatnonzero(in_word & after_space[:-1])
        return pa.array(np.diff(np.searchsorted(starts, offsets)))

    @F.arrow_udf("bigint")
    def word_count(texts: pa.Array) -> pa.Array:
        return arrays.map_chunks(count_words, texts, arrays.MEGABYTE)

    doc_sizes = docs.select(
        "doc_id", text_key(), "source", word_count(text_or_empty()).alias("size")
    )
    return checkpoint(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
    block_size: int = 2_048,
) -> DataFrame:
    """Compute the `copies` of each document for a mix of `fraction` times the total word count.

    `weights` has columns `source` and `weight`. Sources without a positive weight get no copies,
    duplicate entries are summed, and each source is capped at `max_copies` times its size. Each
    source deviates from its target by at most half its largest document. The result does not
    depend on partitioning.

    Rows with the same id, text and source form one sampling unit. Each unit yields one row with
    `KEY`, `source`, `rows`, `size`, `source_size`, `target` and `copies`.
    """
    if fraction < 0 or max_copies < 1 or block_size < 4 * _NUM_CONSTRAINTS:
        raise ValueError("Expected share >= 0, max_copies >= 1 and block_size >= 8")
    units = _build_sampling_units(docs)
    source_sizes = units.groupBy("source").agg(
        F.sum(F.col("rows") * F.col("size")).alias("source_size"),
        F.count("*").alias("undecided"),
    )
    weight = F.sum("weight").cast("double").alias("weight")
    source_weights = weights.filter("weight > 0").groupBy("source").agg(weight)
    weighted = _null_safe_join_on_source(
        source_sizes, source_weights, "left"
    ).withColumn("weight", F.zeroifnull("weight"))
    sources = checkpoint(
        weighted.withColumn("source_no", F.monotonically_increasing_id())
    )
    pending = _null_safe_join_on_source(
        units, _allocate_budget(sources, fraction, max_copies)
    ).withColumns(
        {
            "copies": ratio_or_zero(F.col("target"), F.col("source_size")),
            "draw": F.xxhash64(F.lit(seed), *KEY),
        }
    )

    plan, level = None, 0
    is_integer = F.col("copies") % 1 == 0
    while plan is None or not pending.isEmpty():
        with_blocks = pending.withColumn(
            "blocks", F.ceil(F.col("undecided") / block_size)
        )
        with_blocks = with_blocks.withColumn("block", F.pmod("draw", "blocks"))
        sampled = checkpoint(
            with_blocks.repartition("source_no", "block")
            .sortWithinPartitions("source_no", "block", "draw")
            .mapInArrow(partial(_sample_blocks, level), with_blocks.schema)
        )
        resolved = sampled.filter(is_integer)
        plan = resolved if plan is None else plan.unionByName(resolved)
        level = level + 1
        pending = sampled.filter(~is_integer).withColumn(
            "undecided", _NUM_CONSTRAINTS * F.col("blocks")
        )
    release_materialized(units)
    release_materialized(sources)
    copies = F.col("copies").cast("int")
    return plan.select(*KEY, "source", "rows", "size", "source_size", "target", copies)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its `copies` in the `plan_mix` output, preserving all columns."""
    join_conditions = [
        F.col(f"doc.{name}").eqNullSafe(F.col(f"plan.{name}"))
        for name in ("doc_id", "source")
    ]
    selected = docs.alias("doc").join(
        hint_shuffle_hash(plan.filter("copies > 0")).alias("plan"),
        [*join_conditions, text_key("doc.text") == F.col("plan.text_key")],
    )
    return selected.select(
        F.inline(F.array_repeat(F.struct("doc.*"), F.col("plan.copies")))
    )
