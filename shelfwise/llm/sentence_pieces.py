"""SentencePiece encoding and decoding for BPE models, using dynamic programming over prefixes.

Two tokens are compatible if BPE encodes their concatenated text as exactly those two tokens. A
token sequence is the encoding of its text if and only if all adjacent pairs are compatible. Every
prefix therefore has a unique last token: the piece that ends there and is compatible with the
previous token. An Aho-Corasick automaton finds the pieces ending at each position, the prefix table
records the compatible one, and backtracking recovers the ids. Runtime is linear in the text length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfwise.llm import arrays
from shelfwise.llm.frames import WorkerState, text_or_empty
from shelfwise.llm.word_cache import WordCache

# SentencePiece's whitespace marker and the surface form of its unknown token.
_SPACE_MARK, _UNKNOWN_SURFACE = "▁", " ⁇ "
# Prefix table sentinel for the start of the text or an out-of-vocabulary character.
_NO_TOKEN = -1
_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 2**18
_CHUNK_BYTES = 4 * arrays.MEGABYTE
# Each byte that is not part of valid UTF-8 decodes to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True, slots=True)
class _MergeState:
    """Intermediate BPE state of a piece: its first and last symbols and the next merge score."""

    first: str
    last: str
    next_score: float


class PieceModel:
    """A BPE model with byte fallback and no normalisation, as used by decoder-only models.

    The sentencepiece library only loads and validates the model. Other model types are rejected.
    """

    def __init__(self, model_bytes: bytes) -> None:
        model = SentencePieceProcessor(model_proto=model_bytes)
        self._pieces: dict[int, str] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for token in range(model.vocab_size()):
            piece = model.id_to_piece(token).replace(_SPACE_MARK, " ")
            if model.is_byte(token):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = token
            elif model.is_control(token) or model.is_unknown(token):
                surfaces.append(_UNKNOWN_SURFACE.encode() * model.is_unknown(token))
            else:
                surfaces.append(piece.encode())
                self._pieces[token] = piece
        self._surfaces = pa.array(surfaces)
        self._opens_word = np.zeros(len(surfaces), bool)
        self._scores = {}
        self._automaton = ahocorasick.Automaton()
        for token, piece in self._pieces.items():
            self._opens_word[token] = piece.startswith(" ")
            self._scores[piece] = model.get_score(token)
            self._automaton.add_word(piece, (token, len(piece)))
        self._automaton.make_automaton()

        self._history = lru_cache(maxsize=None)(self._merge_history)
        self._compatible = lru_cache(maxsize=_PAIR_CACHE_SIZE)(self._test_pair)
        self._words = WordCache(
            lambda words: [self._encode_word(word) for word in words]
        )
        self._require_supported(model)

    def _require_supported(self, model: SentencePieceProcessor) -> None:
        probe = "  Ａ\n" + "".join(list(self._scores)[::97])
        if not (
            len(self._byte_ids) == 256
            and set("".join(self._scores)) <= self._scores.keys()
            and not any(" " in piece.lstrip(" ") for piece in self._scores)
            and self.encode(pa.array([probe])).to_pylist() == [model.encode(probe)]
        ):
            raise ValueError(
                "Expected a BPE model with byte fallback and without normalisation"
            )

    def _merge_history(self, token: int) -> list[_MergeState]:
        """Return a piece's BPE states, merging by highest score and breaking ties leftmost."""
        symbols, states = list(self._pieces[token]), []
        while True:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=_NO_MERGE_SCORE)
            states.append(_MergeState(symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE_SCORE:
                return states
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _test_pair(self, prev_token: int, token: int) -> bool:
        """Check compatibility by replaying both tokens' merges; none may cross their boundary."""
        right = self._history(token)
        if right[-1].first != self._pieces[token]:
            return False
        if prev_token == _NO_TOKEN:
            return True
        left, i, j = self._history(prev_token), 0, 0
        while True:
            boundary_score = self._scores.get(
                left[i].last + right[j].first, _NO_MERGE_SCORE
            )
            best_score = max(left[i].next_score, boundary_score, right[j].next_score)
            if best_score == _NO_MERGE_SCORE:
                return True
            if best_score == left[i].next_score:
                i += 1
            elif best_score == boundary_score:
                return False
            else:
                j += 1

    def _encode_word(self, word: str) -> list[int]:
        last_token = [_NO_TOKEN] * (len(word) + 1)
        is_compatible = self._compatible
        for pos, (token, length) in self._automaton.iter(word):
            if last_token[pos + 1] == _NO_TOKEN and is_compatible(
                last_token[pos + 1 - length], token
            ):
                last_token[pos + 1] = token

        reversed_ids, end = [], len(word)
        while end:
            token = last_token[end]
            if token == _NO_TOKEN:
                end -= 1
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            else:
                end -= len(self._pieces[token])
                reversed_ids.append(token)
        return reversed_ids[::-1]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, word by word, since no piece crosses a word boundary."""
        data, offsets = arrays.to_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], arrays.SPACE)
        offsets = offsets + arrays.lengths_to_offsets(is_nonempty)

        is_space = data == arrays.SPACE
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return self._words.encode(
            arrays.from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids, stripping the leading space added during encoding."""
        ids, id_offsets = arrays.to_ragged(id_lists)
        data, token_offsets = arrays.to_bytes(self._surfaces.take(ids))
        offsets = token_offsets[id_offsets]

        has_prefix = np.diff(offsets) > 0
        first_visible = (
            np.searchsorted(token_offsets, offsets[:-1][has_prefix], side="right") - 1
        )
        has_prefix[has_prefix] = self._opens_word[ids.take(first_visible).to_numpy()]
        data = np.delete(data, offsets[:-1][has_prefix])
        texts = arrays.from_bytes(data, offsets - arrays.lengths_to_offsets(has_prefix))
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped],
                pa.string(),
            )


class SentencePieceTokenizer:
    """Encodes and decodes DataFrames with a SentencePiece model file, without a shuffle.

    A null or empty text has no ids, and a null or empty list decodes to an empty string. No BOS
    or EOS token is added. Out-of-vocabulary characters fall back to byte tokens.
    """

    def __init__(self, spark: SparkSession, model_file: str) -> None:
        with open(model_file, "rb") as file:
            self._model = WorkerState(spark, file.read(), PieceModel)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an `ids` column with each document's token ids."""
        return docs.withColumn("ids", self._per_text(PieceModel.encode, "array<int>"))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode `ids` into a `decoded` column. An out-of-range id raises an error."""
        model = self._model

        @F.arrow_udf("string")
        def decode_ids(ids: pa.Array) -> pa.Array:
            return model.get().decode(ids)

        return encoded.withColumn("decoded", decode_ids("ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run `decode(encode(docs))` in one UDF, so the ids are serialised to the JVM only once."""

        def encode_and_decode(model: PieceModel, texts: pa.Array) -> pa.Array:
            ids = model.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, model.decode(ids)], ["ids", "decoded"]
            )

        result = docs.withColumn(
            "ids", self._per_text(encode_and_decode, "ids array<int>, decoded string")
        )
        return result.withColumns(
            {"ids": F.col("ids.ids"), "decoded": F.col("ids.decoded")}
        )

    def _per_text(
        self, func: Callable[[PieceModel, pa.Array], pa.Array], result_type: str
    ) -> Column:
        model = self._model

        @F.arrow_udf(result_type)
        def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for rows in arrays.slice_by_bytes(texts, _CHUNK_BYTES):
                    yield func(model.get(), texts[rows])

        return apply_model(F.make_valid_utf8(text_or_empty()))
