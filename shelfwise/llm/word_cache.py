"""A token id cache that avoids re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.arrays import MEGABYTE, to_lists

ID_LISTS = pa.list_(pa.int32())
_SCHEMA = pa.schema({"word": pa.string(), "ids": ID_LISTS})
_WORDS_PER_CALL = 2_048


class WordCache:
    """Caches token ids by word. The cache is cleared once it exceeds `max_bytes`."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]]],
        max_bytes: int = 64 * MEGABYTE,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._known = _SCHEMA.empty_table()

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Encode a ragged array of words as one flat list of token ids per row."""
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_lists(ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets])

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._known.nbytes > self._max_bytes:
            self._known = _SCHEMA.empty_table()
        indices = pc.index_in(self._known["word"], value_set=distinct_words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        cached_ids = self._known["ids"].filter(indices.is_valid()).combine_chunks()

        new_words = distinct_words.take(misses)
        batches = map(
            list, batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            map(self._encode_words, batches), ID_LISTS
        ).combine_chunks()
        self._known = pa.concat_tables(
            [self._known, pa.table([new_words, new_ids], _SCHEMA)]
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )
