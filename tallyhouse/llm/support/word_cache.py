"""A word-level tokenization cache that avoids re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Every lookup rehashes all cached words, so texts should be passed in large chunks.
LOOKUP_BYTES = 4 * 1024 * 1024
CAPACITY = 400_000


class WordCache:
    """An LFU cache of token ids by word. Eviction affects performance only, not results."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = CAPACITY
    ):
        self._encode = encode
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given as a list of words."""
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, texts.flatten()]
        ).dictionary_encode()
        words = dict_encoded.dictionary
        word_indices = dict_encoded.indices[num_cached:]
        ids = pa.concat_arrays([self._ids, self._encode(words[num_cached:])])
        counts = np.bincount(word_indices.to_numpy(), minlength=len(words))
        counts[:num_cached] += self._uses
        self._remember(words, ids, counts)
        ids_by_word = ids.take(word_indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(texts.offsets), ids_by_word.values
        )

    def _remember(self, words: pa.Array, ids: pa.ListArray, counts: np.ndarray) -> None:
        if len(words) > self._capacity:
            top_indices = np.sort(
                np.argpartition(-counts, self._capacity)[: self._capacity]
            )
            words = words.take(top_indices)
            ids = ids.take(top_indices)
            counts = counts[top_indices]
        self._words, self._ids, self._uses = words, ids, counts
