"""Sentence segmentation and word-level feature extraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.support.texts import GOLDEN_RATIO, CharacterBuffer, Words

# Word prefixes of these lengths are used as stems, so that inflected forms share features.
STEM_LENGTHS = range(3, 9)

# Characters that end a sentence only before whitespace, and those that always end one.
_TERMINATORS_BEFORE_SPACE = [ord(char) for char in ".!?"]
_TERMINATORS = [ord(char) for char in "\n。！？"]
_PREFILTER_BITS = 18


class Sentences:
    """The sentences in a batch of texts that contain at least one word (a run of letters).

    Text ``i`` starts at sentence ``offsets[i]``. Each sentence has the index of its text in
    ``owner`` and a code point span within that text, from its first letter to its last.
    """

    def __init__(self, texts: pa.Array):
        characters = CharacterBuffer(pc.utf8_lower(texts))
        self._words = words = Words(characters, characters.is_letter())
        needs_space = np.isin(characters.codes, _TERMINATORS_BEFORE_SPACE, kind="sort")
        is_terminator = np.isin(characters.codes, _TERMINATORS, kind="sort")
        breaks = np.flatnonzero(
            is_terminator | (needs_space & np.roll(characters.is_blank(), -1))
        )
        boundaries = np.union1d([0], np.searchsorted(words.starts, breaks))

        self.offsets = np.searchsorted(boundaries, words.offsets)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.starts = words.starts[boundaries[:-1]] - characters.offsets[self.owner]
        self.ends = words.ends[boundaries[1:] - 1] - characters.offsets[self.owner]
        self._of_word = np.repeat(np.arange(len(self.owner)), np.diff(boundaries))

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and 64-bit hash of every word and stem."""
        word_indices, hashes = map(np.concatenate, zip(*self._word_features()))
        return self._of_word[word_indices], hashes

    def find(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Match features against sorted ``cues``; return distinct (sentence, cue) index pairs."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[cues >> (64 - _PREFILTER_BITS)] = True
        pairs = []
        for word_indices, hashes in self._word_features():
            candidates = np.flatnonzero(
                prefilter.take((hashes >> (64 - _PREFILTER_BITS)).view(np.int64))
            )
            cue_ids = np.searchsorted(cues, hashes[candidates]).clip(max=len(cues) - 1)
            is_cue = cues[cue_ids] == hashes[candidates]
            pairs.append(
                self._of_word[word_indices[candidates[is_cue]]] * len(cues)
                + cue_ids[is_cue]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(cues), 1))

    def _word_features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_indices = np.arange(len(self._of_word))
        # Add a constant to distinguish a whole word from a stem with the same letters.
        yield word_indices, self._words.hashes() + GOLDEN_RATIO
        for length in STEM_LENGTHS:
            word_indices = word_indices[self._words.lengths.take(word_indices) > length]
            yield word_indices, self._words.prefix_hashes(word_indices, length)
