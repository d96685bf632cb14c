"""Vectorized byte-pair encoding of plain words, for a lower-casing BPE with an end-of-word suffix.

Such a tokenizer splits a word into runs of letters, single digits and runs of punctuation, and
merges the bytes of each part. Vectorizing this is ten times faster than a tokenizer call per word.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.support.pair_table import PairLookupTable
from tallyhouse.llm.support.tasks import to_bytes_and_offsets, to_list_array

# ASCII except the apostrophe (contractions) and '<' (special tokens), plus Latin-1 and Russian
# letters. Normalisation only lower-cases these characters.
_PLAIN_WORD = "^[!-&(-;=-~À-ÖØ-öø-ÿА-я]{0,40}$"

_PUNCTUATION, _LETTER, _DIGIT = range(3)
_BYTE_CLASSES = np.full(256, _PUNCTUATION, np.uint8)
_BYTE_CLASSES[[*string.ascii_letters.encode(), *range(128, 256)]] = _LETTER
_BYTE_CLASSES[[*string.digits.encode()]] = _DIGIT
_NO_TOKEN = -1


def is_plain_word(words: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words that `PlainWordEncoder` supports."""
    return pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)


class PlainWordEncoder:
    """Applies the BPE merges from the ``model`` section of a vocabulary file."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        symbols = [
            symbol + end for end in ("", suffix) for symbol in _build_byte_alphabet()
        ]
        byte_ids = np.array(
            [vocab.get(symbol, _NO_TOKEN) for symbol in symbols], np.int32
        )
        self._first_ids = byte_ids.reshape(2, 256)
        merges = model["merges"]
        ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._ranks = PairLookupTable(ranks, missing=len(merges))
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. All words must satisfy `is_plain_word`."""
        data, offsets = to_bytes_and_offsets(pc.utf8_lower(words))
        classes = _BYTE_CLASSES[data]
        is_boundary = np.append(
            (classes != np.roll(classes, 1)) | (classes == _DIGIT), True
        )
        is_boundary[offsets] = True
        tokens = self._first_ids[is_boundary[1:].view(np.uint8), data]
        self._merge_parts(tokens, np.flatnonzero(is_boundary))
        valid_indices = np.flatnonzero(tokens != _NO_TOKEN)
        return to_list_array(tokens[valid_indices], valid_indices.searchsorted(offsets))

    def _merge_parts(self, tokens: np.ndarray, boundaries: np.ndarray) -> None:
        """Apply BPE merges to each part in place, right-padding it with `_NO_TOKEN`.

        Parts of equal length form the rows of a matrix, with a `_NO_TOKEN` column on either side.
        Each applies its lowest-ranked merge and is then batched with the parts one token shorter.
        """
        lengths = np.diff(boundaries)
        max_len = lengths.max(initial=0)
        starts = np.zeros(0, np.int64)
        rows = np.zeros((0, max_len + 2), np.int32)
        ranks = np.zeros((0, max_len + 1), np.int32)
        for length in range(max_len, 0, -1):
            batch_starts = boundaries[:-1][lengths == length]
            indices = batch_starts[:, None] + np.arange(length)
            batch = np.full((len(batch_starts), length + 2), _NO_TOKEN, np.int32)
            batch[:, 1:-1], tokens[indices] = tokens[indices], _NO_TOKEN
            starts = np.append(starts, batch_starts)
            rows = np.vstack([rows, batch])
            ranks = np.vstack(
                [ranks, self._ranks.get(batch[:, :-1], batch[:, 1:])], dtype=np.int32
            )

            best = ranks.argmin(axis=1)
            # The first column is padding, so it is the argmin only when no merges remain.
            is_done = best == 0
            tokens[starts[is_done, None] + np.arange(length)] = rows[is_done, 1:-1]
            merged_ids = self._merged[ranks[~is_done, best[~is_done]]]
            keep_mask = (np.arange(length + 2) != best[:, None]) & ~is_done[:, None]
            rows = rows[keep_mask].reshape(-1, length + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, length)
            starts = starts[~is_done]
            best = best[~is_done]
            row_indices = np.arange(len(rows))
            rows[row_indices, best] = merged_ids
            ranks[row_indices, best - 1] = self._ranks.get(
                rows[row_indices, best - 1], merged_ids
            )
            ranks[row_indices, best] = self._ranks.get(
                merged_ids, rows[row_indices, best + 1]
            )


def _build_byte_alphabet() -> list[str]:
    """Return each byte's vocabulary symbol: itself if visible, else a character from U+0100 on."""
    fallbacks = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(256))
    ]
