"""Encoding of text to token ids using a vocabulary file from the ``tokenizers`` library."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.packing.plain_words import PlainWordEncoder, is_plain_word
from tallyhouse.llm.support.word_cache import WordCache

_WORD_CACHE_SIZE = 100_000
# Assorted words separated by every kind of ASCII whitespace.
_WHITESPACE_PROBE = " It's  a\tprobe,\n\n1 23\r\n. é \u0301x\x0b!\x0c! The end \n"
_PLAIN_PROBE = "Probing WORDS, 2024x7 a.b-c?!d (Größe) déjà ÉTÉ... Слово_1 x".split()


class TextEncoder:
    """Encodes whole texts exactly as the tokenizer does when it adds no special tokens.

    Probe strings determine which fast paths are safe. If the tokenizer drops whitespace between
    words, encodings are cached per word, and plain words may be delegated to a `PlainWordEncoder`.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain = self._plain_word_encoder()
        self._cache = None
        if self._ids(_WHITESPACE_PROBE) == sum(
            map(self._ids, _WHITESPACE_PROBE.split()), []
        ):
            self._cache = WordCache(self._encode_words, _WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. The input must not contain nulls."""
        if not self._cache:
            return self._encode_each(texts)
        return self._cache.encode(pc.ascii_split_whitespace(texts.cast(pa.string())))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if not self._plain:
            return self._encode_each(words)
        is_plain = is_plain_word(words)
        ids = self._encode_each(words.filter(~is_plain)), self._plain.encode(
            words.filter(is_plain)
        )
        indices = (
            np.where(is_plain, len(ids[0]) + np.cumsum(is_plain), np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays(ids).take(indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _plain_word_encoder(self) -> PlainWordEncoder | None:
        config = json.loads(self._tokenizer.to_str())
        added_tokens = pa.array(
            [token["content"] for token in config["added_tokens"]], pa.string()
        )
        model = config["model"]
        unsupported = any(
            map(model.get, ("continuing_subword_prefix", "dropout", "ignore_merges"))
        )
        if (
            not model.get("end_of_word_suffix")
            or unsupported
            or is_plain_word(added_tokens).any()
        ):
            return None
        encoder = PlainWordEncoder(model)
        probe = pa.array(_PLAIN_PROBE)
        return encoder if encoder.encode(probe) == self._encode_each(probe) else None
