"""SentencePiece encoding and decoding as shuffle-free column expressions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.pieces.model_file import PieceType, Piece, PieceModel, read_model
from tallyhouse.llm.pieces.shortest_path import shortest_path
from tallyhouse.llm.pieces.transducer import NO_PIECE, Lexicon, MergeFilter, Normaliser
from tallyhouse.llm.support.tasks import (
    CHUNK_BYTES,
    to_binary_array,
    to_bytes_and_offsets,
    chunk_by_size,
    to_list_array,
    lengths_to_offsets,
    share,
    chunk_texts,
    text_or_empty,
)
from tallyhouse.llm.support.word_cache import LOOKUP_BYTES, WordCache

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = 0x80, 0x800, 0x10000


class SentencePieceCodec:
    """A compiled SentencePiece model, broadcast once and reusable across columns."""

    def __init__(self, spark: SparkSession, model_path: str):
        model = read_model(model_path)
        self._encoder = share(spark, PieceEncoder(model))
        self._decoder = share(spark, PieceDecoder(model))

    def encode(self, text: Column) -> Column:
        """Encode the full text as SentencePiece ids. Null or empty text yields an empty array."""
        encoder = self._encoder
        return _map_texts_chunked(
            text, lambda texts: encoder.value.encode(texts), "array<int>"
        )

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one UDF call, returning a struct of ``ids`` and ``decoded`` text."""
        encoder, decoder = self._encoder, self._decoder

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = encoder.value.encode(texts)
            decoded = decoder.value.decode(ids).view(pa.string())
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return _map_texts_chunked(
            text, encode_and_decode, "ids array<int>, decoded string"
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. A null array yields an empty string.

        Normalisation is not reversed: '▁' always decodes to a space. Control pieces are
        skipped, null or unknown ids decode to the model's unknown-piece placeholder, and invalid
        UTF-8 bytes are replaced with U+FFFD.
        """
        decoder = self._decoder
        decode_udf = F.arrow_udf(
            lambda id_lists: decoder.value.decode(id_lists), "binary"
        )
        return F.make_valid_utf8(decode_udf(F.coalesce(ids, F.array())).cast("string"))


class PieceEncoder:
    """Encodes text with the transducers. Pieces never span words, so ids are cached per word."""

    def __init__(self, model: PieceModel):
        self._normaliser = Normaliser(model)
        self._lexicon = Lexicon(model)
        self._filter = MergeFilter(model)
        byte_to_id = {
            _parse_byte_piece(p): piece_id
            for piece_id, p in enumerate(model.pieces)
            if p.kind == PieceType.BYTE
        }
        self._byte_ids = np.array([byte_to_id[bytes([value])] for value in range(256)])
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. ``texts`` must not contain nulls."""
        data, offsets = to_bytes_and_offsets(self._normaliser.apply(texts))
        is_space = data == ord(" ")
        is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).view(pa.string())
        return self._cache.encode(
            to_list_array(words, word_offsets.searchsorted(offsets))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [self._best_paths(words[chunk]) for chunk in chunk_texts(words)]
        )

    def _best_paths(self, words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            to_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        lattice = self._lexicon.compose(code_points, np.bincount(word_offsets) > 0)
        path = shortest_path(
            lattice, len(code_points), self._lexicon.weights, self._filter
        )
        starts = lattice.starts[path]
        pieces = lattice.pieces[path]

        # A fallback arc emits one piece per UTF-8 byte of its out-of-vocabulary character.
        oov_code_points = code_points[starts[pieces == NO_PIECE]]
        token_counts = np.ones_like(pieces)
        token_counts[pieces == NO_PIECE] += np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, oov_code_points, side="right"
        )
        ids = np.repeat(pieces, token_counts).astype(np.int32)
        oov_bytes = np.frombuffer(
            oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == NO_PIECE] = self._byte_ids[oov_bytes]
        return to_list_array(
            ids, lengths_to_offsets(token_counts)[starts.searchsorted(word_offsets)]
        )


class PieceDecoder:
    """Decodes token ids to bytes by inverting the transducer cascade, which is deterministic."""

    def __init__(self, model: PieceModel):
        special_bytes = {
            PieceType.CONTROL: b"",
            PieceType.UNKNOWN: model.unknown_text.encode(),
        }
        surface_forms = [
            (
                _parse_byte_piece(piece)
                if piece.kind == PieceType.BYTE
                else special_bytes.get(piece.kind, piece.text.encode())
            )
            for piece in model.pieces
        ]
        # At the start of a text, strip the leading space added by the normaliser.
        strip_leading_space = model.adds_prefix or model.squeezes_blanks
        initial_forms = [
            (
                surface.removeprefix(b" ")
                if strip_leading_space and piece.kind == PieceType.NORMAL
                else surface
            )
            for piece, surface in zip(model.pieces, surface_forms)
        ]
        self._spellings = pa.array(surface_forms + initial_forms, pa.binary())
        self._is_silent = np.array([not surface for surface in surface_forms])
        self._unknown = [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. Individual ids may be null, but the lists may not."""
        chunks = chunk_by_size(id_lists.value_lengths().to_numpy(), CHUNK_BYTES)
        return pa.concat_arrays([self._spell(id_lists[chunk]) for chunk in chunks])

    def _spell(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        vocab_size = len(self._is_silent)
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        non_empty = np.flatnonzero(~self._is_silent[ids])
        ids = ids[non_empty]
        offsets = non_empty.searchsorted(lengths_to_offsets(id_lists.value_lengths()))
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, byte_offsets = to_bytes_and_offsets(self._spellings.take(ids))
        return to_binary_array(data, byte_offsets[offsets])


def _map_texts_chunked(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Like `map_texts`, but yield results in chunks because they are larger than the input."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[chunk]) for chunk in chunk_texts(texts, LOOKUP_BYTES)
            )

    return F.arrow_udf(map_chunks, result_type).asNondeterministic()(
        text_or_empty(text)
    )


def _parse_byte_piece(piece: Piece) -> bytes:
    """Parse a byte piece such as '<0x0A>' into the byte it represents."""
    return bytes.fromhex(piece.text[3:-1])
