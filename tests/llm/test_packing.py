"""Test packing against a linear best-fit search and check that token IDs round-trip exactly."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.corpus import get_vocabulary_path
from tallyhouse.llm.packing.best_fit import best_fit_decreasing
from tallyhouse.llm.packing.encoding import TextEncoder
from tallyhouse.llm.packing.sequences import pack_documents, build_padded_sequences
from tallyhouse.llm.queries import packed_pieces
from tallyhouse.llm.stages import PACKING_VOCABULARY
from tallyhouse.llm.support.word_cache import WordCache
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_random_text


def encode_texts(texts, vocabulary=PACKING_VOCABULARY):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def validate_packed_sequences(pieces, sequence_length):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total_length <= sequence_length
    return sequences


@pytest.mark.parametrize("length", [1, 7, 64, 100])
def test_segment_tree_matches_linear_search(length):
    sizes = np.random.default_rng(length).integers(1, length + 1, 400)
    bins, offsets = best_fit_decreasing(sizes, length)
    free_space = defaultdict(lambda: length)
    for item in np.argsort(-sizes, kind="stable"):
        best_fit = min(
            (space for space in free_space.values() if space >= sizes[item]),
            default=length,
        )
        assert free_space[bins[item]] == best_fit == length - offsets[item]
        free_space[bins[item]] -= sizes[item]


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(vocabulary):
    rng = random.Random(1)
    parts = [
        *" \t\n\r\x0b\x1c\x85\xa0 \u0301'sΣİ1.",
        "'ll",
        "<|endoftext|>",
        "word",
        "\U0001f600",
    ]
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(parts, k=12)) for _ in range(500)
    ]
    alphabet = [
        *map(chr, [*range(33, 300), *range(0x400, 0x460)]),
        *"etaoinshr" * 60,
        *" " * 90,
    ]
    texts += ["".join(rng.choices(alphabet, k=60)) for _ in range(2_000)]
    texts += [
        " ".join(unit * repeats for repeats in range(45))
        for unit in ("a", "!", "ha", "=-", "é")
    ]
    encoder = TextEncoder(get_vocabulary_path(vocabulary))
    for batch in (texts, texts[5:], []):
        encoded = encoder.encode(pa.array(batch, pa.string()))
        assert encoded.to_pylist() == encode_texts(batch, vocabulary)


def test_full_cache_retains_most_frequent_words():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_lengths, capacity=1)
    for _ in range(2):
        texts = pa.array([["a", "bb"], [], ["bb"]])
        assert cache.encode(texts).to_pylist() == [[1, 2], [], [2]]
    assert cache_misses == ["a", "bb", "a"]


def test_edge_case_documents_round_trip_regardless_of_partitioning(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 20_000),
        *[generate_random_text(rng, rng.randint(1, 30)) for _ in range(300)],
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        *[(-1, "one row again and again")] * 300,
    ]
    packing_args = get_vocabulary_path(PACKING_VOCABULARY), 64, 1
    packed_df = pack_documents(
        create_documents_df(spark, rows), *packing_args, pool_bytes=8_000
    )
    pieces = packed_df.collect()

    ids_with_eos = [[*ids, 1] for ids in encode_texts(text for _, text in rows)]
    expected = Counter(
        (doc_id, start, np.array(ids[start : start + 64], "<u4").tobytes(), len(ids))
        for (doc_id, _), ids in zip(rows, ids_with_eos)
        for start in range(0, len(ids), 64)
    )
    assert (
        Counter((p.doc_id, p.start, bytes(p.ids), p.doc_tokens) for p in pieces)
        == expected
    )
    sequences = validate_packed_sequences(pieces, 64)
    for row in build_padded_sequences(packed_df, 64, pad_id=7).collect():
        sequence_pieces = sequences.pop(row.sequence_id)
        assert (
            row.ids
            == (b"".join(piece.ids for piece in sequence_pieces) + b"\7\0\0\0" * 64)[
                : 4 * 64
            ]
        )
        assert row.lengths == [piece.length for piece in sequence_pieces]
    assert not sequences

    repartitioned_df = create_documents_df(spark, rows[::-1]).repartition(5)
    repacked_df = pack_documents(repartitioned_df, *packing_args, pool_bytes=8_000)
    assert sorted(map(str, repacked_df.collect())) == sorted(map(str, pieces))


def test_sample_documents_need_little_padding(spark, sample):
    documents = sample.rows("documents")
    texts = {row["doc_id"]: row["text"] for row in documents}
    ids_by_doc = dict(zip(texts, encode_texts(texts.values())))
    pieces = packed_pieces(spark, sample.dir).collect()
    for piece in pieces:
        expected_ids = np.array(
            [*ids_by_doc[piece.doc_id], 1][piece.start : piece.start + piece.length],
            "<u4",
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    total_tokens = sum(len(ids) + 1 for ids in ids_by_doc.values())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert 2048 * len(validate_packed_sequences(pieces, 2048)) <= 1.01 * total_tokens
