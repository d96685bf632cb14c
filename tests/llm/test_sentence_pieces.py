"""Test that the transducer matches SentencePiece's token IDs and decodes back to the input text."""

import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.corpus import get_vocabulary_path
from tallyhouse.llm.pieces.codec import PieceEncoder, SentencePieceCodec
from tallyhouse.llm.pieces.model_file import PieceType, read_model
from tallyhouse.llm.queries import PIECE_MODEL, sentence_piece_ids
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_vocabulary_path(PIECE_MODEL))


def field(field_number, value):
    """Serialize a protobuf field holding a small integer, a float or a short byte string."""
    wire_type = {int: 0, float: 5, bytes: 2}[type(value)]
    tag = field_number * 8 + wire_type
    tag_bytes = bytes([tag] if tag < 128 else [tag % 128 + 128, tag // 128])
    if isinstance(value, bytes):
        return tag_bytes + bytes([len(value)]) + value
    return tag_bytes + (struct.pack("<f", value) if wire_type else bytes([value]))


def write_unigram_model(
    path, add_dummy_prefix=1, remove_extra_whitespaces=1, byte_fallback=1
):
    """Write a small unigram model with synthetic scores."""
    rng = random.Random(1)
    texts = "▁ a b c ab bc abc ▁a ▁ab ▁▁ ca cab aa aaa".split()
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        *[(f"<0x{n:02X}>", 0.0, PieceType.BYTE) for n in range(256)],
    ]
    pieces += [(text, -rng.randint(64, 512) / 64, PieceType.NORMAL) for text in texts]
    serialized_pieces = [
        field(1, field(1, t.encode()) + field(2, s) + field(3, int(k)))
        for t, s, k in pieces
    ]
    trainer_spec = field(2, field(3, 1) + field(35, byte_fallback))
    normalizer_spec = field(
        3, field(3, add_dummy_prefix) + field(4, remove_extra_whitespaces)
    )
    path.write_bytes(b"".join([*serialized_pieces, trainer_spec, normalizer_spec]))
    return str(path)


def test_bpe_ids_match_sentencepiece(library):
    rng = random.Random(2)
    pieces = [library.id_to_piece(n).replace("▁", " ") for n in range(259, 32_000)]
    pools = pieces[:300], pieces[:5_000], pieces
    texts = ["".join(rng.choices(rng.choice(pools), k=9)) for _ in range(3_000)]
    texts += [f"a{' ' * num_spaces}the{' ' * num_spaces}" for num_spaces in range(70)]
    texts += [*EDGE_CASE_TEXTS[1:], "▁ a▁b", "a" * 30_001, "=" * 999]
    texts.append("".join(rng.choices("acgt", k=9_000)))
    encoder = PieceEncoder(read_model(get_vocabulary_path(PIECE_MODEL)))
    for batch in (texts, texts[-20:], [""], []):
        assert encoder.encode(
            pa.array(batch, pa.string())
        ).to_pylist() == library.encode(batch)


@pytest.mark.parametrize("adds_prefix", [0, 1])
@pytest.mark.parametrize("squeezes_blanks", [0, 1])
def test_unigram_ids_match_sentencepiece(tmp_path, adds_prefix, squeezes_blanks):
    rng = random.Random(3)
    path = write_unigram_model(tmp_path / "unigram.model", adds_prefix, squeezes_blanks)
    texts = [
        "".join(rng.choices("aaabbcc  ▁é\n", k=rng.randint(0, 25))) for _ in range(500)
    ]
    texts.append("abc" * 100)
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert (
        PieceEncoder(read_model(path)).encode(pa.array(texts)).to_pylist() == expected
    )


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="no byte fallback"):
        read_model(write_unigram_model(tmp_path / "unigram.model", byte_fallback=0))


def test_edge_case_texts_and_ids_round_trip(spark, library):
    codec = SentencePieceCodec(spark, get_vocabulary_path(PIECE_MODEL))
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a long text, " * 200_000]
    encoded_df = create_documents_df(spark, enumerate(texts)).select(
        codec.encode(F.col("text")).alias("ids")
    )
    decoded_rows = encoded_df.select(codec.decode(F.col("ids"))).collect()
    assert [text for (text,) in decoded_rows] == [text or "" for text in texts]
    assert (
        create_documents_df(spark, []).select(codec.encode(F.col("text"))).collect()
        == []
    )

    valid_ids = [[1, 272, 2, 272], [0, 272], [35, 272], [258, 272], []]
    ids_df = spark.createDataFrame(
        zip([*valid_ids, None, [None, -1, 10**6]]), "ids array<int>"
    )
    decoded_texts = [
        text for (text,) in ids_df.select(codec.decode(F.col("ids"))).collect()
    ]
    assert decoded_texts == [
        *map(library.decode, valid_ids),
        "",
        library.decode([0, 0, 0]),
    ]


def test_sample_documents_match_sentencepiece(spark, sample, library):
    texts = {row["doc_id"]: row["text"] for row in sample.rows("documents")}
    rows = sentence_piece_ids(spark, sample.dir).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: library.encode(texts[doc_id]) for doc_id in texts
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
