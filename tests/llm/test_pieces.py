import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as messages

from tidepool.llm.pieces import PIECE_MODEL, PieceModel, decode, encode

ODD = ["", " ", "  ", "a▁b", "▁", " ▁ x", "\x00\x01", "😀é", "�", "a" * 3000, "<s> <0x41> </s>", "日本語 テスト", "\n\n a\t b  ", " " * 50 + "x" + " " * 50, "12 345", "ﬁ ① é Å", "　wide　"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def mapped_model(rule, **settings):
    """A small made-up vocabulary with one of the library's own character maps."""
    model = messages.ModelProto()
    model.normalizer_spec.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec())
    for name, value in settings.items():
        setattr(model.normalizer_spec, name, value)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 2, True
    pieces = ["ab", "▁a", "bc", "fi", "▁ab", "▁▁", "é", "fié", "aa", "aaaa", *"▁abcdefi1"]
    for i, (piece, kind) in enumerate([("<unk>", 2), ("<s>", 3), ("</s>", 3), *((f"<0x{b:02X}>", 6) for b in range(256)), *((p, 1) for p in pieces)]):
        model.pieces.add(piece=piece, score=-i, type=kind)
    return model.SerializeToString()


def texts(seed, n=400):
    rng = random.Random(seed)
    letters = ["a", "b", "c", " ", "  ", "ﬁ", "é", "é", "①", "　", "\t", "Å", "x", "aa", "日", " ", "▁"]
    return ["".join(rng.choices(letters, k=rng.randint(0, 90))) for _ in range(n)] + ODD


def check(serialized, cases):
    model, library = PieceModel(serialized), sentencepiece.SentencePieceProcessor(model_proto=serialized)
    ids, first, starts, ends = model.encode([t.encode() for t in cases])
    expected = library.encode(cases)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == expected
    assert [t.decode() for t in model.decode(ids, first)] == library.decode(expected)
    return ids, first, starts, ends


def test_ids_and_texts_equal_the_library(model_file):
    ids, first, starts, ends = check(open(model_file, "rb").read(), texts(1))
    for text, a, b in zip(texts(1), first, first[1:]):
        assert a == b or (starts[a], ends[b - 1]) == (0, len(text.encode()))
        assert np.array_equal(starts[a + 1 : b], ends[a : b - 1])  # the spans cover the text without gaps


@pytest.mark.parametrize("settings", [{}, {"remove_extra_whitespaces": False}, {"add_dummy_prefix": False}])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_maps_equal_the_library(rule, settings):
    check(mapped_model(rule, **settings), texts(2))


def test_spans_point_to_what_was_replaced():
    text = "ab  ﬁé ab"
    ids, _, starts, ends = check(mapped_model("nmt_nfkc"), [text])
    data = text.encode()
    assert [data[a:b].decode() for a, b in zip(starts, ends)] == ["ab", "  ", "ﬁé", " ab"]


def test_models_of_another_kind_are_refused(model_file):
    model = messages.ModelProto.FromString(open(model_file, "rb").read())
    model.trainer_spec.model_type = 1
    with pytest.raises(ValueError):
        PieceModel(model.SerializeToString())


def test_odd_rows_and_empty_tables(odd_docs, no_docs, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = odd_docs.selectExpr("*", "1 AS ids", "2 AS starts", "3 AS decoded")
    got = decode(encode(docs, model_file), model_file).collect()
    assert len(got) == odd_docs.count()
    assert all(r["ids"] == library.encode(r["text"] or "") and r["decoded"] == (r["text"] or "") for r in got)
    assert decode(encode(no_docs, model_file), model_file).count() == 0
