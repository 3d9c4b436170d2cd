import numpy as np
import pyarrow as pa
import regex

from tidepool.llm import words as w

TEXTS = ["Ab c-d", None, "", " x\ty z ", "É é\n" * 3, "漢字 a", "a" * 3000, "\x1fq\x0b"]


def spelled(block):
    return [bytes(block.data[a:b]).decode() for a, b in zip(block.starts, block.ends)]


def test_words_are_those_between_separators():
    for separators, pattern in ((w.SPACED, "[^\x20\x09-\x0d]+"), (w.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")):
        (block,) = w.blocks(pa.array(TEXTS), separators)
        assert spelled(block) == [x for t in TEXTS for x in regex.findall(pattern, t or "")]
        assert np.diff(block.bounds).tolist() == [len(regex.findall(pattern, t or "")) for t in TEXTS]


def test_equal_words_have_equal_hashes_wherever_they_stand(monkeypatch):
    (whole,) = w.blocks(pa.array(["b a", "A b", "ab"]))
    assert whole.hashes[0] == whole.hashes[3] and whole.hashes[1] == whole.hashes[2] and len(set(whole.hashes)) == 3
    monkeypatch.setattr(w, "BLOCK_BYTES", 4)
    parts = list(w.blocks(pa.array(["b a", "A b", "ab"])))
    assert len(parts) > 1 and np.concatenate([p.hashes for p in parts]).tolist() == whole.hashes.tolist()


def test_runs_of_words_stay_within_their_text():
    (block,) = w.blocks(pa.array(["a b c", "d", "e f"]))
    starts, texts = block.text_of(2)
    assert starts.tolist() == [0, 1, 4] and texts.tolist() == [0, 0, 2]


def test_new_columns_replace_namesakes(spark):
    docs = spark.createDataFrame([(1, "x", 5)], "doc_id int, text string, N int")
    made = w.with_columns(docs, "n bigint", lambda b: [pa.array([7] * b.num_rows)])
    assert made.columns == ["doc_id", "text", "n"] and made.first()["n"] == 7
