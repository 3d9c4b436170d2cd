import collections
import functools
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidepool.llm import token_alignment
from tidepool.llm.pieces import PIECE_MODEL


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, token_alignment.BYTE_MODEL), os.path.join(folder, PIECE_MODEL)


@functools.cache
def libraries(files):
    byte_level = Tokenizer.from_file(files[0])
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=files[1])


def tokens(files, text):
    """Ids and ends of the tokens of both sides, by the libraries themselves."""
    byte_level, pieces = libraries(files)
    a = byte_level.encode(" " + text, add_special_tokens=False)
    at, ends = 0, []
    for id_ in a.ids:  # one letter of a byte-level token stands for one byte
        at += len(byte_level.id_to_token(id_))
        ends.append(at)
    b = pieces.encode(text)
    at, ends_b, data = 0, [], b""
    for id_ in b:
        piece = pieces.id_to_piece(id_)
        data += bytes([int(piece[3:-1], 16)]) if pieces.is_byte(id_) else piece.replace("▁", " ").encode()
        ends_b.append(len(data))
    return ([], [], [], []) if not text or data != (" " + text).encode() else (a.ids, ends, b, ends_b)


def brute_force(files, docs):
    """Every link by comparing all tokens of a text with each other."""
    rows, counts = [], collections.Counter()
    for doc_id, text in docs:
        a, ends_a, b, ends_b = tokens(files, text or "")
        cuts = sorted({*ends_a} & {*ends_b})
        groups = []
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if low < e <= high) for ids, ends in ((a, ends_a), (b, ends_b))))
        links = [
            (i, j) for i, low, high in zip(a, [0, *ends_a], ends_a) for j, start, end in zip(b, [0, *ends_b], ends_b) if start < high and low < end
        ]
        counts.update(set(links))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((doc_id, len(a), len(b), len(groups), links, digest))
    best = collections.defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return sorted((d, a, b, g, len(x), sum(counts[p] == best[p[0]] for p in x), sum(counts[p] for p in x), s) for d, a, b, g, x, s in rows)


def scored(docs, files):
    blocks = token_alignment.align(docs, *files)
    return token_alignment.score(blocks, token_alignment.linked_ids(blocks))


def test_matches_brute_force(spark, files):
    rng = random.Random(4)
    words = ["tokenizer", "alignment", "naïve", "2026", "!!", "  ", "\n", "日本語", "🙂", "don't", "<|endoftext|>", "Straße", "xqzj", "\t", "<s>"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(60)] + [(90, None), (91, ""), (92, "a▁b"), (93, " "), (94, "é")]
    expected = brute_force(files, docs)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    assert sorted(map(tuple, scored(frame, files).collect())) == expected


def test_blocks_share_their_counts(files):
    aligner = token_alignment.Aligner(*(open(f, "rb").read() for f in files))
    block = token_alignment._Block(7)
    for doc_id, text in enumerate([b"same words", b"same words here", b""]):
        block.add([doc_id], *aligner.align([text]))
    row = block.batch().to_pylist()[0]
    assert sorted(set(row["docs"])) == [1, 2] and [d["n_pairs"] > 0 for d in row["documents"]] == [True, True, False]


def test_groups_close_where_the_running_end_is_reached():
    starts, ends = np.array([0, 4, 9, 0, 2, 9]), np.array([4, 9, 12, 2, 9, 12])
    assert token_alignment.coalesce(starts, ends).tolist() == [0, 0, 1, 0, 0, 1]
    one, other = token_alignment.overlaps((starts[:3], ends[:3]), (starts[3:], ends[3:]))
    assert list(zip(one.tolist(), other.tolist())) == [(0, 0), (0, 1), (1, 1), (2, 2)]


def test_odd_rows_and_empty_tables(odd_docs, no_docs, files):
    got = scored(odd_docs.selectExpr("*", "1 AS block", "2 AS links", "3 AS n_a"), files)
    assert got.columns == token_alignment.SCORED and got.count() == odd_docs.count()
    assert scored(no_docs, files).count() == 0
    assert all(r["n_links"] == 0 and r["groups_sha256"] == "" for r in scored(odd_docs.where("doc_id IN (3, 4)"), files).collect())
