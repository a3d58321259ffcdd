"""Piece segmentations against enumeration of all of them, and exact round trips."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm.jobs import document_pieces
from clickloom.llm.pieces import NBEST, Encoder, Vocabulary, decode, default_model, encode

SMALL = Vocabulary([b" ", b"a", b"b", b"ab", b" a", b" ab", b"ba", b"  ", "é".encode(), "éa".encode()], np.arange(300, 310), -np.array([2.0, 2.5, 2.6, 3.1, 3.3, 3.9, 4.2, 3.0, 5.0, 5.5]), np.arange(256), -12.0)


def enumerate_all(word, encoder):
    if not word:
        return [(0.0, ())]
    size = 1 if word[0] < 0x80 else 2 if word[0] < 0xE0 else 3 if word[0] < 0xF0 else 4
    heads = [(word[:k], (encoder.known[word[:k]][0],), encoder.known[word[:k]][1]) for k in range(1, len(word) + 1) if word[:k] in encoder.known]
    if word[:size] not in encoder.known:
        heads.append((word[:size], tuple(word[:size]), size * encoder.v.byte_score))
    return [(s + t, (*ids, *more)) for piece, ids, s in heads for t, more in enumerate_all(word[len(piece) :], encoder)]


def test_search_gives_all_segmentations_in_order():
    rng, encoder = random.Random(1), Encoder(SMALL, 5)
    for _ in range(200):
        word = "".join(rng.choice(["a", "b", " ", "é", "z"]) for _ in range(rng.randint(1, 8))).encode()
        want, got = enumerate_all(word, encoder), list(encoder.segmentations(word))
        assert sorted(ids for _, ids in want) == sorted(ids for _, ids in got)
        assert [s for s, _ in got] == pytest.approx(sorted((s for s, _ in want), reverse=True))
        best = encoder.best(np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)]))
        assert best[2][0] == pytest.approx(got[0][0])
        assert dict((ids, s) for s, ids in want)[tuple(best[0].tolist())] == pytest.approx(got[0][0])
        assert best[3][0] == pytest.approx(got[0][0] - got[1][0]) if len(got) > 1 else np.isinf(best[3][0])


def test_next_best_of_a_text_equal_enumeration():
    import pyarrow as pa

    rng, encoder = random.Random(2), Encoder(SMALL, 5)
    texts = ["".join(rng.choice("ab  é") for _ in range(rng.randint(1, 9))) for _ in range(80)]
    raw = [t.encode() for t in texts]
    rows = pa.record_batch({"text": texts})
    pieces, score, nbest = (x.to_pylist() for x in encoder.encode(rows, "text", np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])))
    for t, own, s, more in zip(raw, pieces, score, nbest):
        want = {ids: x for x, ids in enumerate_all(b" " + t, encoder)}
        assert [s, *(m["score"] for m in more)] == pytest.approx(sorted(want.values(), reverse=True)[:5])
        for m in more:
            ids = list(own)
            for c in sorted(m["changes"], key=lambda c: -c["start"]):
                ids[c["start"] : c["end"]] = c["pieces"]
            assert want[tuple(ids)] == pytest.approx(m["score"])


def test_round_trip(spark):
    texts = [None, "", " ", "  two  blanks ", "Hello world", "▁ mark ▁▁", "tab\tline\r\n", "日本語のテキスト😀", "no" * 30000, "é", "\x00\x7f", "word " * 20000, "<s> </s> <0x0A> <unk>"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, Pieces int")
    back = decode(encode(docs))
    assert back.where(~F.col("text").eqNullSafe(F.col("decoded"))).count() == 0
    assert back.where("doc_id = 0 and pieces is null or doc_id = 1 and size(pieces) = 0").count() == 2
    assert decode(encode(docs.limit(0))).count() == 0


def test_documents_come_with_several_segmentations(spark, tmp_path):
    spark.createDataFrame([(1, "several segmentations of one text"), (2, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    several, none = (r["scores"] for r in document_pieces(spark, str(tmp_path)).orderBy("doc_id").collect())
    assert len(several) == NBEST > 2 and several == sorted(several, reverse=True) and none == [0.0]


def test_known_pieces_of_the_default_model():
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    encoder = Encoder(Vocabulary.load(default_model()), 2)
    assert model.decode(list(next(encoder.segmentations(b" the house"))[1])) == "the house"
