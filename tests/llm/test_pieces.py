import os

import numpy as np
import pyarrow as pa
import sentencepiece

from cardpulse.llm.pieces import MODEL_FILE, Sampler, Vocabulary, decode_pieces, encode_sampled
from tests.llm.documents import odd_documents, prose


def test_sampled_pieces_are_lossless_and_reproducible(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    vocabulary = Vocabulary.load(path)
    texts = [None, "", "  two  spaces ", "mark ▁ and 漢字 é\n\t", "x" * 500, prose(1, 20_000), "the same text", "the same text"]
    docs = odd_documents(spark, texts)
    encoded = encode_sampled(docs, vocabulary)
    rows = decode_pieces(encoded, vocabulary).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row.decoded == (row.text or "") == model.decode(list(row.pieces))
    pieces = {r.doc_id: list(r.pieces) for r in rows}
    again = encode_sampled(docs.repartition(5), vocabulary).collect()
    assert all(pieces[r.doc_id] == list(r.pieces) for r in again)
    other = encode_sampled(docs, vocabulary, seed=1).filter("doc_id = 5").first()
    assert list(other.pieces) != pieces[5]
    assert encode_sampled(docs.limit(0), vocabulary).count() == 0


def test_long_runs_without_spaces_are_not_cut():
    # A made-up vocabulary of one character, a pair of it, and the bytes.
    names = [b" ", "漢".encode(), "漢漢".encode(), *[bytes([b]) for b in range(256)]]
    vocabulary = Vocabulary(
        np.frombuffer(b"".join(names), np.uint8), np.cumsum([0, *map(len, names)]),
        np.array([0.1, 1e-9, 0.1] + [0.0] * 256), np.arange(3, 259, dtype=np.int32),
    )
    pieces, _ = Sampler(vocabulary, 1.0).sample(pa.array(["漢" * 2000]), np.array([1]))
    assert pieces.tolist() == [0] + [2] * 1000
