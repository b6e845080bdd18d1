import os
import random

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from jsonloom.llm import sentencepiece_viterbi as sv

ODD = [None, "", " ", "  a  b ", "naïve\n\n\tStraße 漢字 🙂 \x00", "<s> </s> <0x41>", "x" * 5000, "the " * 900, "\n"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_equal_the_library_search_over_the_same_scores(model):
    """The library runs its own Viterbi search once the pieces are marked as a unigram model."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    proto.trainer_spec.model_type = 1
    library, pieces = SentencePieceProcessor(model_proto=proto.SerializeToString()), sv.Pieces(model)
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice("theandino tiré.ß\n漢 ") for _ in range(rng.randrange(1, 60)))
        assert pieces.encode([text])[0].tolist() == library.encode(text), text


def test_a_long_word_is_committed_piece_by_piece(model):
    pieces = sv.Pieces(model)
    rng = random.Random(1)
    word = "".join(rng.choice("thean") for _ in range(3000))
    whole = pieces.search(word)
    best = {0: (0.0, ())}
    for j in range(1, 400):
        best[j] = max(((best[i][0] + pieces.found[word[i:j]][0], i) for i in range(max(0, j - 16), j) if word[i:j] in pieces.found))
    cut, at = [], 399
    while at:
        cut.append(pieces.found[word[best[at][1]:at]][1])
        at = best[at][1]
    assert pieces.search(word[:399]) == tuple(reversed(cut))
    assert pieces.spelling.decode(*pieces.encode([word, word])) == [word, word] and len(whole) < len(word)


def test_round_trip(spark, model):
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    pieces = sv.Pieces(model)
    rows = sv.decode(sv.encode(df, pieces), pieces).collect()
    assert {r.doc_id: r.decoded for r in rows} == dict(enumerate(ODD))
    assert sv.encode(df.limit(0), pieces).count() == 0
