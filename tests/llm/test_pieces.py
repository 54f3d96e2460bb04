import os
import re

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from refundline.llm import pieces

MODEL = pieces.read_model()
CODER = pieces.PieceModel(MODEL)
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)


def ids_of(coder, text):
    (words,) = coder.encode([text])
    return [i for w in words for i in coder.known[w]]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" aeinrst▁\n<>0"), st.characters(codec="utf-8")), max_size=60))
def test_ids_equal_the_library_s(text):
    assert ids_of(CODER, text) == LIBRARY.encode(text)


def test_scores_add_up_in_a_unigram_model():
    coder = pieces.PieceModel(MODEL, merges=False)
    word = "▁restest"
    def best(end):
        if not end:
            return 0.0
        return max(best(i) + coder.scores[word[i:end]] for i in range(end) if word[i:end] in coder.scores)
    ids = dict(coder.encode_sorted([word]))[word]
    assert sum(coder.scores[coder.texts[i]] for i in ids) == best(len(word))
    assert "".join(coder.texts[i] for i in ids) == word


def test_whole_texts_come_back(spark, documents, words):
    texts = [None, "", " ", "a" * 30_000, words(20_000, 1), "ü\0😀 \n\n  x", "ü\0😀 \n\n  x"]
    encoded = pieces.encode_texts(documents((i, t, None) for i, t in enumerate(texts)), MODEL)
    back = pieces.decode_ids(encoded, MODEL, text_col="back").collect()
    assert {r["doc_id"]: r["back"] for r in back} == {i: t or "" for i, t in enumerate(texts)}
    assert pieces.encode_texts(documents([]), MODEL).count() == 0


def test_vocabulary_folder_is_a_parameter():
    assert pieces.read_model(os.environ["TOKENIZER_DIR"]) == MODEL
    assert re.match(r".*\.model$", pieces.VOCABULARY)
