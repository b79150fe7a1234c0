"""Token ids of texts do not depend on the texts encoded beside them."""

import random

import pyarrow as pa
from tokenizers import Tokenizer

from shopstream.llm.bpe import encoder_definition, encoder_of, vocabulary_path


def test_texts_that_end_in_capitals():
    path = vocabulary_path("word_bpe_49k.json")
    library, encoder, pick = Tokenizer.from_file(path), encoder_of(encoder_definition(path)), random.Random(1)
    ends = ["Vitamin K", "É", "ÇA", "x Ü", "", "한국", "̈a", "é", "A", "ŁA", "中文", "Z̀"]
    texts = [pick.choice(["", "One ", "日 "]) + pick.choice(ends) for _ in range(2000)]
    ids, counts = encoder.encode_texts(pa.array(texts))
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert counts.tolist() == [len(e.ids) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e.ids]
