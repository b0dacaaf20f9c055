"""Word-by-word encoding against encoding whole texts."""

import numpy as np

from inspectra.llm.tokens import Encoder, default_tokenizer


class Counting:
    """Counts the words that reach the tokenizer's model."""

    def __init__(self, model):
        self.model, self.words = model, []

    def tokenize(self, word):
        self.words.append(word)
        return self.model.tokenize(word)


def test_capitals_and_marks_of_known_words_need_no_tokenizer():
    encode = Encoder(default_tokenizer())
    encode.model = counting = Counting(encode.tokenizer.model)
    text = "garden gardens"
    encode(text)
    assert sorted(counting.words) == ["garden", "gardens"]
    text = "Garden, GARDEN. gardens., Gardens garden"
    ids = np.frombuffer(encode(text), "<u4").tolist()
    assert len(counting.words) == 2
    assert ids == encode.tokenizer.encode(text, add_special_tokens=False).ids
