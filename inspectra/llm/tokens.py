"""Token ids of texts, by a tokenizer file that every worker can read."""

from __future__ import annotations

import os
import struct
from functools import lru_cache

#: Words whose ids a worker remembers: those met since the last turnover, and as many from before.
REMEMBERED = 250_000
#: Words that show whether a tokenizer treats words and marks after them one by one.
SAMPLES = ("the", "tokenizer", "qxzvw", "grün", "ñandú", "élève")
#: Words of letters below this need no Unicode normalisation.
LATIN_END = "\u0250"
#: How to write a few ids, by their number.
FORMATS = [struct.Struct(f"<{n}I") for n in range(16)]


def byte_letters() -> str:
    """The character that byte-level vocabularies write for each byte: itself if it prints, else the next from 256 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in prints else next(others)) for b in range(256))


BYTE_LETTERS = byte_letters()


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers; for a few ids much faster than by way of an array."""
    return FORMATS[len(ids)].pack(*ids) if len(ids) < len(FORMATS) else struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts word by word and remembers the ids of words.

    For tokenizers that never join characters across white space, as those do
    that drop it.  The ids equal those of encoding the whole text at once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.ids: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.simple = all(self._of_model(w) == encode(w) == encode(w.upper()) and encode(w + ".,") == encode(w) + encode(".,")
                          for w in SAMPLES)

    def _of_model(self, word: str) -> list[int]:
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [t.id for t in self.model.tokenize(letters)]

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        if new := set(words).difference(self.ids):
            self._learn(new)
        found = b"".join(map(self.ids.__getitem__, words))
        if len(self.ids) > REMEMBERED:
            self.ids, self.before = {}, self.ids
        return found

    def _learn(self, new: set[str]) -> None:
        hard = []
        ids, before, tokenize, simple = self.ids, self.before, self.model.tokenize, self.simple
        for word in new:
            if (known := before.get(word)) is None and simple:
                core = word.rstrip(".,")
                low = core.lower()
                if low.isalpha() and ((ascii := low.isascii()) or max(low) < LATIN_END):
                    # Most new words: the whole way through the tokenizer takes three times as long.
                    # Those that differ from a known word only in capitals or marks need no tokenizer at all.
                    if low == word or (known := ids.get(low) or before.get(low)) is None:
                        known = packed([t.id for t in tokenize(low)] if ascii else self._of_model(low))
                        ids[low] = known
                    if core != word:
                        known += self._marks(word[len(core):])
            if known is None:
                hard.append(word)
            else:
                ids[word] = known
        for word, encoded in zip(hard, self.tokenizer.encode_batch_fast(hard, add_special_tokens=False)):
            ids[word] = packed(encoded.ids)

    @lru_cache(maxsize=64)
    def _marks(self, marks: str) -> bytes:
        return packed(self.tokenizer.encode(marks, add_special_tokens=False).ids)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)
