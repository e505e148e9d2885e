"""Fast encoding of many texts with a public tokenizer file.

Most words of a corpus repeat, so a worker encodes each distinct word once and puts texts together
from remembered ids. Texts are cut only in front of a space or line break that follows another
character than white space. No token of the supported tokenizers spans such a place, so the pieces'
ids, joined, are those of the whole text. Where each blank stands alone, a plain split finds these places.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np

from encore.llm.words import kept_for_stage

CUT = re.compile(r"(?<=\S)(?=[ \n])")
IRREGULAR_BLANKS = re.compile(r"[ \n][ \n]|[^\S \n]")
# A plain word behind at most one blank, then closing punctuation. Tokenizers split in front of the
# punctuation and behind a line break; these letters are in composed form, so normalization leaves them
# alone. An apostrophe may belong to the word's ending and is no such punctuation.
PLAIN = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    """
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(moved)}


class WordIds:
    """The ids that ``find`` gives for words, remembered for about ``size`` words.

    Two generations keep the words in use: when the recent one is full it becomes the older one, from
    which words that occur again return.
    """

    def __init__(self, find: Callable[[str], bytes], size: int) -> None:
        self.find = find
        self.half = size // 2
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def of(self, word: str) -> bytes:
        ids = self.recent.get(word)
        if ids is None:
            ids = self.older.get(word)
            if ids is None:
                ids = self.find(word)
            if len(word) <= 64:
                if len(self.recent) >= self.half:
                    self.older, self.recent = self.recent, {}
                self.recent[word] = ids
        return ids

    def of_all(self, words: list[str]) -> list[bytes]:
        found = [*map(self.recent.get, words)]
        if None in found:
            found = [self.of(w) if f is None else f for w, f in zip(words, found)]
        return found


class TextEncoder:
    """Encodes texts to ids, packed as little-endian unsigned integers of ``dtype``.

    ``lower_case`` and ``drops_blanks`` say how the tokenizer treats capitals and white space; both are
    read from its own output. At most about ``max_cached`` words are remembered.
    """

    def __init__(self, path: str, dtype: str = "<u4", max_cached: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.dtype = np.dtype(dtype)
        self.letters = byte_letters()
        self.space = self.letters[ord(" ")]
        self.drops_blanks = not self.whole(" ")
        self.lower_case = self.whole("A") == self.whole("a")
        self.pieces = WordIds(self.piece, max_cached if self.drops_blanks else max_cached // 5)
        self.after_blank = WordIds(self.following, max_cached * 4 // 5)

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=self.dtype).tobytes()

    def piece(self, text: str) -> bytes:
        """Ids of one piece. A plain word goes straight to the vocabulary's merges."""
        m = PLAIN.fullmatch(text)
        if not m:
            return self.pack(self.whole(text))
        blank, word, marks = m.groups()
        if blank == "\n":
            return self.pieces.of(blank) + self.pieces.of(word + marks)
        if marks:
            return (self.after_blank if blank else self.pieces).of(word) + self.pieces.of(marks)
        return self.word(blank, word)

    def word(self, blank: str, letters: str) -> bytes:
        """Ids of a plain word behind a space or nothing."""
        if self.lower_case:
            letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.letters)
        if blank and not self.drops_blanks:
            letters = self.space + letters
        return self.pack([t.id for t in self.model.tokenize(letters)])

    def following(self, text: str) -> bytes:
        """Ids of a piece after a single blank: a line break that it begins with, or else a space."""
        if text.isascii() and text.isalpha():
            return self.word(" ", text)
        return self.piece(text if text.startswith("\n") else " " + text)

    def encode(self, text: str) -> bytes:
        if self.drops_blanks:
            found = self.pieces.of_all(text.replace("\n", " ").split(" "))
        elif IRREGULAR_BLANKS.search(text):
            found = self.pieces.of_all(CUT.split(text))
        else:
            first, *pieces = text.replace("\n", " \n").split(" ")
            found = [self.pieces.of(first), *self.after_blank.of_all(pieces)]
        return b"".join(found)


def text_encoder(path: str, dtype: str = "<u4") -> TextEncoder:
    """The encoder of this Python process, so that a stage's later tasks find the words of earlier ones."""
    return kept_for_stage((path, dtype), lambda: TextEncoder(path, dtype))


def vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True)
