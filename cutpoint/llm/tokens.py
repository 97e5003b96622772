"""Token ids of whole texts, as bytes, with every distinct word encoded once.

Tokenizers that drop white space and split at it give a text the ids of its
words one after another.  Most words of a corpus repeat, so looking them up
costs a fraction of running the tokenizer over every text again.
"""

from __future__ import annotations

import functools
import struct

from tokenizers import Tokenizer

#: Punctuation that ends words; a tokenizer that splits words from it gives the two parts their own ids.
_TAIL = ".,!?"
_PROBES = ("Ab cd, ef!\ngh  ij", " xy?!zw.\n", "Éa, ß don't (no) 12", "one.two ...")


#: Letters below this one (Latin) are normalised each on its own; others may join with their neighbours.
_SINGLE = "\u0250"
#: Stands for a letter that normalises to more than letters, which the splitter would part.
_MARKED = "\0"


class _Pieces(dict):
    """What the tokenizer's normaliser and splitter turn each letter into, asked for once per letter."""

    def __init__(self, normalizer, splitter):
        super().__init__()
        self.normalizer, self.splitter = normalizer, splitter

    def __missing__(self, code: int) -> str:
        normal = self.normalizer.normalize_str(chr(code)) if self.normalizer else chr(code)
        self[code] = piece = "".join(p for p, _ in self.splitter.pre_tokenize_str(normal)) if normal.isalpha() else _MARKED
        return piece


class TokenEncoder(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers; ``encode`` does whole texts.

    At most ``max_words`` words are remembered.  A tokenizer for which words do
    not stand alone (one that keeps spaces, say) encodes each text in one go.
    """

    def __init__(self, tokenizer_path: str, max_words: int = 1_000_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.max_words = max_words
        self.pieces = _Pieces(self.tokenizer.normalizer, self.tokenizer.pre_tokenizer) if self.tokenizer.pre_tokenizer else None
        self.by_letter = False
        self.marked: set[str] = set()  # words of letters of which some normalise to a letter and a mark
        self.by_word = all(self._whole(p) == b"".join(self._whole(w) for w in p.replace("\n", " ").split(" ")) for p in _PROBES)
        self.by_letter = self.by_word and self.pieces is not None and all(
            self._letters(w) == self._whole(w) and self._whole(w + ".,") == self._whole(w) + self._whole(".,") for w in ("Abc", "Éaß", "xyz")
        )

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _letters(self, word: str) -> bytes | None:
        """Ids of a word that is letters alone, also once normalised: some letters turn into a letter and a mark, which are split."""
        if not word.isalpha():
            return None
        normal = word
        if max(word) >= _SINGLE and self.tokenizer.normalizer:
            normal = self.tokenizer.normalizer.normalize_str(word)
            if not normal.isalpha():
                return None
        pieces = normal.translate(self.pieces)
        if _MARKED in pieces:
            return None
        ids = [t.id for t in self.model.tokenize(pieces)]
        return struct.pack(f"<{len(ids)}I", *ids)

    @functools.cached_property
    def model(self):
        return self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.max_words:
            self.clear()
            self.marked.clear()
        stem = word.rstrip(_TAIL) if self.by_letter else ""
        if len(stem) < len(word) and stem.isalpha():
            ids = self[stem] + self[word[len(stem) :]]
            if stem in self.marked:
                ids = self._whole(word)
        else:
            ids = self._letters(stem)
            if ids is None:
                ids = self._whole(word)
                if word.isalpha():
                    self.marked.add(word)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, without special tokens; a missing text has none."""
        if not text:
            return b""
        if not self.by_word:
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=1)
def encoder(tokenizer_path: str) -> TokenEncoder:
    """The encoder of this worker process, kept between its tasks."""
    return TokenEncoder(tokenizer_path)
