"""Encode texts with a tokenizer file, word by word, keeping the ids of words seen before.

Vocabularies of this kind never merge across the end of a run of letters or the start of
a run of white space, so a text may be cut there and the parts encoded on their own.
Natural text repeats its words, and a lookup costs far less than encoding. A plain word is
a single piece for the tokenizer's model and goes there directly.
"""

from __future__ import annotations

import functools
import re
import struct

from tokenizers import Tokenizer, models, pre_tokenizers

#: Unicode's White_Space characters.
BLANKS = r"\t-\r \x85\xa0  -     　"
LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
#: Letters before a character that cannot combine with them; one line break; anything else up to a blank.
WORDS = re.compile(f" ?[{LETTERS}]++(?![^\0-\x7f])|\n(?=[^{BLANKS}])|[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")
#: The same for tokenizers that drop white space.
SOLID_WORDS = re.compile(f"[{LETTERS}]++(?![^\0-\x7f])|[^{BLANKS}]+")
MOST_WORDS = 600_000


class WordEncoder(dict):
    """Maps a word with its leading white space to its ids as little-endian 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.direct = isinstance(self.model, models.BPE) and _byte_level(tokenizer)
        #: Such tokenizers drop white space and case.
        self.folds = tokenizer.normalizer is not None
        mapped = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: mapped.pre_tokenize_str(chr(c))[0][0] for c in (32, *range(128, 256))}

    def __missing__(self, word: str) -> bytes:
        if self.direct and word[-1] <= "\xff" and (word.isalpha() or word[0] == " " and word[1:].isalpha()) and (word.isascii() or max(word) <= "\xff"):
            piece = word.lower() if self.folds else word
            # Plain letters stand for themselves.
            tokens = self.model.tokenize(piece if piece.isascii() and piece[0] != " " else piece.translate(self.letters))
            ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null text."""
        text = text or ""
        if not self.folds:
            return b"".join(map(self.__getitem__, WORDS.findall(text)))
        if _latin(text):
            text = text.lower()
        return b"".join(map(self.__getitem__, SOLID_WORDS.findall(text)))


def _latin(text: str) -> bool:
    """Whether all characters are Latin-1, where lower-casing never depends on the neighbours."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _byte_level(tokenizer: Tokenizer) -> bool:
    """Whether a plain word reaches the model as one piece of mapped bytes."""
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str("ab")
    return [p[0] for p in pieces] == ["ab"] and tokenizer.pre_tokenizer.pre_tokenize_str("\xe9")[0][0] == "\xc3\xa9"


@functools.cache
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, one per Python process."""
    return WordEncoder(Tokenizer.from_file(path))
