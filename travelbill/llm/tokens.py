"""Token ids of whole texts, with the tokenizer asked once per distinct word.

The tokenizers of the public vocabularies never merge across the start of a
white-space run, so a text's ids are the ids of its words in a row. A slice of
texts is cut into words and numbered by Arrow, only its distinct words are
looked up or encoded, and the ids are gathered back in order. That gives the
ids of encoding each text whole, several times faster.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from travelbill.llm.common import worker_tables

# Most words a worker remembers, about 150 bytes each. A full table starts anew.
TABLE_WORDS = 1_500_000
# Text bytes handled at a time, which bounds the memory of a worker.
SLICE_BYTES = 20 << 20

# White space other than a blank or a line end, and what Python alone counts as
# white space: a text with any of these is encoded whole.
OTHER_SPACE = (
    r"[\t\r\x{0b}\x{0c}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# Byte-level vocabularies show each byte as one printable character: itself if it
# is printable, else the next character from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES_SHOWN = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_SHOWN)))}
_BLANK = chr(_BYTES_SHOWN[32])

_loaded: dict[tuple[str, bool, int], "WordTokenizer"] = {}
worker_tables.append(_loaded)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most`` bytes of text, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield start, stop
        start = stop


class WordTokenizer:
    """Encodes texts as ids. ``drops_spaces``: white space yields no ids."""

    def __init__(self, path: str, drops_spaces: bool, table_words: int = TABLE_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Added tokens count wherever they stand, so a text with one is encoded whole.
        added = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values() if t.content)
        self.added = re.compile(added or "(?!)", re.I)
        self.whole = f"{OTHER_SPACE}|(?i:{added})" if added else OTHER_SPACE
        self.merges = self.tokenizer.model
        self.drops_spaces = drops_spaces
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("H" if size <= 1 << 16 else "I")
        self.known: dict[str, bytes] = {}
        self.table_words = table_words

    def _encoded(self, word: str) -> bytes:
        letters = word[1:] if word[:1] == " " else word
        if letters.isalpha() and (letters.isascii() or not self.drops_spaces):
            # One piece for the merge rules: no need to look for more in it.
            if letters.isascii():
                piece = letters if self.drops_spaces or letters is word else _BLANK + letters
            else:
                piece = word.encode().decode("latin-1").translate(_BYTES_SHOWN)
            ids = [token.id for token in self.merges.tokenize(piece)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array(self.dtype.char, ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word that is not in the table yet."""
        known = self.known
        letters = word.rstrip(string.punctuation)
        if self.added.search(word):
            return array(self.dtype.char, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(letters) < len(word) and letters[-1:].isalpha():  # letters end where marks begin
            marks = word[len(letters) :]
            found = (known.get(letters) or self._word(letters)) + (known.get(marks) or self._word(marks))
        else:
            found = self._encoded(word)
        if len(word) <= 100:
            if len(known) >= self.table_words:
                known.clear()
            known[word] = found
        return found

    def _words(self, texts: pa.Array) -> pa.ListArray:
        mark = next(c for c in map(chr, range(0xFDD0, 0xFDF0)) if not pc.any(pc.match_substring(texts, c)).as_py())
        if self.drops_spaces:
            lower = pc.ascii_lower(texts)  # as the tokenizer would
            cut = pc.replace_substring(pc.replace_substring(lower, "\n", mark), " ", mark)
        elif pc.any(pc.match_substring_regex(texts, "[ \n][ \n]")).as_py():
            cut = pc.replace_substring_regex(texts, "([^ \n])([ \n])", rf"\1{mark}\2")
        else:
            cut = pc.replace_substring(pc.replace_substring(texts, " ", mark + " "), "\n", mark + "\n")
        return pc.split_pattern(pc.if_else(pc.match_substring_regex(texts, self.whole), texts, cut), mark)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by the end id, and where each
        text's ids stop. A null text counts as empty."""
        lists = self._words(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        known = self.known.get
        found = [known(word) or self._word(word) for word in coded.dictionary.to_pylist()]
        pool = np.frombuffer(b"".join(found), self.dtype)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        starts = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy(zero_copy_only=False)
        counts = sizes[codes]
        stops = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat((starts[codes] - stops[:-1]).astype(np.int32), counts)
        places += np.arange(stops[-1], dtype=np.int32)
        ids = pool[places]
        offsets = lists.offsets.to_numpy()
        ends = stops[offsets[1:] - offsets[0]]
        return np.insert(ids, ends, end), ends + np.arange(1, len(ends) + 1)


def worker_tokenizer(path: str, drops_spaces: bool, table_words: int = TABLE_WORDS) -> WordTokenizer:
    """The tokenizer of this Python worker, loaded once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = path, drops_spaces, table_words
    if key not in _loaded:
        _loaded[key] = WordTokenizer(*key)
    return _loaded[key]
