"""Fast whole-text encoding with a tokenizer file.

The tokenizer files used here never let a piece span the end of a word, and
running text repeats its words.  ``WordEncoder`` therefore cuts a batch of texts
into words, has each distinct word encoded once, and puts the ids of the texts
together with numpy.  ``Encoder`` does so for files of the tokenizers library.
"""

from __future__ import annotations

import functools
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words whose ids one process remembers before it starts anew.
MOST_KNOWN = 300_000
#: Separators that Arrow takes for white space and tokenizers take for signs.
CONTROL = "[\x1c-\x1f]"

#: Signs before which a word ends without white space; cutting there too leaves far fewer distinct words.
SIGNS = "[.,!?]"
#: Words that show whether a tokenizer treats words of letters as ``Encoder`` expects.
PROBES = ["a", "Word", "STRASSE", "Straße", "naïveté", "ΟΔΟΣ", "Привет", "unbelievably"]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions starts[i], starts[i] + 1, ... for lengths[i] steps, one run after the other."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(int(lengths.sum()))


class WordEncoder:
    """Encodes batches of texts; subclasses say what a word is and which ids it has."""

    kind: np.dtype

    def forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids = np.empty(0, self.kind)
        self.starts = np.zeros(1, np.int64)

    def cut(self, texts: pa.Array) -> pa.ListArray | None:
        """The words of each text, or None if some text can't be cut safely."""
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has."""
        raise NotImplementedError

    def encode_text(self, text: str) -> np.ndarray:
        """Ids of a text that can't be cut."""
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch, and len(texts) + 1 positions where the texts begin and end; null is empty."""
        texts = pc.fill_null(texts, "")
        cut = self.cut(texts)
        if cut is None:
            each = [self.encode_text(text) for text in texts.to_pylist()]
            return np.concatenate([np.empty(0, self.kind), *each]), np.cumsum([0, *map(len, each)])
        if len(self.known) > MOST_KNOWN:
            self.forget()
        words = cut.flatten().dictionary_encode()
        found = pc.index_in(words.dictionary, value_set=self.known)
        of_word = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        if found.null_count:
            new = words.dictionary.filter(found.is_null())
            of_word[of_word < 0] = np.arange(len(self.known), len(self.known) + len(new))
            ids, counts = self.encode_words(new.to_pylist())
            self.known = pa.concat_arrays([self.known, new])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids])
        at = of_word[words.indices.to_numpy()]
        lengths = self.starts[at + 1] - self.starts[at]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        offsets = cut.offsets.to_numpy().astype(np.int64)
        return self.ids[ragged(self.starts[at], lengths)], upto[offsets - offsets[0]]


class Encoder(WordEncoder):
    """Encodes texts to little-endian unsigned ids of 2 bytes, or 4 for a large vocabulary.

    Words made of common letters alone go straight to the tokenizer's model, with each
    letter written as the tokenizer normalises it.  A letter that becomes more than
    letters, such as a dotted capital I, is not common: its mark would join a sign after it.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        self.letters = self._letters()
        common = "".join(map(chr, self.letters)) or "a"
        self.common_word = re.compile(f"[{common}]+").fullmatch
        self.sign_after_letter = f"([{common}])({SIGNS})"
        if any(self._model_ids(word) != self.tokenizer.encode(word, add_special_tokens=False).ids for word in PROBES):
            self.common_word = re.compile("(?!)").fullmatch
        self.forget()

    def _letters(self) -> dict[int, str]:
        """Latin, Greek and Cyrillic letters that stay letters, as the tokenizer's model reads them."""
        normal, pieces = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        written = {c: normal.normalize_str(chr(c)) if normal else chr(c) for c in range(0x41, 0x530) if chr(c).isalpha()}
        return {c: "".join(piece for piece, _ in pieces.pre_tokenize_str(x)) if pieces else x for c, x in written.items() if x.isalpha()}

    def _model_ids(self, word: str) -> list[int]:
        return [piece.id for piece in self.tokenizer.model.tokenize(word.translate(self.letters))]

    def cut(self, texts: pa.Array) -> pa.ListArray | None:
        if pc.any(pc.match_substring_regex(texts, CONTROL)).as_py():
            return None
        return pc.utf8_split_whitespace(pc.replace_substring_regex(texts, self.sign_after_letter, r"\1 \2"))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        model, letters = self.tokenizer.model, self.letters
        ids = [[piece.id for piece in model.tokenize(word.translate(letters))] if self.common_word(word) else None for word in words]
        others = [at for at, found in enumerate(ids) if found is None]
        if others:
            found = self.tokenizer.encode([words[at] for at in others], is_pretokenized=True, add_special_tokens=False)
            ends = np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(others))).tolist()
            all_ids = found.ids
            for at, a, b in zip(others, [0, *ends], ends):
                ids[at] = all_ids[a:b]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(itertools.chain.from_iterable(ids), self.kind, int(counts.sum())), counts

    def encode_text(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind)


@functools.cache
def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    return Encoder(path)


def word_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
