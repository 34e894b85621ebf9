"""SentencePiece encoding and decoding as shortest paths through a transducer.

Compiling a model gives a weighted transducer over characters: the normaliser
rewrites white space, every piece is a path that writes its id, and a character
that no piece covers writes its bytes at a high price.  A word is composed with
it position by position, and the cheapest path (the tropical semiring's sum of
products) gives the ids.

For models trained by byte-pair merges a state also remembers the last piece,
and two pieces may follow each other only if merging their characters would
stop exactly there.  A sequence whose neighbours all pass is the one that the
merges produce, so the path found equals the library's encoding.  For unigram
models a piece costs its negative score, so the cheapest path is the likeliest.

Merges also cut every beginning of a word in one way only, so a position needs
to remember a single last piece.  That lets numpy compose and relax all words of
a batch together, one character further at each step.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from loanmart.llm.batches import portions
from loanmart.llm.wordpieces import WordEncoder

SPACE = "▁"
#: Stands between words while a batch is cut; texts that hold it aren't cut.
CUT = "\x00"
#: Price of a character written as bytes where merges made the model; every piece costs 1.
BYTES = 1000
#: How much dearer than the dearest piece a character written as bytes is in a unigram model.
UNCOVERED = 10
#: Longer words are taken one by one: a batch takes as many steps as its longest word has characters.
LONG_WORD = 500
#: Stands for a character written as bytes, and for the beginning of a word, among piece ids.
NO_PIECE = -1
NORMAL, UNUSED, BYTE = 1, 5, 6
UNIGRAM, MERGES = 1, 2


class PieceEncoder(WordEncoder):
    """A compiled model.  Models with character rewriting rules or without byte pieces are refused."""

    kind = np.dtype("<u4")

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(SentencePieceProcessor(model_file=path).serialized_model_proto())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not model.trainer_spec.byte_fallback:
            raise ValueError("only models with the identity normaliser and byte fallback can be compiled")
        if model.trainer_spec.model_type not in (UNIGRAM, MERGES):
            raise ValueError("only unigram models and models trained by merges can be compiled")
        self.merges = model.trainer_spec.model_type == MERGES
        self.prefix = " " if rules.add_dummy_prefix else ""
        self.pieces = [x.piece.replace(SPACE, " ") if x.type in (NORMAL, UNUSED) else "" for x in model.pieces]
        self.bytes = {int(x.piece[3:5], 16): k for k, x in enumerate(model.pieces) if x.type == BYTE}
        self.byte_of = {k: bytes([value]) for value, k in self.bytes.items()}
        self.id_of = {x: k for k, x in enumerate(self.pieces) if x}
        number = dict(self.id_of)
        # Pieces in the order in which merges prefer them; characters come before all merges.
        self.score = {x: model.pieces[k].score for x, k in self.id_of.items()}
        self.longest = max(map(len, self.id_of))
        self.bytes_price: float = BYTES
        if not self.merges:
            self.id_of = {x: k for x, k in self.id_of.items() if model.pieces[k].type == NORMAL}
            self.bytes_price = UNCOVERED - min(self.score[x] for x in self.id_of)
        self.halves: dict[str, tuple[str, str]] = {}
        if self.merges:
            for piece in [x for x in self.id_of if len(x) > 1]:
                parts = self._merged(piece, 2)
                if len(parts) == 2 and "".join(parts) == piece and self._merged(piece, 1) == [piece]:
                    self.halves[piece] = (parts[0], parts[1])
            self.id_of = {x: k for x, k in self.id_of.items() if len(x) == 1 or x in self.halves}
        # What a path may have read inside a piece: the transducer's states between positions.
        self.begun = {x[:k] for x in self.id_of for k in range(1, len(x))}
        self.follows: dict[tuple[str, str], bool] = {}
        if self.merges:
            self._compile(number)
        crossing = any(a != " " and b == " " for x in self.id_of for a, b in zip(x, x[1:]))
        self.word_end = None if crossing else r"([^ ])( )"
        mixed = any(a.isalpha() and b in ".,!?" for x in self.id_of for a, b in zip(x, x[1:]))
        self.sign_after = None if mixed or crossing else r"(\p{L})([.,!?])"
        self.forget()

    def _compile(self, number: dict[str, int]) -> None:
        """Lay the transducer and the merges out as arrays; ``number`` holds the id of every piece."""
        size = len(self.pieces)
        states = {x: k for k, x in enumerate(["", *sorted(self.begun | self.id_of.keys())])}
        letters = sorted({x[-1] for x in states if x})
        # Code 0 is any character that no piece holds.
        self.code_of = np.zeros(0x110000, np.int32)
        self.code_of[[ord(x) for x in letters]] = np.arange(1, len(letters) + 1)
        self.codes = len(letters) + 1
        arcs = [states[x[:-1]] * self.codes + int(self.code_of[ord(x[-1])]) for x in states if x]
        self.arcs, self.arc_ends = pd.Index(arcs), np.arange(1, len(states))
        self.written = np.array([self.id_of.get(x, NO_PIECE) for x in states], np.int64)
        self.scores = np.zeros(size)
        self.left_half, self.right_half = np.full(size, NO_PIECE), np.full(size, NO_PIECE)
        for piece, k in number.items():
            self.scores[k] = self.score[piece]
            if piece in self.halves:
                self.left_half[k], self.right_half[k] = (number[x] for x in self.halves[piece])
        joined = {
            number[x[:k]] * size + number[x[k:]]: self.score[x]
            for x in number for k in range(1, len(x)) if x[:k] in number and x[k:] in number
        }
        self.joined, self.joined_scores = pd.Index(list(joined)), np.array([*joined.values(), -np.inf])
        self.byte_ids = np.array([self.bytes[x] for x in range(256)])

    def _merged(self, text: str, until: int) -> list[str]:
        """Merge neighbours, the best-scored and leftmost first, until ``until`` parts are left."""
        parts = list(text)
        while len(parts) > until:
            found = [(-self.score[x], k) for k in range(len(parts) - 1) if (x := parts[k] + parts[k + 1]) in self.score]
            if not found:
                break
            at = min(found)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces together would leave exactly these two.

        Takes the later merge of the two pieces back, again and again, and looks
        whether the parts at the border would have merged with each other before it.
        """
        known = self.follows.get((left, right))
        if known is not None:
            return known
        a, b, before, first = left, right, float("-inf"), True
        allowed = True
        while True:
            score = self.score.get(a + b)
            if score is not None and (score > before or (first and score == before)):
                allowed = False
                break
            halves = self.halves.get(a), self.halves.get(b)
            if not any(halves):
                break
            undo_right = not halves[0] or (halves[1] is not None and self.score[b] <= self.score[a])
            before, first = (self.score[b], True) if undo_right else (self.score[a], False)
            a, b = (a, halves[1][0]) if undo_right else (halves[0][1], b)
        if len(self.follows) > 500_000:
            self.follows.clear()
        self.follows[left, right] = allowed
        return allowed

    def may_follow_each(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``may_follow`` for many pairs of piece ids; what is no piece may stand beside anything."""
        allowed = np.ones(len(left), bool)
        pair = np.flatnonzero((left != NO_PIECE) & (right != NO_PIECE))
        a, b = left[pair], right[pair]
        before, first = np.full(len(pair), -np.inf), np.ones(len(pair), bool)
        while len(pair):
            at = self.joined.get_indexer(a * len(self.pieces) + b)
            score = self.joined_scores[at]
            merged = (at >= 0) & ((score > before) | (first & (score == before)))
            allowed[pair[merged]] = False
            split_a, split_b = self.left_half[a] != NO_PIECE, self.left_half[b] != NO_PIECE
            on = np.flatnonzero(~merged & (split_a | split_b))
            pair, a, b, split_a, split_b = pair[on], a[on], b[on], split_a[on], split_b[on]
            first = ~split_a | (split_b & (self.scores[b] <= self.scores[a]))
            before = np.where(first, self.scores[b], self.scores[a])
            a, b = np.where(first, a, self.right_half[a]), np.where(first, self.left_half[b], b)
        return allowed

    def _arcs_through(self, codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, stop, piece id) of every piece and every uncovered character in the joined words."""
        start = np.flatnonzero(inside)
        state, found = np.zeros(len(start), np.int64), []
        for length in range(1, self.longest + 1):
            arc = self.arcs.get_indexer(state * self.codes + codes[start + length - 1])
            if length == 1:
                single = np.where(arc >= 0, self.written[self.arc_ends[arc]], NO_PIECE)
                bare = start[single == NO_PIECE]
                found.append((bare, bare + 1, np.full(len(bare), NO_PIECE)))
            start, state = start[arc >= 0], self.arc_ends[arc[arc >= 0]]
            piece = self.written[state]
            whole = piece != NO_PIECE
            found.append((start[whole], start[whole] + length, piece[whole]))
        start, stop, piece = (np.concatenate(x) for x in zip(*found))
        return start, stop, piece

    def shortest_paths(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids on the cheapest paths through all ``words``, and how many each word has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # Every word is followed by a sign of its own, which no piece may cross.
        letters = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
        ends = np.cumsum(lengths + 1) - 1
        inside = np.ones(len(letters), bool)
        inside[ends] = False
        codes = np.where(inside, self.code_of[letters], 0)
        start, stop, piece = self._arcs_through(codes, inside)
        depth = (np.arange(len(letters)) - np.repeat(ends - lengths, lengths + 1))[stop]
        order = np.argsort(depth.astype(np.uint16), kind="stable")
        start, stop, piece = start[order], stop[order], piece[order]
        steps = np.cumsum(np.bincount(depth, minlength=1))
        last, came_from, paid = np.full(len(letters), NO_PIECE), np.zeros(len(letters), np.int64), np.zeros(len(letters), np.int64)
        for a, b in zip(steps, steps[1:]):
            ways = a + np.flatnonzero(self.may_follow_each(last[start[a:b]], piece[a:b]))
            price = paid[start[ways]] + np.where(piece[ways] == NO_PIECE, BYTES, 1)
            # Of several ways to one place the cheapest is written last and stays.
            dear_first = np.argsort(-price, kind="stable")
            ways, price = ways[dear_first], price[dear_first]
            last[stop[ways]], came_from[stop[ways]], paid[stop[ways]] = piece[ways], start[ways], price
        on_path = np.zeros(len(letters), bool)
        at, first = ends[lengths > 0], (ends - lengths)[lengths > 0]
        while len(at):
            on_path[at] = True
            at = came_from[at]
            at, first = at[at > first], first[at > first]
        stops = np.flatnonzero(on_path)
        return self._ids(last[stops], letters[stops - 1], np.searchsorted(stops, ends, "right"))

    def _ids(self, pieces: np.ndarray, letters: np.ndarray, upto: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the bytes of uncovered ``letters`` in their places; ``upto`` says where each word's pieces end."""
        bare = pieces == NO_PIECE
        sizes = np.where(bare, 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF), 1)
        ids, as_bytes = np.repeat(pieces, sizes), np.repeat(bare, sizes)
        text = letters[bare].tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
        ids[as_bytes] = self.byte_ids[np.frombuffer(text, np.uint8)]
        return ids.astype(self.kind), np.diff(np.concatenate([[0], np.cumsum(sizes)])[upto], prepend=0)

    def shortest_path(self, word: str) -> list[int]:
        """Ids on the cheapest path that reads ``word``."""
        if self.merges and word in self.id_of:  # No path is shorter than one piece.
            return [self.id_of[word]]
        # Per position: last piece -> (price, position and piece before it).
        reached: list[dict[str, tuple]] = [{} for _ in range(len(word) + 1)]
        reached[0][""] = (0, 0, "")
        for at, states in enumerate(reached[:-1]):
            for stop in range(at + 1, min(at + self.longest, len(word)) + 1):
                piece = word[at:stop]
                price = 1 if self.merges else -self.score.get(piece, 0)
                if piece not in self.id_of:
                    if stop > at + 1:
                        if piece in self.begun:
                            continue
                        break
                    price = self.bytes_price
                there = reached[stop]
                for last, (paid, _, _) in states.items():
                    if piece not in there or paid + price < there[piece][0]:
                        if not self.merges or not last or self.may_follow(last, piece):
                            there[piece] = (paid + price, at, last)
                if piece not in self.begun:
                    break
        at, piece = len(word), min(reached[-1], key=lambda x: reached[-1][x][0], default="")
        found: list[int] = []
        while at:
            if piece in self.id_of:
                found.append(self.id_of[piece])
            else:
                found.extend(self.bytes[x] for x in reversed(piece.encode("utf-8", "surrogatepass")))
            _, at, piece = reached[at][piece]
        return found[::-1]

    def cut(self, texts: pa.Array) -> pa.ListArray | None:
        if self.word_end is None or pc.any(pc.match_substring(texts, CUT)).as_py():
            return None
        texts = pc.replace_substring(texts, SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(self.prefix, texts, ""))
        for border in (self.word_end, self.sign_after):
            if border:
                texts = pc.replace_substring_regex(texts, border, rf"\1{CUT}\2")
        return pc.split_pattern(texts, CUT)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        alone = np.array([not self.merges or len(word) > LONG_WORD for word in words], bool)
        paths = [np.array(self.shortest_path(words[k]), self.kind) for k in np.flatnonzero(alone)]
        counts = np.zeros(len(words), np.int64)
        counts[alone] = list(map(len, paths))
        together = np.empty(0, self.kind)
        if not alone.all():
            together, counts[~alone] = self.shortest_paths([word for word in words if len(word) <= LONG_WORD])
        from_alone = np.repeat(alone, counts)
        ids = np.empty(len(from_alone), self.kind)
        ids[~from_alone], ids[from_alone] = together, np.concatenate([np.empty(0, self.kind), *paths])
        return ids, counts

    def encode_text(self, text: str) -> np.ndarray:
        return np.array(self.shortest_path(self.prefix + text.replace(SPACE, " ")) if text else [], self.kind)

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; ids of control pieces write nothing, broken bytes a replacement sign."""
        pieces = self.pieces
        if not self.byte_of.keys().isdisjoint(ids):
            text = b"".join(self.byte_of.get(x) or pieces[x].encode() for x in ids).decode("utf-8", "replace")
        else:
            text = "".join(map(pieces.__getitem__, ids))
        return text.removeprefix(self.prefix)


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    """This process's encoder for a model file."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, piece_ids) for every whole text; null and empty texts have no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = piece_encoder(model)
        for batch in portions(batches):
            ids, ends = tool.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "piece_ids"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text").mapInArrow(encode, "doc_id long, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``, what ``piece_ids`` stand for, to (doc_id, piece_ids); null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = piece_encoder(model)
        for batch in portions(batches, 200):
            texts = [tool.decode(ids or []) for ids in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "piece_ids", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, "doc_id long, piece_ids array<int>, text string")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again.

    Returns doc_id, piece_ids, n_pieces and text_sha256, a digest of the text read
    back from the ids.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = piece_model()
    return decode_pieces(encode_pieces(docs, model), model).selectExpr(
        "doc_id", "piece_ids", "CAST(size(piece_ids) AS long) AS n_pieces", "sha2(text, 256) AS text_sha256"
    )
