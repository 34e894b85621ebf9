"""Find licence notices in documents with a positional index of rare words.

Most words of a licence notice are common; a few are rare.  The index holds, for
each notice, the places of those words of its key phrase that fewest documents
contain.  A document looks up its words there: every hit says where the notice would
begin, and a notice is a candidate only where all its rare words agree.  The
key phrase is then compared word by word, and the rest of the notice decides
the score.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.llm.batches import portions


@dataclass(frozen=True)
class Notice:
    """A licence's label, its notice, and the phrase in it that must stand there word for word."""

    label: str
    text: str
    key: str


#: Phrases that name a licence by themselves.
NAMES = [
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("apache-2", "apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
]
#: Notices of further licences, and the longer notices of those above.
NOTICES = [
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license version 3"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge to any person"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", "copy modify and or distribute this software"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", "creative commons attribution noncommercial"),
    Notice("cc0", "dedicated to the public domain under cc0", "under cc0"),
]

#: Everything but digits, letters and non-ASCII characters, in lower case, as separators.
SEPARATED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
#: Rare words that must agree on where a notice begins.
RARE = 2


def words_of(text: str) -> list[bytes]:
    """The words of a text in UTF-8, with A to Z in lower case."""
    return text.encode().translate(SEPARATED).split()


def document_counts(docs: DataFrame, notices: list[Notice]) -> dict[bytes, int]:
    """In how many documents each word of the notices' key phrases occurs."""
    wanted = {word for notice in notices for word in words_of(notice.key)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in portions(batches):
            for text in batch.column(0).to_pylist():
                found.update(wanted.intersection(words_of(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    texts = docs.where(F.col("text").isNotNull()).select(F.col("text").cast("string").alias("text"))
    totals = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return dict.fromkeys(wanted, 0) | {bytes(row.word): row.n for row in totals.collect()}


def rare_word_index(notices: list[Notice], counts: dict[bytes, int]) -> dict[bytes, list[tuple[int, int]]]:
    """Per word the (notice, place in its key phrase) that it helps to find; RARE places for each notice."""
    index = defaultdict(list)
    for number, notice in enumerate(notices):
        key = words_of(notice.key)
        for place in sorted(range(len(key)), key=lambda p: (counts[key[p]], p))[:RARE]:
            index[key[place]].append((number, place))
    return dict(index)


class Scanner:
    """Finds notices in one text at a time."""

    def __init__(self, notices: list[Notice], index: dict[bytes, list[tuple[int, int]]]):
        self.index = index
        self.keys = [words_of(notice.key) for notice in notices]
        self.texts = [words_of(notice.text) for notice in notices]
        self.shifts = [_find(text, key) for text, key in zip(self.texts, self.keys)]
        self.needed = Counter(number for postings in index.values() for number, _ in postings)

    def places(self, words: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """(notice, start of its key phrase, share of the notice's words in place) for every place."""
        index, agreed = self.index, Counter()
        for at in [at for at, word in enumerate(words) if word in index]:
            agreed.update((number, at - place) for number, place in index[words[at]])
        for (number, start), votes in agreed.items():
            key = self.keys[number]
            if votes == self.needed[number] and start >= 0 and words[start : start + len(key)] == key:
                begin, text = start - self.shifts[number], self.texts[number]
                same = sum(0 <= begin + k < len(words) and words[begin + k] == word for k, word in enumerate(text))
                yield number, start, same / len(text)


def _find(text: list[bytes], key: list[bytes]) -> int:
    return next(at for at in range(len(text)) if text[at : at + len(key)] == key)


def scan_licences(docs: DataFrame, names: list[Notice] = NAMES, notices: list[Notice] = NOTICES) -> DataFrame:
    """Licences of each row of ``docs``: where ``names`` stand, and the labels of names and ``notices``.

    Returns doc_id, n_words, n_base (places of names), first_word and last_word (the first
    and last of these, words counted from 0, null without any), base_labels and labels
    (distinct, sorted, comma-joined, empty without any) and score: the largest share
    of a found notice's words that stand in place, 0 without any.  Null texts are empty,
    repeated rows give repeated results, and other columns are ignored.  The index
    rests on word counts over all documents and is as small as the notices.
    """
    known = [*names, *notices]
    index = rare_word_index(known, document_counts(docs, known))
    names_end = len(names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(known, index)
        columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in portions(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                words = words_of(text or "")
                found = list(scanner.places(words))
                base = [start for number, start, _ in found if number < names_end]
                base_labels = sorted({known[number].label for number, _, _ in found if number < names_end})
                labels = sorted({known[number].label for number, _, _ in found})
                rows.append((
                    len(words), len(base), min(base, default=None), max(base, default=None),
                    ",".join(base_labels), ",".join(labels), max((share for _, _, share in found), default=0.0),
                ))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows), kinds)], names=columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        scan,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that all documents name."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
