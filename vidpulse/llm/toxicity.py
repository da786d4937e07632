"""Toxicity of texts whose words may be disguised.

A disguised word is a message sent through a noisy channel: letters came out as
lookalike signs ("1d1ot"), spread out ("i d i o t", "i.d.i.o.t") or repeated
("idiiiot").  Each such piece of text becomes a lattice of what its characters
may have been, and a Viterbi search under a character language model picks the
likeliest reading.  The model counts letter trigrams over the whole corpus.
Pieces with a single reading are kept as they are.

Restored texts are scored by the words they hold.  Words that go with the toxic
label far more often than not are learned from about ``TRAINING_ROWS`` labelled
documents, or all if there are fewer.  Each such word makes a text toxic with a
probability of its own, and the score is the probability that at least one does.
Texts that are null, empty or without such words get the rate of toxic labels
among texts without any.  Rows are independent of each other, so repeated rows
and empty tables need no special case; without any labelled row all scores are 0.
"""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.near_dedup import BAND, are_linked, registers, shingle_set
from vidpulse.llm.tables import held_out, read_table, sampled_rows, unused_name, with_results

TRAINING_ROWS = 8_000
PIECES_KEPT = 500_000
"""Pieces of text a Python worker remembers the reading of, before it starts afresh."""
LIMITS = (0.8, 0.7, 0.6, 0.5)
"""Chances that a word's beginning may have to exceed to count."""

LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": string.ascii_lowercase,
}
"""Letters that a sign among letters may stand for."""
EDGE_SIGNS = ".,;:!?*#%&|+~-_=<>(){}[]\"'/\\"
"""Signs that are punctuation where a piece begins or ends."""
OMIT_COST = 7.0
"""What leaving out a sign that may be a letter costs, in units of log probability."""
BREAK_COST = 4.0
"""What reading a sign as a space costs."""

SPACED = re.compile(r"(?<!\S)\w(?:\s\w){2,}(?!\S)")
"""Three or more single characters with one space between each two."""
REPEATED = re.compile(r"(.)\1\1")
EDGE_RUN = re.compile(r"^([^\w\s])\1\1+|([^\w\s])\2\2+$")
"""Three or more of one sign before or after a word decorate it."""

KINDS = 28
"""Classes of characters for the language model: no letter, a to z, any other letter."""
KIND_OF_BYTE = np.full(256, 0, np.uint8)
KIND_OF_BYTE[ord("a") : ord("z") + 1] = KIND_OF_BYTE[ord("A") : ord("Z") + 1] = np.arange(1, 27)
KIND_OF_BYTE[0xC0:] = 27  # the first byte of a character outside ASCII; the others are left out


def kind(character: str) -> int:
    return ord(character) - 96 if "a" <= character <= "z" else 27 if character.isalpha() else 0


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """How often each three kinds of characters follow each other in all texts.

    Every task counts its own texts, and the counts are added up: at most
    ``KINDS`` ** 3 numbers, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(KINDS**3, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                codes = np.frombuffer(f" {text or ''} ".encode(), np.uint8)
                kinds = KIND_OF_BYTE[codes[(codes < 0x80) | (codes >= 0xC0)]].astype(np.int64)
                kinds = kinds[np.append(True, (kinds[1:] != 0) | (kinds[:-1] != 0))]
                if len(kinds) > 2:
                    total += np.bincount((kinds[:-2] * KINDS + kinds[1:-1]) * KINDS + kinds[2:], minlength=KINDS**3)
        seen = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["trigram", "count"])

    counted = docs.select("text").mapInArrow(count, "trigram int, count long")
    counts = np.zeros(KINDS**3)
    for trigram, number in counted.groupBy("trigram").agg(F.sum("count")).collect():
        counts[trigram] = number
    return counts.reshape(KINDS, KINDS, KINDS)


def letter_model(counts: np.ndarray) -> list[list[list[float]]]:
    """Log probability of a kind of character after two others, smoothed by that after one."""
    pairs = counts.sum(axis=0) + 0.5
    after_one = pairs / pairs.sum(axis=1, keepdims=True)
    after_two = (counts + 2 * after_one) / (counts.sum(axis=2, keepdims=True) + 2)
    return np.log(after_two).tolist()


class Restorer(dict):
    """Maps a lower-case piece of text to its likeliest plain reading, found when first asked."""

    def __init__(self, model: list[list[list[float]]]):
        super().__init__()
        self.model = model

    def __missing__(self, piece: str) -> str:
        if len(self) >= PIECES_KEPT:
            self.clear()
        core = EDGE_RUN.sub("", piece.strip(EDGE_SIGNS)).strip(EDGE_SIGNS)
        if not core.isalpha() or REPEATED.search(core):
            core = self.read(core) if any(map(str.isalpha, core)) else core
        self[piece] = core
        return core

    def text(self, text: str | None) -> str:
        """The whole text restored, with single spaces between its words."""
        lowered = (text or "").lower()
        if SPACED.search(lowered):
            lowered = SPACED.sub(self._joined, lowered)
        return " ".join(map(self.__getitem__, lowered.split()))

    def _joined(self, found: re.Match) -> str:
        letters = found[0].split()
        return found[0] if len(set(letters)) == 1 else self.read(" ".join(letters))

    def choices(self, piece: str) -> Iterator[list[tuple[str, float]]]:
        """The lattice: for each run of one character, what it may stand for and at what cost."""
        for run in re.finditer(r"(.)\1*", piece, re.DOTALL):
            sign, length = run[1], len(run[0])
            if sign.isalpha():
                yield [(sign, 0.0), (sign * 2, 0.0)] if length > 2 else [(run[0], 0.0)]
            elif sign in LOOKALIKES:
                letters = [letter * many for letter in LOOKALIKES[sign] for many in range(1, min(length, 2) + 1)]
                yield [*((letter, 0.0) for letter in letters), ("", OMIT_COST), (" ", BREAK_COST)]
            else:
                yield [("", 0.0), (" ", BREAK_COST)]

    def read(self, piece: str) -> str:
        """The likeliest way through the lattice, by Viterbi search over the last two characters."""
        best: dict[tuple[int, int], tuple[float, tuple | None, str]] = {(0, 0): (0.0, None, "")}
        for choices in [*self.choices(piece), [(" ", 0.0)]]:
            reached: dict[tuple[int, int], tuple[float, tuple | None, str]] = {}
            for (first, second), state in best.items():
                for letters, cost in choices:
                    a, b, score = first, second, state[0] - cost
                    for letter in letters:
                        c = kind(letter)
                        score += self.model[a][b][c]
                        a, b = b, c
                    if (a, b) not in reached or score > reached[a, b][0]:
                        reached[a, b] = (score, state, letters)
            best = reached
        state, letters = max(best.values(), key=lambda state: state[0]), []
        while state:
            letters.append(state[2])
            state = state[1]
        return "".join(reversed(letters)).strip()


def beginnings(word: str) -> list[str]:
    """The word with its end marked by a space, and its first 3 to 10 letters: inflected words share these."""
    return [word + " ", *(word[:length] for length in range(3, min(len(word), 10) + 1))]


class WordModel(dict):
    """Maps a word to the likeliest toxic beginning it has, or "" if it has none."""

    def __init__(self, chances: dict[str, float], base: float):
        super().__init__()
        self.chances, self.base = {"": 0.0, **chances}, base

    def __missing__(self, word: str) -> str:
        if len(self) >= PIECES_KEPT:
            self.clear()
        self[word] = found = max(["", *beginnings(word)], key=lambda part: self.chances.get(part, -1.0))
        return found

    def __reduce__(self):
        return WordModel, (self.chances, self.base)

    def score(self, restored: str) -> float:
        """The probability that the text is toxic: that it is anyway, or that one of its words makes it so."""
        clean = 1 - self.base
        for part in sorted(set(map(self.__getitem__, restored.split()))):
            clean *= 1 - self.chances[part]
        return 1 - clean


def lowest_share(part: float, total: float, certainty: float) -> float:
    """The lower end of Wilson's confidence interval for a share, ``certainty`` standard deviations wide."""
    share, width = min(1.0, part / total), certainty**2 / total
    return (share + width / 2 - (width * share * (1 - share) + width**2 / 4) ** 0.5) / (1 + width)


def near_copy_groups(texts: list[str]) -> list[int]:
    """For each text a number that it shares with its near copies: texts with four fifths of their words in common.

    Texts are compared with the first of each group that agrees with them in a
    band of their sketches, so texts that only share common words rarely meet.
    """
    sets = [shingle_set(text, 1).tobytes() for text in texts]
    groups, firsts = [0] * len(texts), defaultdict(list)
    for place in sorted(range(len(sets)), key=sets.__getitem__):
        words = np.frombuffer(sets[place], np.uint64)
        bands = list(enumerate(map(bytes, registers(words).reshape(-1, BAND)))) if len(words) else [()]
        met = dict.fromkeys(first for band in bands for first in firsts[band])
        groups[place] = next((first for first in met if sets[first] == sets[place] or are_linked(sets[first], sets[place])), place)
        if groups[place] == place:
            for band in bands:
                firsts[band].append(place)
    return groups


def train_words(rows: list[tuple[str, int]], certainty: float = 2.5) -> WordModel | None:
    """A model from pairs of the different words a text holds (separated by spaces) and its label.

    The chance that a beginning makes a text toxic is the least that its share of
    toxic texts can be with some certainty.  Only chances above a limit count; of a
    few limits, the one with the fewest errors on these same rows is used.  Copies
    would make chance findings look certain, so near copies count as one text.
    A beginning that owes its chance to longer ones, as "lose" may to "loser", is
    left out if the texts with its other words are mostly not toxic.
    """
    if not rows:
        return None
    groups = near_copy_groups([words for words, _ in rows])
    sizes = Counter(groups)
    toxic, held = Counter(), Counter()
    for (words, label), group in zip(rows, groups, strict=True):
        if label:
            for part in {part for word in words.split() for part in beginnings(word)}:
                toxic[part] += 1 / sizes[group]
    toxic = {part: count for part, count in toxic.items() if lowest_share(count, count, certainty) > 0.5}
    different = set(chain.from_iterable(words.split() for words, _ in rows))
    parts_of = {word: parts for word in different if (parts := toxic.keys() & beginnings(word))}
    marked = [parts_of.keys() & words.split() for words, _ in rows]
    for words, group in zip(marked, groups, strict=True):
        for part in set().union(*map(parts_of.__getitem__, words)):
            held[part] += 1 / sizes[group]
    chances = {part: lowest_share(count, held[part], certainty) for part, count in toxic.items()}
    chances = {part: chance for part, chance in chances.items() if chance > min(LIMITS)}
    while True:
        likeliest, toxic, held = WordModel(chances, 0.0), Counter(), Counter()
        for words, (_, label), group in zip(marked, rows, groups, strict=True):
            for part in set(map(likeliest.__getitem__, words)):
                held[part] += 1 / sizes[group]
                toxic[part] += bool(label) / sizes[group]
        misleading = {part for part in chances if toxic[part] < held[part] / 2}
        if not misleading:
            break
        chances = {part: chance for part, chance in chances.items() if part not in misleading}
    highest = [max((likeliest.chances[likeliest[word]] for word in words), default=0.0) for words in marked]

    def errors(limit: float) -> float:
        wrong = ((chance > limit) != bool(label) for chance, (_, label) in zip(highest, rows, strict=True))
        return sum(is_wrong / sizes[group] for is_wrong, group in zip(wrong, groups, strict=True))

    limit = min(LIMITS, key=errors)
    others = [label for chance, (_, label) in zip(highest, rows, strict=True) if chance <= limit]
    base = min(0.49, (sum(others) + 0.5) / (len(others) + 1))
    return WordModel({part: chance for part, chance in chances.items() if chance > limit}, base)


@lru_cache(maxsize=1)
def restorer(counts: bytes) -> Restorer:
    """The restorer of a corpus, kept by a Python worker from one task to the next."""
    return Restorer(letter_model(np.frombuffer(counts).reshape(KINDS, KINDS, KINDS)))


def train_toxicity(labelled: DataFrame, counts: bytes, rows: int = TRAINING_ROWS) -> WordModel | None:
    """A word model from labelled documents (doc_id, text, toxic), on a sample of about ``rows`` of them.

    One task learns from the sample, and only the word beginnings that count come back.
    """

    def start():
        restore = restorer(counts).text
        return lambda texts: [[" ".join(set(restore(text).split())) for text in texts]]

    def fit(words: pa.Table) -> pa.Table:
        model = train_words(sorted(zip(words["words"].to_pylist(), words["toxic"].to_pylist(), strict=True)))
        parts = [None, *model.chances]  # the first row holds what a text without any of them gets
        return pa.table({"part": pa.array(parts, pa.string()), "chance": [model.base, *model.chances.values()]})

    sample = sampled_rows(labelled.where("toxic IS NOT NULL"), rows).select("toxic", "text")
    words = with_results(sample, "text", start, "words string").select("words", "toxic")
    learned = dict(map(tuple, words.groupBy().applyInArrow(fit, "part string, chance double").collect()))
    return WordModel(learned, learned.pop(None)) if learned else None


def toxicity_scores(docs: DataFrame, labelled: DataFrame):
    """A function that each task starts with, and that returns one from a list of texts to their scores.

    ``labelled`` has doc_id, text and toxic (0 or 1); the language model reads all of ``docs``.
    """
    counts = trigram_counts(docs).tobytes()
    model = train_toxicity(labelled, counts)

    def start():
        if model is None:
            return lambda texts: [0.0] * len(texts)
        restore = restorer(counts).text
        return lambda texts: [model.score(restore(text)) for text in texts]

    return start


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` (with a column text) with score, the probability that the text is toxic, and predicted (0 or 1)."""
    scores = toxicity_scores(docs, labelled)

    def start():
        score = scores()
        return lambda texts: [score(texts)]

    return with_results(docs, "text", start, "score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` without the toxic ones; columns stay as they are."""
    scores, toxic = toxicity_scores(docs, labelled), unused_name(docs, "is_toxic")

    def start():
        score = scores()
        return lambda texts: [[one >= 0.5 for one in score(texts)]]

    return with_results(docs, "text", start, f"`{toxic}` boolean").where(~F.col(toxic)).drop(toxic)


def labelled_documents(spark: SparkSession, base_dir: str, docs: DataFrame) -> DataFrame:
    """The documents that may be learned from, with their toxic label: a fifth of all stay held out."""
    labels = read_table(spark, base_dir, "labels", "doc_id", "toxic").distinct()
    return docs.where(~held_out(F.col("doc_id"), 5, 0)).select("doc_id", "text").join(labels, "doc_id")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that a fifth of them are held out from."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text")
    scored = score_toxicity(docs, labelled_documents(spark, base_dir, docs))
    return scored.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", "predicted")
