"""Byte-pair encoding with a vocabulary file, and decoding back to its vocabulary strings.

A word's symbols form a doubly linked list.  A priority queue holds the adjacent
pairs that can merge, lowest merge rank first and leftmost among equals; entries
whose symbols have changed since they were queued are skipped.  Texts are split,
lower-cased and mapped to byte symbols as the vocabulary file's own settings say
(NFC, lower case, words, single digits, runs of other signs).

A null or empty text, or one of white space only, has no tokens and decodes to
the empty string.  Texts are encoded whole, and rows are independent of each
other, so repeated rows and empty tables need no special case.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from vidpulse.llm.tables import read_table, unused_name, with_results

WORDS_KEPT = 1_000_000
"""Words a Python worker remembers the encoding of, before it starts afresh."""


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if it prints, else one from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in prints else next(spare)) for byte in range(256)]


class WordEncoder(dict):
    """Maps a piece of text to its token ids as little-endian 32-bit integers, encoding it when first asked."""

    def __init__(self, model: dict, words: regex.Pattern):
        super().__init__()
        self.words = words
        ids = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        self.inner = [ids[symbol] for symbol in byte_symbols()]
        self.last = [ids[symbol + end] for symbol in byte_symbols()]
        # A pair of ids as one number, with the rank of its merge and the id it becomes.
        self.merges = {
            ids[first] << 32 | ids[second]: (rank, ids[first + second])
            for rank, (first, second) in enumerate(model["merges"])
        }

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        words = [piece] if piece.isalpha() else self.words.findall(piece)
        if words != [piece]:
            self[piece] = packed = b"".join(map(self.__getitem__, words))
            return packed
        symbols = piece.encode()
        ids = [self.inner[byte] for byte in symbols[:-1]]
        ids.append(self.last[symbols[-1]])
        self[piece] = packed = np.array(self.merge(ids), "<u4").tobytes()
        return packed

    def merge(self, ids: list[int]) -> list[int]:
        """The ids left after all merges, in order.

        Queue entries are a merge's rank and the place of its left symbol in one
        number.  An entry is stale when the pair now at that place has another rank.
        """
        merges, size = self.merges.get, len(ids)
        before, after = list(range(-1, size)), list(range(1, size + 1))
        queue = []
        for place in range(size - 1):
            if found := merges(ids[place] << 32 | ids[place + 1]):
                queue.append(found[0] << 32 | place)
        heapify(queue)
        while queue:
            entry = heappop(queue)
            place = entry & 0xFFFFFFFF
            right = after[place]
            if ids[place] < 0 or right >= size:
                continue
            found = merges(ids[place] << 32 | ids[right])
            if not found or found[0] != entry >> 32:
                continue
            ids[place], ids[right] = found[1], -1
            after[place] = right = after[right]
            before[right] = place
            if right < size and (found := merges(ids[place] << 32 | ids[right])):
                heappush(queue, found[0] << 32 | place)
            left = before[place]
            if left >= 0 and (found := merges(ids[left] << 32 | ids[place])):
                heappush(queue, found[0] << 32 | left)
        return [number for number in ids if number >= 0]


class WordBpe:
    """A tokenizer read from the JSON text of a vocabulary file."""

    def __init__(self, source: str):
        settings = json.loads(source)
        vocabulary = settings["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        strings = {number: token for token, number in vocabulary.items()}
        strings |= {number: token for token, number in self.special.items()}
        self.strings = [strings.get(number, "") for number in range(max(strings) + 1)]
        self.split_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        (split,) = (step for step in settings["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split")
        # The file's engine takes \s as the Unicode property, which leaves out U+001C to U+001F.
        words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.encoder = WordEncoder(settings["model"], words)

    def encode(self, text: str | None) -> bytes:
        """The token ids of a whole text as little-endian unsigned 32-bit integers."""
        packed, start = [], 0
        text = text or ""
        for found in self.split_special.finditer(text):
            packed += [self._encode_plain(text[start : found.start()])]
            packed += [np.array([self.special[found[0]]], "<u4").tobytes()]
            start = found.end()
        return b"".join([*packed, self._encode_plain(text[start:] if start else text)])

    def _encode_plain(self, text: str) -> bytes:
        # Lower case goes character by character, so a sigma at a word's end is like any other.
        text = unicodedata.normalize("NFC", text).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}")
        # No word holds white space, so pieces between spaces can be looked up as they are.
        return b"".join(map(self.encoder.__getitem__, text.lower().replace("\n", " ").split(" ")))

    def decode(self, packed: bytes) -> str:
        """The vocabulary strings of the ids, joined as the file's settings (no decoder) ask: by spaces."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=1)
def word_bpe(source: str) -> WordBpe:
    """The tokenizer of a vocabulary, kept by a Python worker from one task to the next."""
    return WordBpe(source)


def load_vocabulary(spark: SparkSession, vocabulary: str) -> Broadcast:
    """The text of a vocabulary file on the submitting machine, sent along with the job.

    It is a few MB at most, whatever the corpus.
    """
    with open(vocabulary, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with a column of each text's token ids (binary, little-endian 32-bit integers).

    If ``docs`` has a column named ``ids``, the new one gets underscores added to its name.
    """
    source = load_vocabulary(docs.sparkSession, vocabulary)

    def start():
        bpe = word_bpe(source.value)
        return lambda texts: [[bpe.encode(value) for value in texts]]

    return with_results(docs, text, start, f"`{unused_name(docs, ids)}` binary")


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document (doc_id, text) the number of tokens, and digests of its ids and of the decoded text."""
    source = load_vocabulary(docs.sparkSession, vocabulary)

    def start():
        bpe = word_bpe(source.value)

        def digests(texts: list[str | None]) -> tuple:
            rows = []
            for value in texts:
                ids = bpe.encode(value)
                decoded = bpe.decode(ids).encode()
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            return tuple(zip(*rows, strict=True)) or ((), (), ())

        return digests

    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return with_results(docs.select("doc_id", "text"), "text", start, columns).drop("text")


def document_tokens(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of all documents, by default with the word vocabulary
    in the folder that the environment variable TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return round_trip_digests(read_table(spark, base_dir, "documents", "doc_id", "text"), vocabulary)
