"""Token counts by byte-pair merging, without producing any token ids.

A word starts as one symbol per byte. The adjacent pair of lowest rank is merged, the
leftmost first, until no pair has a rank; each merge makes one symbol less, so a word
has as many tokens as it had bytes, less the merges. A heap yields the next pair and a
linked list the neighbours of a merged symbol, so a word of n bytes takes O(n log n).
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.text import identified, map_texts, read_documents, texts_of

VOCABULARY = "word_bpe_49k.json"
MAX_TOKENS = 2048

#: Words, and stretches of text, whose counts a Python process remembers.
REMEMBERED = 500_000

#: White space to ``str.split``, but not to the vocabulary's pattern.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WHITE = regex.compile(r"[^\S\x1c-\x1f]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class MergeRules:
    """The merges of a vocabulary, with symbols as small integers."""

    def __init__(self, model: dict):
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        suffix = model.get("end_of_word_suffix") or ""
        numbers: dict[str, int] = {}
        number = lambda symbol: numbers.setdefault(symbol, len(numbers))
        bytes_ = byte_symbols()
        self._inner, self._last = [number(s) for s in bytes_], [number(s + suffix) for s in bytes_]
        #: (left, right) -> (rank, merged symbol), both sides packed into one integer.
        self._rules = {
            number(a) << 32 | number(b): rank << 32 | number(a + b) for rank, (a, b) in enumerate(pairs)
        }

    def tokens(self, word: str) -> int:
        """Symbols of the word less the merges they allow."""
        raw, rule = word.encode("utf-8"), self._rules.get
        symbols = [self._inner[b] for b in raw]
        symbols[-1] = self._last[raw[-1]]
        size = count = len(symbols)
        heap = [(r, i) for i in range(size - 1) if (r := rule(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapq.heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while heap:
            found, left = heapq.heappop(heap)
            right = after[left]
            if right >= size or symbols[left] < 0 or rule(symbols[left] << 32 | symbols[right]) != found:
                continue  # one of the two was merged meanwhile
            count -= 1
            symbols[left], symbols[right] = found & 0xFFFFFFFF, -1
            follower = after[left] = after[right]
            if follower < size:
                before[follower] = left
                if (r := rule(symbols[left] << 32 | symbols[follower])) is not None:
                    heapq.heappush(heap, (r, left))
            leader = before[left]
            if leader >= 0 and (r := rule(symbols[leader] << 32 | symbols[left])) is not None:
                heapq.heappush(heap, (r, leader))
        return count


class TokenCounter(dict):
    """Counts the tokens of texts by a vocabulary file with word-end merges.

    Special strings count as one token each. Other text is composed (NFC), lower-cased
    character by character and split by the vocabulary's own pattern. None of this
    reaches across white space, so the counts of stretches between white space are
    remembered, as items of this dictionary, and add up.
    """

    def __init__(self, vocabulary: str):
        parsed = json.loads(vocabulary)
        special = [regex.escape(t["content"]) for t in parsed["added_tokens"]]
        self._special = regex.compile("|".join(special)) if special else None
        split = next(p for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(split["pattern"]["Regex"])
        self._tokens = functools.lru_cache(REMEMBERED)(MergeRules(parsed["model"]).tokens)

    def __call__(self, text: str) -> int:
        parts = self._special.split(text) if self._special and "<|" in text else [text]
        return len(parts) - 1 + sum(map(self._plain, parts))

    def _plain(self, text: str) -> int:
        odd = any(c in text for c in _SEPARATORS)
        return sum(map(self.__getitem__, _WHITE.split(text) if odd else text.split()))

    def __missing__(self, stretch: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        # On its own, a capital sigma becomes the medial form, also at the end of a word.
        words = self._words.findall(unicodedata.normalize("NFC", stretch).replace("Σ", "σ").lower())
        n = self[stretch] = sum(map(self._tokens, words))
        return n


@functools.lru_cache(maxsize=2)
def counter_for(vocabulary: str) -> TokenCounter:
    """One counter for each vocabulary and process, so that tasks share what it remembers."""
    return TokenCounter(vocabulary)


def token_counts(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it exceeds ``max_tokens``.

    NULL and empty texts have no tokens; repeated rows each get their own row. The
    vocabulary (a few MB, of fixed size) is read here and broadcast.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(part: pa.RecordBatch) -> dict[str, object]:
        counter = counter_for(vocabulary.value)
        return {
            "doc_id": part.column(0),
            "n_bytes": np.diff(texts_of(part.column(1)).offsets),
            "n_tokens": np.array([counter(t or "") for t in part.column(1).to_pylist()], dtype=np.int64),
        }

    counted = map_texts(identified(docs, id_col, text_col), count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Count every document's tokens by the vocabulary in the folder that TOKENIZER_DIR names."""
    return token_counts(read_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
