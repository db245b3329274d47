"""Token counts by greedy longest match, without building the tokens.

The vocabulary becomes a trie. Where a word leaves the trie, a failure link leads to
the place where matching goes on, and the number of pieces completed on the way is
known beforehand. Each byte is read once, whatever the lengths of the pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from storefold.llm.common import map_texts, table

VOCABULARY = "byte_bpe_50k.tiktoken"


class PieceCounter(dict):
    """Number of pieces of each word seen, so that frequent words are matched once.

    Words count with a space before them. Each single byte is a piece as well, so
    every word can be cut.
    """
    LIMIT = 1 << 20

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        # Node << 8 | byte leads to the next node; node 0 is the root.
        self.step: dict[int, int] = {}
        ends = [False]
        layers: dict[int, list[tuple[int, int, int]]] = {}
        for piece in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for depth, byte in enumerate(piece):
                key = node << 8 | byte
                if key not in self.step:
                    self.step[key] = len(ends)
                    layers.setdefault(depth, []).append((node, byte, len(ends)))
                    ends.append(False)
                node = self.step[key]
            ends[node] = True
        self.onward = [0] * len(ends)
        self.popped = [0] * len(ends)
        for depth in sorted(layers):
            for parent, byte, node in layers[depth]:
                if ends[node]:
                    self.popped[node] = 1
                else:
                    at, popped = self.onward[parent], self.popped[parent]
                    while at << 8 | byte not in self.step:
                        popped += self.popped[at]
                        at = self.onward[at]
                    self.onward[node], self.popped[node] = self.step[at << 8 | byte], popped

    def __missing__(self, word: bytes) -> int:
        step, onward, popped = self.step, self.onward, self.popped
        node = count = 0
        for byte in b" " + word:
            while node << 8 | byte not in step:
                count += popped[node]
                node = onward[node]
            node = step[node << 8 | byte]
        while node:
            count += popped[node]
            node = onward[node]
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = count
        return count


def read_vocabulary(path: str) -> list[bytes]:
    """Pieces of a file with one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, pieces: Iterable[bytes], text_col: str = "text") -> DataFrame:
    """Replace the text column by ``n_words`` and ``n_tokens``.

    Null and blank texts have neither. The vocabulary goes to every task; it has a
    fixed size that does not depend on the documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(list(pieces))
    counters: list[PieceCounter] = []

    def make(texts):
        if not counters:
            counters.append(PieceCounter(shared.value))
        words = [t.split() if t else [] for t in texts]
        return [pa.array(map(len, words), pa.int64()),
                pa.array([sum(map(counters[0].__getitem__, w)) for w in words], pa.int64())]

    return map_texts(docs, text_col, make, [("n_words", "long"), ("n_tokens", "long")])


def token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document; the vocabulary is a file in TOKENIZER_DIR by default."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return count_tokens(docs, read_vocabulary(path))
