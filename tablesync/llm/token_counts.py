"""Token counts of texts under a unigram vocabulary, scored once per shared prefix.

The most likely segmentation of a word comes from a forward pass over its characters: the
best score up to a character needs only the characters before it.  Words that share a prefix
share those scores.  The distinct words of a batch are therefore inserted in a trie, each
node keeps the best score and the number of pieces up to it, and the count at the node where
a word ends is the word's number of tokens.  A text's count is the sum over its words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablesync.llm.storage import map_batches
from tablesync.llm.words import SPACED_WORD, WordTable, bits_for, split, texts_of

WORD_START = "▁"
PIECE_MODEL = "piece_bpe_32k.model"


def unigram_scores(path: str | None = None) -> dict[str, float]:
    """Pieces of a sentencepiece model with log probabilities; a model that only ranks pieces gets those of Zipf's law."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in plain])
    if len(scores) and scores.min() < -100:
        rank = np.empty(len(scores))
        rank[np.argsort(-scores, kind="stable")] = np.arange(1, len(scores) + 1)
        scores = -np.log(rank * (math.log(len(rank)) + 0.5772))
    return dict(zip(map(model.id_to_piece, plain), scores.tolist()))


class Trie:
    """Nodes by number: children, and the best score and piece count of the path from the root."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.clear()

    def clear(self) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.best, self.count = [0.0], [0]

    def insert(self, word: str) -> int:
        """The number of tokens of a word; characters that are no piece count as their UTF-8 bytes."""
        path, node = [0], 0
        for end, char in enumerate(word, 1):
            after = self.children[node].get(char)
            if after is None:
                after = self._score(word, end, path)
                self.children[node][char] = after
            path.append(after)
            node = after
        return self.count[node]

    def _score(self, word: str, end: int, path: list[int]) -> int:
        own = len(word[end - 1].encode("utf-8", "replace"))
        best, count = self.best[path[end - 1]] + self.unknown * own, self.count[path[end - 1]] + own
        for start in range(max(0, end - self.longest), end):
            score = self.scores.get(word[start:end])
            if score is not None and (total := self.best[path[start]] + score) > best:
                best, count = total, self.count[path[start]] + 1
        self.children.append({})
        self.best.append(best)
        self.count.append(count)
        return len(self.best) - 1


class Counter:
    """Token counts of whole batches; each distinct word is scored once while the table has room."""

    def __init__(self, scores: dict[str, float], nodes: int = 250_000):
        self.trie, self.nodes = Trie(scores), nodes
        self.clear()

    def clear(self, words: int = 0) -> None:
        self.table = WordTable(bits_for(words))
        self.tokens = np.zeros(len(self.table.keys), np.int32)

    def count(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of each text."""
        words = split(texts, SPACED_WORD, lower=False)
        slots, missing = self.table.find(words.hashes)
        if len(missing):
            new, first = np.unique(words.hashes[missing], return_index=True)
            first = missing[first]
            if not self.table.room(len(new)):
                new, first = np.unique(words.hashes, return_index=True)
                self.clear(len(new))
            raw, tokens = texts.data.tobytes(), np.zeros(len(new), np.int32)
            for i, (a, b) in enumerate(zip(words.starts[first].tolist(), words.ends[first].tolist())):
                if len(self.trie.best) > self.nodes:
                    self.trie.clear()
                tokens[i] = self.trie.insert(WORD_START + raw[a:b].decode("utf-8", "replace"))
            self.tokens[self.table.add(new)] = tokens
            slots, _ = self.table.find(words.hashes)
        total = np.concatenate([[0], np.cumsum(self.tokens[slots], dtype=np.int64)])
        return words.counts, total[words.bounds[1:]] - total[words.bounds[:-1]]


_counters: dict[int, Counter] = {}


def count_tokens(docs: DataFrame, scores: dict[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, words and tokens.  Null and empty texts have none."""
    pieces, mark = docs.sparkSession.sparkContext.broadcast(scores), hash(tuple(scores.items()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _counters.get(mark)
        if own is None:
            _counters.clear()
            own = _counters[mark] = Counter(pieces.value)
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                words, tokens = own.count(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(words), pa.array(tokens)], ["doc_id", "n_words", "n_tokens"])

    return map_batches(docs.select(key, text), count, f"doc_id {dict(docs.dtypes)[key]}, n_words long, n_tokens long")
