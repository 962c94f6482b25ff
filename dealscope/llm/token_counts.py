"""Token counts under a unigram vocabulary, by dynamic programming over a trie of words.

The best segmentation of a word's first n characters is the same for all words that begin with
them.  The distinct words of many documents are therefore taken as a trie whose nodes each hold the best
score of their prefix, computed once; the node where a word ends gives its token count.  In sorted order the
words walk that trie depth first, so only the path to the present word is in memory.  Each task remembers
the counts of a bounded number of words, so documents are counted where they are read, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"


class WordTrie(dict):
    """Token count of every word added; other words are counted anew at each use.

    Words of `deepest` characters or more aren't kept, and of their path only the end is, so one word can't
    fill the memory.
    """

    def __init__(self, scores: dict[str, float], most_words: int = 1_000_000, deepest: int = 1_000):
        super().__init__()
        self.deepest = deepest
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.endings = piece_endings(scores)
        self.root = (0.0, 0, self.endings[""])
        self.most_words = most_words

    def add(self, words: set[str]) -> None:
        """Count new words, each from where it parts from the one before; too many old ones are forgotten first."""
        if len(self) > self.most_words:
            self.clear()
        path, before = [self.root], ""
        for word in sorted(x for x in words - self.keys() if len(x) < self.deepest):
            text = SPACE + word
            shared = 0
            for one, other in zip(before, text):
                if one != other:
                    break
                shared += 1
            del path[shared + 1:]
            self._follow(path, text[shared:])
            self[word] = path[-1][1]
            before = text

    def __missing__(self, word: str) -> int:
        path = [self.root]
        self._follow(path, SPACE + word)
        return path[-1][1]

    def _follow(self, path: list[tuple], text: str) -> None:
        """Add a node for each character: score and tokens of the best way to it, and the pieces' beginning it ends with.

        Of equal scores, the one with fewer tokens is taken.
        """
        endings, unknown = self.endings, self.unknown
        for char in text:
            best, tokens, (begun, _) = path[-1]
            begun += char
            while (ending := endings.get(begun)) is None:
                begun = begun[1:]
            width = 1 if char < "\x80" else len(char.encode("utf-8", "replace"))  # an unknown character: one token per byte
            best, tokens = best + width * unknown, tokens + width
            for length, score in ending[1]:
                start = path[-length]
                score += start[0]
                if score > best or (score == best and start[1] + 1 < tokens):
                    best, tokens = score, start[1] + 1
            path.append((best, tokens, ending))
            if len(path) > self.deepest + self.longest:
                del path[:-self.longest]


def piece_endings(scores: dict[str, float]) -> dict[str, tuple[str, tuple[tuple[int, float], ...]]]:
    """For every beginning of a piece: itself, and length and score of each piece that it ends with.

    The longest such beginning that a text ends with tells all pieces that end there, and with one more
    character it can only grow by that character or lose some at its front.
    """
    begun = {""} | {piece[:n] for piece in scores for n in range(1, len(piece) + 1)}
    return {x: (x, tuple((len(x) - n, scores[x[n:]]) for n in range(len(x)) if x[n:] in scores)) for x in begun}


@cache
def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probability of every ordinary piece of a SentencePiece model.

    Unigram models hold these values.  Merge models hold only ranks (0, -1, -2, ...), from which
    Zipf's law gives the probability: that of rank r is in proportion to 1 / r.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if all(float(x).is_integer() for x in scores.values()):
        total = math.log(sum(1 / n for n in range(1, len(scores) + 1)))
        scores = {piece: -math.log(1 - rank) - total for piece, rank in scores.items()}
    return scores


@cache
def _trie(model_file: str) -> WordTrie:
    """One trie a process, as its vocabulary takes a while to prepare."""
    return WordTrie(piece_scores(model_file))


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: doc_id, n_words, n_tokens.

    Words are split at white space and each begins with the vocabulary's space mark.  Null and empty
    texts have no words and no tokens; repeated rows are counted each; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(model_file)
        for batch in batches:
            words = [(x or "").split() for x in batch.column(1).to_pylist()]
            trie.add(set().union(*words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, words), pa.int64()),
                 pa.array((sum(map(trie.__getitem__, x)) for x in words), pa.int64())],
                ["doc_id", "n_words", "n_tokens"])
        trie.clear()  # the process stays alive between tasks

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select(docs["doc_id"], docs["text"].cast("string")).mapInArrow(
        count, f"doc_id {kind}, n_words long, n_tokens long")
