"""Token counts of texts by a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at a character. The best score up
to there, and the number of pieces on that path, are all that the search keeps. Of equally good
paths the one whose last piece starts first wins, as in the tokenizer.
"""

from __future__ import annotations

from functools import cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from numpy import log
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
WORDS_HELD, LONGEST_HELD = 500_000, 64


@cache
def unigram_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model file with unigram scores.

    Files that rank their pieces instead of scoring them get the log probabilities of Zipf's law:
    a piece is as likely as one over its rank. Pieces that are no text get the lowest score."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                                    or model.is_unused(i) or model.get_score(i) < -1e8)]
    ranked = all(model.get_score(i).is_integer() for i in plain)
    score = {i: -float(log(n)) if ranked else model.get_score(i) for n, i in enumerate(plain, 1)}
    lowest = min(score.values())
    return [(model.id_to_piece(i), score.get(i, lowest)) for i in ids]


class Counter(dict):
    """Number of tokens by word; words are counted when first asked for."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        spelled = SPACE + word
        best, count = [0.0] + [None] * len(spelled), [0] * (len(spelled) + 1)
        at = 0

        def unknown_up_to(end: int, single: bool) -> None:
            """Let position ``end`` be reached by an unknown character, a token for each byte."""
            score = best[end - 1] + self.unknown
            if not single and (best[end] is None or score > best[end]):
                best[end], count[end] = score, count[end - 1] + len(spelled[end - 1].encode())

        single = True
        for end, (length, score) in self.pieces.iter(spelled):
            end += 1
            while at < end:
                if at:
                    unknown_up_to(at, single)
                at, single = at + 1, False
            start = end - length
            score += best[start]
            if best[end] is None or score > best[end]:
                best[end], count[end] = score, count[start] + 1
            single = single or length == 1
        while at <= len(spelled):
            if at:
                unknown_up_to(at, single)
            at, single = at + 1, False
        if len(word) <= LONGEST_HELD:
            if len(self) >= WORDS_HELD:
                self.clear()
            self[word] = count[-1]
        return count[-1]

    def tokens(self, text: str) -> int:
        """Tokens of a text. Spaces separate words, and each starts a token."""
        words = text.replace(SPACE, " ").split(" ") if text else []
        return sum(map(self.__getitem__, words[1:] if len(words) > 1 and not words[0] else words))


@cache
def _counter(path: str) -> Counter:
    return Counter(unigram_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs``, by the vocabulary file at that path.
    Null and empty texts have no tokens."""
    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary)
        return pa.array([counter.tokens(text.as_py() or "") for text in texts], pa.int64())

    return docs.select("doc_id", tokens("text").alias("n_tokens"))
