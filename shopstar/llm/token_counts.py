"""Token counts of documents under a unigram vocabulary.

A word's count is that of its likeliest segmentation. The distinct words of a
batch are inserted in a trie; the forward score of a node, the best way to
segment the path to it, is computed once for all words that share the prefix,
and the nodes that end a word store its count.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame

from shopstar.llm.storage import map_texts

PIECES = "piece_bpe_32k.model"
WORD_START = "▁"
#: Log probability of each byte of a character without a piece.
BYTE = -15.0
#: Words whose counts a worker keeps between batches.
KEPT_WORDS = 1_000_000


@cache
def load_pieces(folder: str | None = None) -> dict[str, float]:
    """Pieces with log probabilities, from the vocabulary in ``folder`` (TOKENIZER_DIR if None).

    The file ranks its pieces by frequency; Zipf's law turns ranks into probabilities.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES))
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(usual) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(usual, 1)}


class Trie:
    """Distinct words below one root; ``counts`` has the tokens of every word inserted."""

    def __init__(self, pieces: dict[str, float]) -> None:
        #: Every ending of a piece, with the piece's log probability if it is one itself.
        self.endings = {piece[i:]: None for piece in pieces for i in range(len(piece))} | pieces
        self.counts: dict[str, int] = {}

    def insert(self, words: list[str]) -> None:
        """Adds ``words``. Sorted, they visit the trie depth first, so only
        the path to the current node has to be held."""
        endings = self.endings
        path, scores, tokens = "", [0.0], [0]
        for word in sorted(words):
            spelled = WORD_START + word
            shared = len(os.path.commonprefix((path, spelled)))
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(spelled) + 1):
                raw = len(spelled[end - 1].encode())
                best, count = scores[end - 1] + BYTE * raw, tokens[end - 1] + raw
                for start in range(end - 1, -1, -1):
                    score = endings.get(spelled[start:end], 0)
                    if score == 0:  # no piece ends like this, nor with more before it
                        break
                    if score is not None and scores[start] + score > best:
                        best, count = scores[start] + score, tokens[start] + 1
                scores.append(best)
                tokens.append(count)
            path = spelled
            self.counts[word] = tokens[-1]


@cache
def _worker_trie(folder: str | None) -> Trie:
    """One trie per Python worker: later tasks find the words of earlier ones."""
    return Trie(load_pieces(folder))


def count_tokens(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document.

    Words are runs without white space; a null or empty text has none.
    Repeated rows are counted each on their own, and other columns are ignored.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = _worker_trie(folder)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at : at + 1000]
                words = [(text or "").split() for text in rows["text"]]
                if len(trie.counts) > KEPT_WORDS:
                    trie.counts.clear()
                trie.insert([w for w in set().union(*words) if w not in trie.counts])
                sums = [sum(map(trie.counts.__getitem__, w)) for w in words]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "n_words": [*map(len, words)], "n_tokens": sums})

    return map_texts(documents, counted, "n_words long, n_tokens long")
