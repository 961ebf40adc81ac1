"""Token counts of texts under a unigram vocabulary, with one dynamic program for all words of a shared prefix.

The best segmentation of a word is built from the best segmentations of its
prefixes.  Sorted, the distinct words of a slice of texts are the preorder of
a trie; walking it with a stack computes every shared prefix once.  The count
at the end of each word is kept, and texts add up the counts of their words.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from math import inf, log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from geotally.llm.texts import slices, text_bytes

# Mark of a word's beginning in the vocabulary.
WORD_START = "▁"
# Words whose counts one task keeps between slices.
KEPT_WORDS = 300_000
# Longest prefix that words share; what follows it is computed for each word and not kept.
SHARED_PREFIX = 64


def read_pieces(model_file: str | None = None) -> dict[str, float]:
    """Pieces of a SentencePiece model with unigram scores that fall with the piece's rank, as word frequencies do.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    usable.sort(key=lambda i: -model.get_score(i))
    return {model.id_to_piece(i): -log(rank + 2) for rank, i in enumerate(usable)}


class PieceTrie:
    """The vocabulary as nested dictionaries by character; key ``None`` holds the score of a complete piece."""

    def __init__(self, pieces: dict[str, float]):
        self.root: dict = {}
        for piece, score in pieces.items():
            node = self.root
            for char in piece:
                node = node.setdefault(char, {})
            node[None] = score
        # A byte outside the vocabulary is a token of its own, less likely than any piece.
        self.byte_score = min(pieces.values(), default=0.0) - 10.0


def count_tokens(words: list[str], trie: PieceTrie) -> dict[str, int]:
    """Tokens in the likeliest segmentation of each word; of equally likely ones, the shortest."""
    counts = {}
    root, byte_score = trie.root, trie.byte_score
    # Per prefix length: best score, its tokens (negative), and the pieces under way with their start.
    stack: list[tuple[float, int, list]] = [(0.0, 0, [])]
    before = ""
    for word in sorted(words):
        marked = WORD_START + word
        shared = 0
        while before[shared : shared + 1] == marked[shared : shared + 1] != "":
            shared += 1
        shared = min(shared, len(stack) - 1)
        del stack[shared + 1 :]
        score, tokens, open_ = stack[-1]
        for char in marked[shared:]:
            going = []
            best, fewest = -inf, 0
            for node, start_score, start_tokens in open_:
                if char in node:
                    node = node[char]
                    going.append((node, start_score, start_tokens))
                    if None in node:
                        reached = start_score + node[None]
                        if reached > best or reached == best and start_tokens > fewest:
                            best, fewest = reached, start_tokens
            if char in root:
                node = root[char]
                going.append((node, score, tokens))
                if None in node:
                    reached = score + node[None]
                    if reached > best or reached == best and tokens > fewest:
                        best, fewest = reached, tokens
            if score + byte_score > best:
                size = len(char.encode())
                if score + size * byte_score > best:
                    best, fewest = score + size * byte_score, tokens - size + 1
            score, tokens, open_ = best, fewest - 1, going
            if len(stack) <= SHARED_PREFIX:
                stack.append((score, tokens, open_))
        counts[word] = -tokens
        before = marked
    return counts


def token_counts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every row of ``docs``; null and blank texts have none.

    Words are separated by ASCII white space, which is no token itself.
    Very long texts are read whole, repeated rows give a row each, and an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(shared.value)
        known: dict[bytes, int] = {}
        for part in slices(batches):
            texts = [(t or b"").split() for t in text_bytes(part)]
            new = set().union(*texts) - known.keys()
            if len(known) + len(new) > KEPT_WORDS:
                known, new = {}, set().union(*texts)
            named = {w.decode(): w for w in new}
            known |= {named[w]: n for w, n in count_tokens(list(named), trie).items()}
            sizes = np.array([len(words) for words in texts], dtype=np.int64)
            totals = np.array([sum(map(known.__getitem__, words)) for words in texts], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(sizes), pa.array(totals)],
                names=["doc_id", "n_words", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id BIGINT, n_words BIGINT, n_tokens BIGINT")
