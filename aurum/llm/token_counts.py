"""Token counts of documents under a unigram model, one computation for each shared word prefix."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aurum.llm.tables import read_corpus, unused_name
from aurum.llm.vocabulary import SPACE, load_pieces, tokenizer_path
from aurum.llm.words import bounded

MAX_WORDS = 300_000
# Letters, digits and other signs are segmented apart; marks that are characters of their own count as signs.
PRE_TOKEN = re.compile(r"▁?(?:[^\W\d_]+|\d+|[^\w▁]+|_+|▁)|▁")


class RecentCounts(dict):
    """Counts by key. Of more than `most` keys, those that were not asked for recently are forgotten."""

    def __init__(self, most: int):
        self.most = most
        self.older: dict = {}

    def unknown(self, keys: set) -> set:
        """The keys without a count; the others can be looked up until the next call."""
        if len(self) > self.most // 2:
            self.older = dict(self)
            self.clear()
        new = keys - self.keys()
        known = new & self.older.keys()
        self.update(zip(known, map(self.older.__getitem__, known), strict=True))
        return new - known


class TokenTrie:
    """Tokens of words (UTF-8) in their most probable segmentation.

    The pre-tokens of new words are visited in the order of their trie, depth first. Each node has
    the best forward score of its prefix and the tokens that takes, so pre-tokens that share a prefix
    share its dynamic programming. Only the nodes of the current path are held; where a pre-token
    ends, its count is stored. A character that no piece holds costs a token for each of its bytes.
    Stored counts are forgotten when there are too many, which changes no result.
    """

    def __init__(self, scores: dict[str, float], max_words: int = MAX_WORDS):
        self.unknown = min(scores.values()) - 10
        self.letters = {piece for piece in scores if len(piece) == 1}
        # Pieces from their last letter to their first: (nodes by letter, score of the piece that starts here).
        self.pieces: list = [{}, None]
        for piece, score in scores.items():
            node = self.pieces
            for letter in reversed(piece):
                node = node[0].setdefault(letter, [{}, None])
            node[1] = score
        self.terminals, self.counts = RecentCounts(max_words), RecentCounts(max_words)

    def count(self, texts: list[list[bytes]]) -> list[int]:
        """The tokens of each text, given as words."""
        words = [(word, word.decode()) for word in self.counts.unknown(set().union(*texts))]
        parts = {word: [SPACE + text] if text.isalpha() else PRE_TOKEN.findall(SPACE + text) for word, text in words}
        self.insert(self.terminals.unknown(set().union(*parts.values())))
        of_part = self.terminals.__getitem__
        self.counts.update((word, of_part(own[0]) if len(own) == 1 else sum(map(of_part, own))) for word, own in parts.items())
        return [sum(map(self.counts.__getitem__, words)) for words in texts]

    def insert(self, pre_tokens: set[str]) -> None:
        """Store the tokens of new pre-tokens; of equally probable segmentations the one with the longest last piece counts."""
        scores, tokens, previous = [0.0], [0], ""
        for text in sorted(pre_tokens):
            shared = len(commonprefix((previous, text)))
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared, len(text)):
                best, count, node = -math.inf, 0, self.pieces
                for start in range(end, -1, -1):
                    node = node[0].get(text[start])
                    if node is None:
                        break
                    if node[1] is not None and scores[start] + node[1] >= best:
                        best, count = scores[start] + node[1], tokens[start] + 1
                letter = text[end]
                if letter not in self.letters and scores[end] + self.unknown > best:
                    best, count = scores[end] + self.unknown, tokens[end] + len(letter.encode())
                scores.append(best)
                tokens.append(count)
            self.terminals[text] = tokens[-1]
            previous = text


def unigram_scores(path: str) -> dict[str, float]:
    """Log-probabilities of a vocabulary's pieces by Zipf's law, from their frequency ranks.

    Rounded to 1/256, so sums are exact and ties are real ones.
    """
    pieces = load_pieces(path).ids
    mass = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
    words = (p for p in pieces if p == SPACE or p.strip(SPACE))
    return {piece: -round((math.log(rank + 1) + mass) * 256) / 256 for rank, piece in enumerate(words)}


@lru_cache(maxsize=1)
def token_trie(path: str) -> TokenTrie:
    """One trie for each Python worker, which keeps it from task to task."""
    return TokenTrie(unigram_scores(path))


def count_tokens(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """docs with n_words and n_tokens instead of the text; columns of docs with these names give way.

    Words are what ASCII white space separates; each counts with a leading space. Null, empty and
    blank texts have none.
    """
    columns = [c for c in docs.columns if c not in (text_col, "n_words", "n_tokens")]
    text = unused_name(docs, "text")
    kept = docs.select(*[docs[f"`{c}`"] for c in columns], docs[f"`{text_col}`"].alias(text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = token_trie(path)
        for batch in bounded(batches, text):
            texts = [(body.as_py() or "").encode().split() for body in batch[text]]
            counts = [pa.array(map(len, texts), pa.int64()), pa.array(trie.count(texts), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *counts], [*columns, "n_words", "n_tokens"])

    schema = kept.drop(text).schema.add("n_words", "long").add("n_tokens", "long")
    return kept.mapInArrow(count, schema)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path("piece_bpe_32k.model"))
