"""Language identification with error-correcting output codes.

Every language has a codeword of bits. A bit divides the languages into two sides, and a linear
classifier on letter n-grams says on which side a text lies. A text gets the language whose codeword
fits the answers best, so some wrong bits do no harm. Bits count more for the languages where their
classifier is reliable. If two codewords fit about equally well, the text is marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.tables import read_corpus
from aurum.llm.words import MULTIPLIER, bounded, mix

UNKNOWN = "und"
BUCKETS = 1 << 15
LONGEST_GRAM = 3
# Labelled documents on which the classifiers' reliability is measured, chosen by a hash of their ids.
MAX_MEASURED = 5_000
# A text is ambiguous if its language is less than this many times as likely as the next one.
CLEAR = 3.0
SEPARATOR = 10


class Grams(NamedTuple):
    """Hash buckets of letter n-grams: those of text i are buckets[starts[i]:starts[i + 1]].

    Places without a gram have the bucket BUCKETS.
    """

    buckets: np.ndarray
    starts: np.ndarray
    has_letter: np.ndarray


def letter_grams(texts: pa.Array) -> Grams:
    """The n-grams of up to LONGEST_GRAM letters of each text, in lower case, with one space between words."""
    plain = pc.utf8_lower(pc.replace_substring_regex(pc.fill_null(texts, ""), r"[^\p{L}\p{M}]+", " "))
    has_letter = pc.match_substring_regex(plain, r"\p{L}").to_numpy(zero_copy_only=False)
    letters = np.frombuffer("".join(f" {text} \n" for text in plain.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.flatnonzero(letters == SEPARATOR) + 1
    buckets = np.full((len(letters), LONGEST_GRAM), BUCKETS, np.int32)
    rolled, inside = np.zeros(len(letters), np.uint64), np.ones(len(letters), bool)
    for n in range(LONGEST_GRAM):
        size = len(letters) - n
        rolled, inside = rolled[:size] * MULTIPLIER + letters[n:], inside[:size] & (letters[n:] != SEPARATOR)
        buckets[:size, n][inside] = (mix(rolled[inside]) % np.uint64(BUCKETS)).astype(np.int32)
    return Grams(buckets.reshape(-1), np.concatenate([[0], ends]) * LONGEST_GRAM, has_letter)


def gram_counts(docs: DataFrame) -> dict[str, np.ndarray]:
    """How often each bucket occurs in all texts of each language; docs has text and lang.

    Tasks add up their own texts first; their sums are added in two rounds. The driver gets one row
    of BUCKETS numbers for each language.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in bounded(batches, "text", 1_000_000):
            grams, langs = letter_grams(batch["text"]), batch["lang"].to_pylist()
            for lang, begin, end in zip(langs, grams.starts[:-1], grams.starts[1:], strict=True):
                found = np.bincount(grams.buckets[begin:end], minlength=BUCKETS + 1)[:BUCKETS]
                sums[lang] = sums[lang] + found if lang in sums else found
        shard = TaskContext.get().partitionId()
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([shard], pa.int32()), pa.array([total.astype(np.int64).tobytes()])], ["lang", "shard", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(BUCKETS, np.int64)
        for sums in rows["sums"]:
            total += np.frombuffer(sums.as_buffer(), np.int64)
        return pa.table({"lang": rows["lang"][:1], "shard": rows["shard"][:1], "sums": pa.array([total.tobytes()])})

    schema = "lang string, shard int, sums binary"
    sums = docs.select("text", "lang").mapInArrow(collect, schema)
    for group in ([F.col("lang"), F.col("shard") % 64], [F.col("lang")]):
        sums = sums.groupBy(*group).applyInArrow(add, schema)
    return {row["lang"]: np.frombuffer(row["sums"], np.int64) for row in sums.orderBy("lang").collect()}


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """A codeword of +1 and -1 for each language, one column for each classifier.

    Up to five languages get every way to divide them, more get the random half-and-half divisions
    whose closest codewords differ most.
    """
    if languages <= 5:
        sides = np.arange(1, 2 ** max(languages - 1, 0))
        return np.where(sides >> np.arange(languages)[:, None] & 1, 1, -1)
    rng, best, distance = np.random.default_rng(seed), None, -1
    columns = 12 * int(np.ceil(np.log2(languages)))
    half = np.where(np.arange(languages) % 2, 1, -1)
    for _ in range(50):
        code = np.stack([rng.permutation(half) for _ in range(columns)], 1)
        agree = code @ code.T - 2 * columns * np.eye(languages)
        if (least := (columns - agree.max()) / 2) > distance:
            best, distance = code, least
    return best


class LanguageModel(NamedTuple):
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # bits x (BUCKETS + 1)
    centre: np.ndarray  # of each bit's answers
    spread: np.ndarray
    reliability: np.ndarray  # languages x bits, on average 1 for each language

    def margins(self, grams: Grams) -> np.ndarray:
        """Each bit's mean weight over the n-grams of each text; positive on the side of +1."""
        sizes = np.maximum(np.diff(grams.starts), 1)
        sums = [np.add.reduceat(weights[grams.buckets], grams.starts[:-1]) / sizes for weights in self.weights]
        return np.stack(sums, 1) if sums else np.zeros((len(sizes), 0))

    def likelihoods(self, margins: np.ndarray) -> np.ndarray:
        """Texts x languages, adding up to 1: how well each codeword fits, by its weighted loss."""
        answers = (margins - self.centre) / self.spread
        losses = np.stack([np.logaddexp(0, -2 * answers * code) @ weight for code, weight in zip(self.code, self.reliability, strict=True)], 1)
        fits = np.exp(losses.min(1, keepdims=True) - losses)
        return fits / fits.sum(1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(language, score, ambiguous) for each text; texts without a letter are UNKNOWN with score 0."""
        grams = letter_grams(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        fits = self.likelihoods(self.margins(grams))
        ordered = np.sort(fits, 1)
        close = ordered[:, -1] < CLEAR * ordered[:, -2] if fits.shape[1] > 1 else np.zeros(len(texts), bool)
        names = [self.languages[i] if known else UNKNOWN for i, known in zip(fits.argmax(1), grams.has_letter, strict=True)]
        return names, np.where(grams.has_letter, ordered[:, -1], 0.0), close & grams.has_letter


def fit(docs: DataFrame, max_measured: int = MAX_MEASURED) -> LanguageModel:
    """Learn every language that the column lang of docs names, from all texts; rows without one are ignored."""
    named = docs.where(F.col("lang").isNotNull()).select(F.col("doc_id").alias("id"), "text", "lang")
    counts = gram_counts(named)
    languages, code = list(counts), codewords(len(counts))
    bits = code.shape[1]
    shares = np.array([(c + 0.5) / (c.sum() + 0.5 * BUCKETS) for c in counts.values()]).reshape(len(counts), BUCKETS)
    weights = np.zeros((bits, BUCKETS + 1), np.float32)
    for bit, sides in enumerate(code.T):
        weights[bit, :BUCKETS] = np.log(shares[sides > 0].mean(0) / shares[sides < 0].mean(0))
    model = LanguageModel(languages, code, weights, np.zeros(bits), np.ones(bits), np.ones(code.shape))
    return _measured(model, named, max_measured) if bits else model


def _measured(model: LanguageModel, named: DataFrame, max_measured: int) -> LanguageModel:
    """The model with each classifier's threshold, spread and reliability, from a sample of labelled texts."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1_000_000):
            grams = letter_grams(batch["text"])
            margins = pa.array([row.tobytes() for row in model.margins(grams).astype(float)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["lang"], margins], ["lang", "margins"]).filter(pa.array(grams.has_letter))

    sample = named.select("id").orderBy(F.xxhash64("id"), "id").limit(max_measured).distinct()
    rows = named.join(F.broadcast(sample), "id").select("text", "lang").mapInArrow(answer, "lang string, margins binary").collect()
    if not rows:
        return model
    margins = np.frombuffer(b"".join(row["margins"] for row in rows)).reshape(len(rows), -1)
    own = np.array([model.languages.index(row["lang"]) for row in rows])
    # The mean of each language seen stands for it, however many texts it has.
    means = np.array([margins[own == i].mean(0) if (own == i).any() else np.full(margins.shape[1], np.nan) for i in range(len(model.languages))])
    high, low = (np.nan_to_num(np.nanmean(np.where(model.code == side, means, np.nan), 0)) if len(set(own)) > 1 else 0 for side in (1, -1))
    centre = (high + low) / 2 * np.ones(margins.shape[1])
    spread = np.maximum(np.sqrt(np.mean((margins - means[own]) ** 2, 0)), 1e-3)
    right = np.sign(margins - centre) == model.code[own]
    accuracy = np.array([(right[own == i].sum(0) + 1) / ((own == i).sum() + 1) for i in range(len(model.languages))])
    return model._replace(centre=centre, spread=spread, reliability=accuracy / accuracy.mean(1, keepdims=True))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every row of docs.

    The score, from 0 to 1, is the likelihood of the language among all that the model knows. Null
    texts and texts without a letter get `und` and the score 0. Repeated rows are answered each time.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1_000_000):
            names, scores, ambiguous = model.predict(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(ambiguous, pa.bool_())],
                                             ["doc_id", "lang_pred", "score", "ambiguous"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")


def held_out(id_col: str = "doc_id") -> Column:
    """Rows that are never learnt from: a quarter of all ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the named languages of three quarters of them."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
