"""SentencePiece encoding that knows which source bytes every piece came from, and its decoding."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as messages

from aurum.llm.tables import read_corpus
from aurum.llm.vocabulary import BYTE, NORMAL, SPACE, load_pieces, tokenizer_path
from aurum.llm.words import bounded

# No piece joins a letter with a space after it, so long texts are cut there and segmented in parts.
PART_LETTERS = 50_000
CUT = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")


class CharacterMap:
    """A model's compiled normalisation rules: a double-array trie over UTF-8 bytes and its replacements.

    Of a trie unit, bits 10-30 (shifted by 8 more if bit 9 is set) lead to the children, bit 8 says
    that a rule ends there, and the lowest byte is the unit's own label.
    """

    def __init__(self, data: bytes):
        size = int.from_bytes(data[:4], "little")
        self.units = np.frombuffer(data, np.uint32, size // 4, 4).tolist()
        self.replacements = data[4 + size :]

    def longest(self, source: bytes, at: int) -> tuple[str, int] | None:
        """The replacement for the longest rule that source has at this place, and the rule's bytes."""
        found = None
        place = self.children(0, self.units[0])
        for end in range(at, len(source)):
            place ^= source[end]
            unit = self.units[place] if place < len(self.units) else 0
            if unit & 0x800000FF != source[end]:
                break
            place = self.children(place, unit)
            if unit >> 8 & 1:
                begin = self.units[place] & 0x7FFFFFFF
                found = self.replacements[begin : self.replacements.index(0, begin)].decode(), end + 1 - at
        return found

    @staticmethod
    def children(place: int, unit: int) -> int:
        return place ^ (unit >> 10) << ((unit & 0x200) >> 6)


class PieceCodec:
    """Encodes and decodes texts as a model with byte pieces does."""

    def __init__(self, path: str):
        self.model = load_pieces(path)
        self.rules = CharacterMap(self.model.character_map) if self.model.character_map else None
        plain = messages.ModelProto()
        with open(path, "rb") as file:
            plain.ParseFromString(file.read())
        plain.normalizer_spec.Clear()  # parts come normalised
        plain.normalizer_spec.name = "identity"
        plain.normalizer_spec.add_dummy_prefix = plain.normalizer_spec.remove_extra_whitespaces = False
        self.segmenter = SentencePieceProcessor(model_proto=plain.SerializeToString())
        value = {piece: i for i, piece in enumerate(self.model.byte_ids)}
        self.surfaces = [
            surface.replace(SPACE, " ").encode() if kind == NORMAL else bytes([value[i]]) if kind == BYTE else b""
            for i, (surface, kind) in enumerate(zip(self.model.surfaces, self.model.kinds, strict=True))]
        self.surfaces[self.segmenter.unk_id()] = " ⁇ ".encode()
        self.lengths = np.array([len(surface) for surface in self.model.surfaces])
        self.is_byte = np.array(self.model.kinds) == BYTE
        self.continues = np.zeros(len(self.lengths), bool)  # bytes inside a character
        self.continues[self.model.byte_ids[0x80:0xC0]] = True

    def segment(self, normalized: str) -> np.ndarray:
        """The ids of normalised text."""
        ids, begin = [], 0
        while begin < len(normalized):
            cut = CUT.search(normalized, begin + PART_LETTERS)
            end = cut.start() if cut else len(normalized)
            ids += self.segmenter.encode(normalized[begin:end])
            begin = end
        return np.array(ids, np.int32)

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text, and for each of its characters and its end the source byte where that begins."""
        model = self.model
        if not text:
            return "", np.zeros(1, np.int64)
        if self.rules is None and not model.trims_spaces:
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            origins = np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
            first = [0, 0] if model.dummy_prefix else [0]
            return SPACE * model.dummy_prefix + text.replace(" ", SPACE), np.concatenate([first, origins])
        source, at = text.encode(), 0
        out: list[str] = []
        origins: list[int] = []
        after_space = model.trims_spaces
        while at < len(source):
            found = self.rules.longest(source, at) if self.rules else None
            if found is None:
                size = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                found = source[at : at + size].decode(), size
            for letter in found[0]:
                if letter != " " or not after_space:
                    out.append(SPACE if letter == " " else letter)
                    origins.append(at)
                after_space = letter == " " and model.trims_spaces
            at += found[1]
        while model.trims_spaces and out and out[-1] == SPACE:
            out.pop()
            at = origins.pop()
        if out and model.dummy_prefix:
            out.insert(0, SPACE)
            origins.insert(0, origins[0])
        return "".join(out), np.array([*origins, at])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids with the end id, and the source byte after each piece; it begins where the one before ends."""
        normalized, origins = self.normalize(text)
        ids = self.segment(normalized)
        # Of a character's byte pieces, the last one stands for it.
        last = np.append(~self.continues[ids[1:]], True)[: len(ids)]
        lengths = np.where(self.is_byte[ids], last, self.lengths[ids])
        return np.append(ids, np.int32(self.model.end_id)), np.append(origins[np.cumsum(lengths)], origins[-1])

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode(errors="replace")
        prefix = 0
        for i in ids if self.model.dummy_prefix or self.model.trims_spaces else []:
            spaced = self.model.surfaces[i].startswith(SPACE)
            prefix += spaced
            if self.surfaces[i] and (len(self.surfaces[i]) > spaced or not self.model.trims_spaces):
                break
        return text[prefix:]


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    """One codec for each Python worker, which keeps it from task to task."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, ends) for every row: piece ids with the end id, and the source byte after each piece.

    A null text is an empty one and has only the end id.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(path)
        for batch in bounded(batches, "text"):
            ids, ends = zip(*(codec.encode(text.as_py() or "") for text in batch["text"]), strict=True)
            starts = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in ids])]), pa.int32())
            lists = [pa.ListArray.from_arrays(starts, pa.array(np.concatenate(x).astype(np.int32))) for x in (ids, ends)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *lists], ["doc_id", "ids", "ends"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids, text) for every row of (doc_id, ids)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(path)
        for batch in batches:
            texts = [codec.decode(ids.values.tolist()) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode its ids and report the digests of both."""
    path = tokenizer_path("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read_corpus(spark, tables_dir, "documents"), path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
