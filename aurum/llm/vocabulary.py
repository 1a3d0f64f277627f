"""The pieces of a SentencePiece model file."""

from __future__ import annotations

import os
from typing import NamedTuple

from sentencepiece import sentencepiece_model_pb2 as messages

SPACE = "▁"  # how a piece writes a space
NORMAL, BYTE = 1, 6


class Pieces(NamedTuple):
    ids: dict[str, int]  # of ordinary pieces
    scores: dict[str, float]
    surfaces: list[str]  # by id
    kinds: list[int]  # by id
    byte_ids: list[int]  # by byte value
    end_id: int
    character_map: bytes
    dummy_prefix: bool
    trims_spaces: bool


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_pieces(path: str) -> Pieces:
    model = messages.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
    by_name = {p.piece: i for i, p in enumerate(model.pieces) if p.type == BYTE}
    rules = model.normalizer_spec
    return Pieces(
        normal, {p: model.pieces[i].score for p, i in normal.items()},
        [p.piece for p in model.pieces], [p.type for p in model.pieces],
        [by_name[f"<0x{value:02X}>"] for value in range(256)], model.trainer_spec.eos_id,
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces)
