import itertools
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as messages
from tokenizers import Tokenizer

from aurum.llm.mixing import LEVELS, OTHERS, WEIGHTS, draw, leaf_budgets
from aurum.llm.packed_ids import pack, unpack
from aurum.llm.piece_encoding import PieceCodec, decode_pieces, encode_pieces
from aurum.llm.token_counts import PRE_TOKEN, TokenTrie, count_tokens, unigram_scores
from aurum.llm.token_files import read_token_files, write_token_files
from aurum.llm.vocabulary import SPACE
from samples import TEXTS
from pyspark.sql import functions as F

LETTERS = "ab  \n▁é漢😀!1<s>/́ﬁ\xa0 '"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**32 - 1)), max_size=1500), st.integers(0, 6))
def test_packed_ids_round_trip(values, block):
    ids = np.array(values, np.uint32)
    data = pack(ids)
    assert (unpack(data) == ids).all()
    assert (unpack(data, block, block + 2) == ids[block * 256 : (block + 2) * 256]).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, tokenizers, scratch):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    write_token_files(docs, f"{scratch}/tokens", path)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in read_token_files(spark, f"{scratch}/tokens").collect()}
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], np.uint32)
        assert (got[i].start, got[i].n_tokens, zlib.crc32(got[i].tokens)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_files(docs.limit(0), f"{scratch}/empty", path)
    assert read_token_files(spark, f"{scratch}/empty").count() == 0


@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc", "nfkc_cf"])
def test_pieces_match_the_library(tokenizers, scratch, rules):
    model = messages.ModelProto()
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    if rules != "identity":
        rule_set = messages.ModelProto()
        rule_set.ParseFromString(SentencePieceNormalizer(rule_name=rules).serialized_model_proto())
        model.normalizer_spec.precompiled_charsmap = rule_set.normalizer_spec.precompiled_charsmap
        model.normalizer_spec.remove_extra_whitespaces = True
    path = f"{scratch}/pieces.model"
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    codec, library = PieceCodec(path), SentencePieceProcessor(model_file=path)

    @settings(max_examples=300, deadline=None)
    @given(st.text(LETTERS, max_size=40))
    def same(text):
        ids, ends = codec.encode(text)
        assert ids.tolist() == library.encode(text, add_eos=True)
        assert codec.decode(ids.tolist()) == library.decode(ids.tolist())
        assert (np.diff(ends) >= 0).all() and ends[-1] <= len(text.encode())

    same()


def test_piece_spans_point_to_the_source(spark, docs, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    encoded = encode_pieces(docs, path)
    decoded = {r.doc_id: r.text for r in decode_pieces(encoded, path).collect()}
    assert decoded == {i: text or "" for i, text in enumerate(TEXTS)}
    codec = PieceCodec(path)
    source = "Hello  wörld 漢"
    ids, ends = codec.encode(source)
    spans = [source.encode()[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
    assert b"".join(spans).decode() == source and spans[0] == b"Hello"
    assert encode_pieces(docs.limit(0), path).count() == 0


def test_token_counts_match_a_unigram_library_model(spark, docs, tokenizers, scratch):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    scores, model = unigram_scores(path), messages.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = messages.TrainerSpec.UNIGRAM
    for piece in model.pieces:
        if piece.type == 1:
            piece.score = scores.get(piece.piece, -1e4)
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, path).collect()}
    for i in (3, 4, 5, 6, 7, 8, 10):  # words of letters only; others are cut into pre-tokens first
        words = [part for w in TEXTS[i].split() for part in [w.rstrip("0123456789")]]
        if all(w == v for w, v in zip(words, TEXTS[i].split(), strict=True)):
            assert got[i] == (len(words), sum(len(library.encode(w)) for w in words))
    assert got[0] == got[1] == got[2] == (0, 0) and SPACE in scores


def test_counts_match_trying_every_segmentation():
    rng, letters = random.Random(3), "abc1!_é▁"
    scores = {letter: -4.0 for letter in "abc1!▁"} | {"".join(rng.choices(letters[:6], k=rng.randint(2, 4))): -rng.randint(8, 40) / 4 for _ in range(60)}
    scores |= {SPACE + piece: score - 0.25 for piece, score in list(scores.items())[:30]}
    trie = TokenTrie(scores, max_words=40)

    def every(text):  # (score, tokens) of all segmentations
        if not text:
            return [(0.0, 0)]
        first = [(text[:n], scores[text[:n]], 1) for n in range(1, len(text) + 1) if text[:n] in scores]
        if text[0] not in scores:
            first.append((text[0], trie.unknown, len(text[0].encode())))
        return [(score + s, tokens + n) for piece, score, tokens in first for s, n in every(text[len(piece):])]

    for _ in range(40):  # made-up words of letters, digits and signs
        words = ["".join(rng.choices(letters[:7], k=rng.randint(1, 8))) for _ in range(20)]
        for word, got in zip(words, trie.count([[word.encode()] for word in words]), strict=True):
            options = [every(part) for part in PRE_TOKEN.findall(SPACE + word)]
            best = [{n for s, n in own if s == max(own)[0]} for own in options]
            assert got in {sum(choice) for choice in itertools.product(*best)}, word


def test_budgets_pass_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", "1", 10), ("a", "x", "2", 1000), ("a", "y", "1", 1000), ("b", "x", "1", 50), ("c", "x", "1", 99)], "domain string, lang string, source string, n_tokens long")
    weights = {"domain": {"a": 1.0, "b": 1.0}}
    got = {tuple(r[c] for c in LEVELS): round(r.budget) for r in leaf_budgets(leaves, weights, 400 / 2159, 1).collect()}
    # b can give only 50 of 200, so a gives 350: half from each language, and source 1 of x only 10.
    assert got == {("a", "x", "1"): 10, ("a", "x", "2"): 165, ("a", "y", "1"): 175, ("b", "x", "1"): 50}


def budgets_of_languages(spark, tokens, weights, share, **options):
    leaves = spark.createDataFrame([("curated", lang, "1", n) for lang, n in tokens.items()], "domain string, lang string, source string, n_tokens long")
    return {r.lang: round(r.budget) for r in leaf_budgets(leaves, weights, share, 1, **options).collect()}


def test_unlisted_languages_share_a_weight(spark):
    tokens = {"en": 1000, "it": 300, "nl": 100}
    assert budgets_of_languages(spark, tokens, {"lang": {"en": 0.8, OTHERS: 0.2}}, 0.5) == {"en": 560, "it": 105, "nl": 35}
    assert min(budgets_of_languages(spark, tokens, WEIGHTS, 0.5).values()) > 0


def test_all_is_drawn_where_tokens_meet_the_weights(spark):
    weights = {"lang": {"en": 0.75, "de": 0.25}}
    assert budgets_of_languages(spark, {"en": 750, "de": 250}, weights, 0.8, extend=True) == {"en": 750, "de": 250}
    assert budgets_of_languages(spark, {"en": 750, "de": 225}, weights, 0.8, extend=True) == {"en": 675, "de": 225}
    assert budgets_of_languages(spark, {"en": 900, "de": 100}, weights, 0.8, extend=True) == {"en": 700, "de": 100}


def test_draws_follow_the_weights(spark, tokenizers):
    docs = spark.range(3000).selectExpr("id doc_id", "repeat('the ', 1 + cast(id % 7 as int)) text", "'en' lang", "if(id % 3 = 0, 'b', 'a') source")
    options = dict(tokenizer=os.path.join(tokenizers, "piece_bpe_32k.model"), domain=F.col("source"), weights={"domain": {"a": 0.3, "b": 0.7}}, share=0.6, max_epochs=2)
    drawn = draw(docs, **options)
    share = {r.source: r.n for r in drawn.groupBy("source").agg(F.sum(F.length("text") / 4).alias("n")).collect()}
    assert drawn.columns == docs.columns and abs(share["b"] / sum(share.values()) - 0.7) < 0.01 and abs(sum(share.values()) / 12000 - 0.6) < 0.01
    assert drawn.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
    assert draw(docs.limit(0), **options).count() == 0
