"""Test the transducer against the SentencePiece library, using the public model and variants of its settings."""

import os
from pathlib import Path
from random import Random

import numpy as np
import pytest
import sentencepiece

from cardvigil.llm import queries
from cardvigil.llm.piece_model import parse_model
from cardvigil.llm.tokenization import DEFAULT_MODEL, Tokenizer
from cardvigil.llm.transducer import Transducer
from cardvigil.runtime.frames import create_local_df
from tests.llm.corpus import with_conflicting_columns, documents, create_docs_df, sample
from tests.support import get_data_dir

FRAGMENTS = [*"aabeinst  \n\t.1é▁梦😀\0ﬁ①Ａ　​ｶﾞ́𐍈"]
FRAGMENTS += ["the", "ing", " " * 9, "<s>", "<0x41>", "[MASK]", "Привет"]


def generate_random_texts(count):
    rng = Random(1)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(count)
    ] + ["a" * 5000, " " * 999]


def build_model_variant(name):
    """Return the serialized public model with the named variant's settings applied, without retraining."""
    model_bytes = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    if name == "as published":
        return model_bytes
    model = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto.FromString(model_bytes)
    if "unigram" in name:
        model.trainer_spec.model_type, rng = 1, Random(2)
        for piece in model.pieces[259:]:
            piece.score = -rng.randrange(256, 1024) / 64
    if "normalizing" in name:
        normalizer = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
        spec = type(model.normalizer_spec).FromString(
            normalizer.serialized_normalizer_spec()
        )
        model.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
        model.normalizer_spec.remove_extra_whitespaces = True
    if "without fallback" in name:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    if "reserved" in name:
        model.pieces.add(piece="[MASK]", type=4)
        model.normalizer_spec.add_dummy_prefix = False
    return model.SerializeToString()


@pytest.mark.parametrize(
    "name",
    [
        "as published",
        "normalizing",
        "without fallback",
        "reserved",
        "unigram",
        "normalizing unigram without fallback",
    ],
)
def test_encode_and_decode_match_sentencepiece(name):
    model_bytes = build_model_variant(name)
    rng = Random(3)
    transducer = Transducer(parse_model(model_bytes))
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    for text in generate_random_texts(1500):
        ids = reference.encode(text)
        assert transducer.encode(text).tolist() == ids, text
        random_ids = rng.choices(
            [*ids, *range(4), 0xC3 + 3, 0xA9 + 3, reference.piece_to_id("▁")], k=6
        )
        for sequence in (ids, random_ids):
            assert transducer.decode(np.array(sequence, int)) == reference.decode(
                sequence
            ), sequence


@pytest.mark.parametrize("content", [b"", b"not a model at all", b"\x0a\xff"])
def test_rejects_invalid_model_files(content):
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        parse_model(content)


def test_round_trip_preserves_all_rows(spark):
    tokenizer = Tokenizer.load()
    texts = [None, "", " two  spaces\n", "same", "same", "梦😀x" * 100_000]
    encoded_df = tokenizer.encode(
        with_conflicting_columns(
            create_docs_df(spark, [(None, text) for text in texts])
        )
    )
    rows = tokenizer.decode(encoded_df, text="decoded").collect()
    assert [(row.decoded, row.n_tokens > 0, row.token) for row in rows] == [
        (text or "", bool(text), "mine") for text in texts
    ]
    assert tokenizer.encode(documents(spark, [])).isEmpty()
    assert (
        not tokenizer.encode(documents(spark, ["a▁b"]), verify=True).first().round_trip
    )


def test_invalid_ids_decode_as_unknown(spark):
    ids_df = create_local_df(
        spark, [[None], [[]], [[None, -1, 10**6]]], {"token_ids": "array<int>"}
    )
    assert [row.text for row in Tokenizer.load().decode(ids_df).collect()] == [
        "",
        "",
        " ⁇ " * 3,
    ]


def test_sample_document_tokens_match_sentencepiece(spark):
    reference = sentencepiece.SentencePieceProcessor(model_proto=Tokenizer.load().model)
    rows_by_id = {
        row.doc_id: row
        for row in queries.document_tokens(spark, get_data_dir("sf0.01")).collect()
    }
    assert all(
        rows_by_id[row["doc_id"]].token_ids == reference.encode(row["text"])
        for row in sample("documents")
    )
    assert all(row.round_trip for row in rows_by_id.values())
