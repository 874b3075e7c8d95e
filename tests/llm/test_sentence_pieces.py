"""Test encoding and decoding against the sentencepiece library."""

import hashlib
import os
from itertools import pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_docs_df, prose, with_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tillroll.llm import queries
from tillroll.llm.piece_model import CONTROL, NORMAL, UNKNOWN, PieceModel
from tillroll.llm.prefix_table import PieceDecoder, PieceEncoder
from tillroll.llm.sentence_pieces import decode_ids, encode_texts


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(
        str(model_file), add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel.load(model_file)


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text(" ▁\n\r\t=-*.aeth01<s>é梦😀\0", max_size=80))
def test_encoding_arbitrary_text_matches_sentencepiece(encoder, library, text):
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text)


def test_encoding_repeats_and_concatenated_pieces_matches_sentencepiece(
    model, encoder, library
):
    rng = Random(0)
    texts = [
        f"x{unit * count}y"
        for unit in (" ", "=", "a", "ab", "\r")
        for count in range(70)
    ]
    texts += [
        "".join(rng.choices(model.pieces, k=4)) for _ in range(10_000)
    ] + model.pieces
    encoded = [np.frombuffer(encoder.encode(text), "<u4").tolist() for text in texts]
    assert encoded == library.encode(texts)


def merged(symbols, scores):
    pairs = enumerate(map("".join, pairwise(symbols)))
    candidates = [
        (-scores[pair], index, pair) for index, pair in pairs if pair in scores
    ]
    if not candidates:
        return symbols
    _, index, pair = min(candidates)
    return merged([*symbols[:index], pair, *symbols[index + 2 :]], scores)


@pytest.mark.parametrize("seed", range(5))
def test_prefix_table_matches_naive_bpe_for_random_scores(seed):
    rng = Random(seed)
    multichar_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("ab▁", repeat=size)
    ]
    scores = {
        piece: rng.randrange(6) for piece in [*"ab▁", *rng.sample(multichar_pieces, 70)]
    }
    pieces = ["<unk>", "<s>", "</s>", *scores]
    piece_types = [UNKNOWN, CONTROL, CONTROL, *[NORMAL] * len(scores)]
    encoder = PieceEncoder(PieceModel(pieces, [0, 0, 0, *scores.values()], piece_types))
    for _ in range(500):
        text = "".join(rng.choices("ab ", k=rng.randint(1, 25)))
        expected = merged(list("▁" + text.replace(" ", "▁")), scores)
        assert [
            pieces[token_id]
            for token_id in np.frombuffer(encoder.encode(text), "<u4")[1:-1]
        ] == expected


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng, decoder = Random(1), PieceDecoder(model)
    edge_case_ids = [
        0,
        1,
        2,
        259,
        264,
        28705,
        *(3 + byte for byte in "▁😀 é".encode()),
        258,
    ]
    for _ in range(5000):
        ids = [
            rng.choice([*edge_case_ids, rng.randrange(32_000)])
            for _ in range(rng.randrange(8))
        ]
        assert decoder.decode(np.array(ids, int)) == library.decode(ids), ids
    with pytest.raises(ValueError, match="outside the vocabulary"):
        decoder.decode(np.array([32_000]))


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, model, library, packed):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "😀\0 <s>",
        prose(1, 100_000),
        "ab" * 100_000,
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    decoded_df = decode_ids(encode_texts(docs_df, model, packed=packed), model)
    expected = [(text or "", len(library.encode(text or "")), "row") for text in texts]
    assert_rows_equal(decoded_df.select("decoded", "n_tokens", "row"), expected)


def test_null_ids_decode_to_empty_string(spark, model):
    ids_df = make_df(
        spark, [(None,), ([],), ([1, None, 264],)], "token_ids array<long>"
    )
    assert_rows_equal(
        decode_ids(ids_df, model).select("decoded"), [("",), ("",), ("a",)]
    )


def test_rejects_non_bpe_model(model_file, tmp_path):
    # Patch the serialized model type from BPE to unigram.
    vocab_size_field = b"\x20\x80\xfa\x01"
    patched = model_file.read_bytes().replace(
        b"\x02" + vocab_size_field, b"\x01" + vocab_size_field
    )
    (tmp_path / "unigram.model").write_bytes(patched)
    with pytest.raises(ValueError, match="not of type BPE"):
        PieceModel.load(tmp_path / "unigram.model")


def test_sample_digests_match_sentencepiece(spark, sample, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text)
        payloads = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs_df = queries.read_table(spark, sample, "documents").select("doc_id", "text")
    assert_rows_equal(
        queries.token_digests(spark, sample),
        [compute_digests(*row) for row in docs_df.collect()],
    )
