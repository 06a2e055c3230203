"""Test BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from shirepulse.errors import ShirepulseError
from shirepulse.frames import create_literal_df
from shirepulse.llm import bpe, queries
from shirepulse.llm.tables import read_corpus_table
from shirepulse.llm.texts import to_flat_bytes
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, prose


@pytest.fixture(scope="module")
def codec() -> bpe.BytePairCodec:
    return bpe.BytePairCodec.from_file()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY_FILE)
    )


def encode_with_reference(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def assert_matches_reference(codec, tokenizer, texts: list[str], **options) -> None:
    token_ids = codec.encode(pa.array(["before", *texts], pa.string())[1:], **options)
    for text, actual, expected in zip(
        texts,
        token_ids.to_pylist(),
        encode_with_reference(tokenizer, texts),
        strict=True,
    ):
        assert actual == expected, ascii(text[:200])
    assert codec.decode(token_ids) == texts


def test_random_edge_case_fragments_match_reference(codec, library):
    rng = random.Random(1)
    fragments = [*"   '''\n\t\r\x0b\x1c\x85\xa0\u2003\u200b\0stmdaSqz1²!.é字😀\u0301"]
    fragments += ["re", "ve", "ll", "<|endoftext|>", "<|"]
    assert_matches_reference(
        codec,
        library,
        ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(40_000)],
    )
    long_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)
    ]
    assert_matches_reference(codec, library, long_texts, stretch_bytes=1)


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.text(), min_size=1))
def test_arbitrary_text_matches_reference(codec, library, texts):
    assert_matches_reference(codec, library, texts)


def test_long_runs_without_split_points_match_reference(codec, library):
    assert_matches_reference(
        codec,
        library,
        [unit * 30_001 for unit in ("a", "=", " ", "ab", "0", "\n", "字")],
    )


def test_splits_words_at_byte_pairs_absent_from_all_tokens(codec):
    assert codec.fragment_bounds(
        *to_flat_bytes(pa.array(["the thejqxthe"]))
    ).tolist() == [0, 3, 8, 9, 13]


def test_decoding_random_ids_matches_reference(codec, library):
    rng = random.Random(2)
    id_sequences = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(rng.randrange(7))]
        for _ in range(5000)
    ]
    assert codec.decode(
        pa.array(id_sequences, pa.list_(pa.int32()))
    ) == library.decode_batch(id_sequences, skip_special_tokens=False)


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ShirepulseError, match="plain byte-level"):
        bpe.BytePairCodec.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_query_matches_reference_on_sample_data(spark, sample_dir, library):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = read_corpus_table(spark, sample_dir, "documents").fillna("").collect()
    expected = [
        (
            doc.doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(doc.text),
        )
        for doc, token_ids in zip(
            docs,
            encode_with_reference(library, [doc.text for doc in docs]),
            strict=True,
        )
    ]
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark, codec):
    rows = [
        (1, None),
        (2, ""),
        *[(3, " twice")] * 2,
        (None, "<|endoftext|>"),
        (4, prose(1, 300_000)),
    ]
    decoded = bpe.decode(bpe.encode(documents(spark, rows), codec), codec)
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in rows])
    invalid_ids = create_literal_df(
        spark, [(1, None), (2, [64, None, -1, 65])], "doc_id bigint, ids array<int>"
    )
    assert_same_rows(bpe.decode(invalid_ids, codec), [(1, ""), (2, "ab")])
