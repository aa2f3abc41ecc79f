import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from deedmart.llm import queries
from deedmart.llm.bpe import DEFAULT_FILE, Tokenizer, decode_tokens, encode_texts
from tests.llm.corpus import index_by_id, documents, make_edge_case_texts

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　'aé漢😀1.!“",
    "  ",
    "'ll",
    "'S",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )


def encode_with_reference_tokenizer(
    reference, texts: list[str | None]
) -> list[list[int]]:
    return [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
)
def test_encode_matches_reference_on_arbitrary_text(tokenizer, library, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == encode_with_reference_tokenizer(library, texts)
    assert tokenizer.decode(encoded).to_pylist() == texts


def test_encodes_concatenated_tokens_long_pieces_and_unicode_ranges(tokenizer, library):
    rng = random.Random(1)
    tokens = [library.decode([id_]).strip() for id_ in range(0, 50_000, 3)]
    texts = ["".join(rng.choices(tokens, k=6)) for _ in range(3000)]
    texts += [
        "a" * 50_001,
        "=" * 9999,
        " " * 5000 + "x",
        "".join(rng.choices("abc", k=50_000)),
    ]
    code_points = [
        *range(0x80, 0xD800, 5),
        *range(0x10000, 0x40000, 23),
        0x558,
        0x11DE0,
    ]
    texts += [" ".join(f"{chr(code_point)}'s" for code_point in code_points)]
    assert tokenizer.encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(library, texts)


def test_decode_matches_reference_on_invalid_token_sequences(tokenizer, library):
    rng = random.Random(2)
    sequences = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=rng.randrange(9))
        for _ in range(999)
    ]
    decoded = tokenizer.decode(
        pa.array([*sequences, None, [None, 64]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        *library.decode_batch(sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_edge_case_documents_round_trip(spark, tokenizer, library):
    texts = make_edge_case_texts()
    encoded_df = encode_texts(documents(spark, list(enumerate(texts)), 1), tokenizer)
    assert index_by_id(encoded_df, "token_ids") == dict(
        enumerate(encode_with_reference_tokenizer(library, texts))
    )
    decoded = index_by_id(decode_tokens(encoded_df, tokenizer), "text")
    assert decoded == {id_: text or "" for id_, text in enumerate(texts)}


def test_round_trip_query_matches_reference_on_corpus(
    spark, library, corpus_dir, corpus_rows
):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    encoded = encode_with_reference_tokenizer(
        library, [text for _, text in corpus_rows]
    )
    result_df = queries.token_round_trips(spark, corpus_dir)
    assert index_by_id(result_df, *result_df.columns[1:]) == {
        id_: (len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for (id_, text), ids in zip(corpus_rows, encoded)
    }


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
