import os
import random
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, decoders

from ludomart.llm import bpe
from ludomart.llm.jobs import standard_tokenizer
from ludomart.runtime.session import temporary_settings
from tests.llm.corpora import CLASHING_NAMES, documents
from tests.support import assert_rows_equal, get_executed_plan, to_row_tuples

# Synthetic fragments covering interactions of normalization, pre-tokenization and special tokens.
FRAGMENTS = [
    *"the Word J İ ß É é 's 'LL ' . , !? \" ) % $ # = < > | 7 3.14 ² 漢 👍 Σ".split(),
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "̌", "́", "̸", "क़"],
    *[" ", " ", "\n", "\x0b", "\x1c", "\x85", " ", " ", "​", "\x00"],
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(standard_tokenizer())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("broadcast_words", [0, 300])
def test_edge_case_token_ids_match_reference_tokenizer(
    odd_docs, odd_rows, library, broadcast_words
):
    encoded = bpe.encode(odd_docs, standard_tokenizer(), broadcast_words).toArrow()
    expected = [(row[0], encode_token_ids(library, row[1])) for row in odd_rows]
    expected_with_bytes = [
        (*row, struct.pack(f"<{len(row[1])}I", *row[1])) for row in expected
    ]
    assert_rows_equal(
        to_row_tuples(encoded, ["doc_id", "ids", "id_bytes"]), expected_with_bytes
    )
    passthrough_columns = [name for name in CLASHING_NAMES if name != "ids"]
    assert set(to_row_tuples(encoded, passthrough_columns)) == {
        tuple(passthrough_columns)
    }


def test_edge_case_round_trip_matches_reference_tokenizer(spark, library):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(1500)]
    encoded_df = bpe.encode(
        documents(spark, list(enumerate(texts))), standard_tokenizer()
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        decoded_rows = to_row_tuples(
            bpe.decode(encoded_df, standard_tokenizer()), ["doc_id", "decoded"]
        )
    expected = [
        library.decode(encode_token_ids(library, text), skip_special_tokens=False)
        for text in texts
    ]
    assert_rows_equal(decoded_rows, enumerate(expected))


def test_each_distinct_word_is_encoded_once(spark, library):
    docs_df = documents(spark, [(1, "to be, or not to be"), (2, "be")])
    counts = {"to": 2, "be": 3, ",": 1, "or": 1, "not": 1}
    expected = [
        (word, count, encode_token_ids(library, word)) for word, count in counts.items()
    ]
    assert_rows_equal(bpe.build_word_table(docs_df, standard_tokenizer()), expected)


def test_decoding_skips_unknown_ids_and_needs_no_shuffle(spark, library):
    token_id_lists = [None, [], [None, -1, 10**6], [5, 10**6, 5, None, 49407]]
    decoded_df = bpe.decode(
        spark.createDataFrame(pa.table({"ids": token_id_lists})), standard_tokenizer()
    )
    assert_rows_equal(
        decoded_df, [("",)] * 3 + [(library.decode([5, 5, 49407], False),)]
    )
    plan = get_executed_plan(decoded_df)
    assert "BroadcastHashJoin" in plan and "Exchange hash" not in plan


def test_uses_tokenizer_decoder_but_ignores_truncation(spark, library, tmp_path):
    tokenizer = Tokenizer.from_str(library.to_str())
    tokenizer.decoder = decoders.BPEDecoder()
    tokenizer.enable_truncation(2)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    encoded_df = bpe.encode(documents(spark, [(1, "Zyxwv  quite UNHEARD of")]), path)
    assert bpe.decode(encoded_df, path).first().decoded == "zyxwv quite unheard of"


def test_rejects_whitespace_preserving_tokenizer(no_docs):
    with pytest.raises(ValueError, match="word by word"):
        bpe.encode(
            no_docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
