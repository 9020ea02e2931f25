import json
import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    generate_fuzz_texts,
    write_corpus,
)
from tests.rows import collect_sorted
from tickloom.llm import queries
from tickloom.llm.token_counts import TokenizerFile, count_tokens

TEXT_FRAGMENTS = [
    *"The the it 's 'S 'll ' t s re 12 3 ½ ² . , ! <| |> <|endoftext|> <|startoftext|> <|ENDOFTEXT|> = < _ ▁".split(),
    *"é e\u0301 \u0301 \u0338 İ ß ẞ ſ K ΟΔΟΣ слово 日本語 한국 \u1161 😀 \U00011f04 × ª ’".split(),
    *[
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u180e",
        "\u200b",
        "\x00",
    ],
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_counter(name: str):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_when_most_pre_tokens_are_rare(spark, name):
    rows = make_edge_case_rows(generate_fuzz_texts(1, TEXT_FRAGMENTS, 3000, 12))
    reference_count = make_reference_counter(name)
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_path(name), common_pre_tokens=40
    )
    expected = [
        (row[0], len((row[1] or "").encode()), reference_count(row[1])) for row in rows
    ]
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        expected
    )


def test_report_flags_only_texts_exceeding_context_length(spark, tmp_path):
    rows = [(1, "a " * 2048), (2, "a " * 2049), (3, None), (4, generate_text(1, 20))]
    report_df = queries.token_counts(spark, write_corpus(tmp_path, rows))
    assert collect_sorted(report_df, "doc_id", "over_limit") == [
        (1, False),
        (2, True),
        (3, False),
        (4, False),
    ]


def test_rejects_cross_word_tokenizers_and_unsupported_file_formats():
    with pytest.raises(ValueError, match="pre-tokens"):
        TokenizerFile(
            ".json", json.dumps({"pre_tokenizer": None, "normalizer": None}).encode()
        ).pre_token_pattern()
    with pytest.raises(ValueError, match="neither"):
        TokenizerFile.read("vocabulary.txt")
