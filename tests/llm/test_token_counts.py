"""Test token counts against the tokenizer libraries, and test the token count cache."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lower

from scorelake.llm.columns import sanitize_text
from scorelake.llm.token_counts import count_tokens
from scorelake.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    collect_added_columns,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"
TEXTS = [
    "Hello, world.\nAgain",
    "  two  spaces ▁ and ▁▁marks   ",
    "<s> </s> <unk> <|endoftext|>",
]
TEXTS += [" ", " " * 70, "日本語のテキスト 𝔘", "\0\0a\x01", "-" * 300, "<0x0A>\r\n\r\n"]


def count_sentencepiece_tokens(texts: list[str | None]) -> list[int]:
    path = str(Path(os.environ["TOKENIZER_DIR"], PIECES))
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [len(model.encode(text or "")) for text in texts]


def generate_mixed_character_texts(count: int) -> list[str]:
    """Return texts that cover every adjacent pair of character types."""
    alphabet = sorted(set("".join(TEXTS) + generate_text(0, 20)))
    return [
        "".join(
            alphabet[i * step % len(alphabet)] * (1 + i % 3 // 2) for i in range(60)
        )
        for step in range(count)
    ]


def test_token_counts_match_sentencepiece(spark, tmp_path):
    rows = with_edge_case_rows(
        [*TEXTS, *generate_mixed_character_texts(100)], long_words=100_000
    )
    docs_df = create_documents_df(spark, rows, "n_tokens", "content")
    counts = collect_added_columns(
        docs_df,
        count_tokens(docs_df, Tokenizer.named(PIECES), str(tmp_path)),
        "n_tokens",
    )
    assert [count for (count,) in counts] == count_sentencepiece_tokens(
        [text for _, text in rows]
    )


def test_token_counts_match_huggingface_tokenizers(spark):
    model = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], BYTES))
    )
    docs_df = create_documents_df(spark, list(enumerate([*TEXTS, ""])))
    counts_df = docs_df.withColumn("n", Tokenizer.named(BYTES).count(sanitize_text()))
    expected = [
        (len(model.encode(text, add_special_tokens=False)),) for text in [*TEXTS, ""]
    ]
    assert collect_added_columns(docs_df, counts_df, "n") == expected


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    tokenizer = Tokenizer.named(PIECES)

    def run_and_get_commit_sizes(*texts: str | None) -> list[int]:
        docs_df = create_documents_df(spark, list(enumerate(texts)))
        counts = collect_added_columns(
            docs_df, count_tokens(docs_df, tokenizer, str(tmp_path), lower), "n_tokens"
        )
        assert [count for (count,) in counts] == count_sentencepiece_tokens(
            [t and t.lower() for t in texts]
        )
        return [
            len(pq.read_table(path)) for path in sorted(tmp_path.glob("*/commit-*"))
        ]

    assert run_and_get_commit_sizes() == []
    assert run_and_get_commit_sizes("one", "ONE", "one", None, "") == [2]
    assert run_and_get_commit_sizes("one", "two words") == [2, 1]
    assert run_and_get_commit_sizes("Two Words", None) == [2, 1]
    assert [path.name for path in tmp_path.iterdir()] == [tokenizer.version]


def test_each_vocabulary_has_its_own_version():
    versions = [Tokenizer.named(name).version for name in (PIECES, PIECES, BYTES)]
    assert versions[0] == versions[1] != versions[2]
    with pytest.raises(ValueError, match="model or .json"):
        Tokenizer("vocabulary.txt")
