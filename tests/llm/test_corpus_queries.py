"""Test the built-in corpus queries on sample data against SQL or Python references."""

import hashlib
import zlib

import pyarrow.parquet as pq

from scorelake.llm import queries
from scorelake.llm.packing import sequence_costs
from scorelake.llm.pii.patterns import KINDS
from scorelake.llm.secrets.scan import BASE_RULES, Rule
from tests.answers import Answer, parametrize_queries
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.test_near_duplicates import naive_clusters
from tests.llm.test_packing import assert_packs_exactly
from tests.llm.test_pii import naive_spans
from tests.llm.test_secrets import naive_secrets
from tests.llm.test_token_counts import count_sentencepiece_tokens

LICENSE_NOTICES = {
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "GNU General Public License, version 3": "GPL-3.0",
    "Apache License, Version 2.0": "Apache-2.0",
    "the MIT License": "MIT",
    "All rights reserved": "all-rights-reserved",
}


def read_documents(result: Answer) -> list[tuple[int, str]]:
    path = f"{result.data_dir}/documents.parquet"
    return collect_sorted_rows(pq.read_table(path, columns=["doc_id", "text"]))


def build_span_report(doc_id: int, spans: list[tuple], kinds: list[str]) -> tuple:
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    counts = (sum(span[0] == kind for span in spans) for kind in kinds)
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


@parametrize_queries(
    queries.url_filter,
    queries.quality_rules,
    queries.benchmark_contamination,
    on=["medium_dir"],
)
def test_matches_reference_sql(answer):
    assert_matches_sql(answer.table, answer.query, answer.data_dir)


@parametrize_queries(queries.secret_scan, on=["medium_dir"])
def test_secret_scan(answer):
    rules = [
        BASE_RULES[0],
        Rule("access", "AKIA[A-Z0-9]+", 20),
        Rule("hex", "[0-9a-f]+", 24),
    ]
    kinds = [rule.kind for rule in rules]
    expected = [
        build_span_report(i, naive_secrets(text, rules), kinds)
        for i, text in read_documents(answer)
    ]
    assert [row[:-1] for row in collect_sorted_rows(answer.table)] == expected


@parametrize_queries(queries.personal_data, on=["medium_dir"])
def test_pii_detection(answer):
    expected = [
        build_span_report(i, naive_spans(text), KINDS)
        for i, text in read_documents(answer)
    ]
    rows = collect_sorted_rows(answer.table)
    assert [row[:-1] for row in rows] == expected
    rows_with_extra_spans = [
        row for row in rows if hashlib.sha256(row[-1].encode()).hexdigest() != row[-2]
    ]
    assert len(rows_with_extra_spans) < 0.01 * len(rows)


@parametrize_queries(queries.token_counts, on=["medium_dir"])
def test_token_counts(answer):
    ids, texts = zip(*read_documents(answer))
    counts = count_sentencepiece_tokens(texts)
    expected = [
        (i, len(text.encode()), n, n > 4096) for i, text, n in zip(ids, texts, counts)
    ]
    assert collect_sorted_rows(answer.table) == expected


@parametrize_queries(queries.packed_sequences, on=["medium_dir"])
def test_packing(answer):
    ids, texts = zip(*read_documents(answer))
    lengths = list(zip(ids, count_sentencepiece_tokens(texts)))
    assert_packs_exactly(answer.table.to_pylist(), lengths, sequence_costs())


@parametrize_queries(queries.toxicity_scores, on=["medium_dir"])
def test_toxicity_accuracy_on_held_out_data(answer):
    path = f"{answer.data_dir}/labels.parquet"
    labels = dict(collect_sorted_rows(pq.read_table(path, columns=["doc_id", "toxic"])))
    outcomes = []
    for doc_id, held_out, score, predicted in collect_sorted_rows(answer.table):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert predicted == (score >= 0.7)
        if held_out and doc_id in labels:
            outcomes.append((labels[doc_id], predicted))
    assert outcomes.count((0, 1)) <= 0.02 * outcomes.count((0, 0))
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))


@parametrize_queries(queries.duplicate_classes, on=["medium_dir"])
def test_duplicate_clusters(answer):
    assert [row[1:] for row in collect_sorted_rows(answer.table)] == naive_clusters(
        read_documents(answer)
    )


@parametrize_queries(queries.license_scan, on=["medium_dir"])
def test_license_scan(answer):
    for (_, text), (*_, spans) in zip(
        read_documents(answer), collect_sorted_rows(answer.table), strict=True
    ):
        detected = {span.split(":")[0] for span in spans.split(",") if span}
        normalized = " ".join(text.split())
        assert detected == {
            name for notice, name in LICENSE_NOTICES.items() if notice in normalized
        }
