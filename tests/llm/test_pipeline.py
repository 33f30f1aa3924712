"""Test the pipeline end to end on a synthetic corpus with a test case for each stage."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error, upper

import corpus_pipeline
from scorelake.llm.packing import sequence_costs
from scorelake.session import map_concurrently
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)
from tests.llm.test_packing import assert_packs_exactly
from tests.llm.test_token_counts import count_sentencepiece_tokens
from tests.llm.test_toxicity import KNOWN_INSULTS, generate_corpus

BENCHMARK_ITEM = generate_text("item", 30)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = generate_corpus(range(400), KNOWN_INSULTS)
    texts += [
        texts[99],
        f"{texts[101]} edited",
        None,
        "",
        f"{generate_text('host', 50)} {BENCHMARK_ITEM}",
    ]
    texts += [f"{generate_text('letter', 30)} jo@example.org"]
    labels = {doc_id: int(doc_id % 8 == 0) for doc_id in range(300)}
    data_dir = write_corpus(tmp_path, texts, labels, [BENCHMARK_ITEM])
    packed = corpus_pipeline.run(spark, data_dir, output_dir=data_dir)

    remaining_ids = set(range(len(texts)))
    dropped_ids_by_stage = [set(range(0, 400, 8)), {400, 401, 403}, {404}, set()]
    for (stage, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage_output = pq.read_table(tmp_path / stage)
        remaining_ids -= dropped_ids
        assert stage_output.column_names == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]
        assert sorted(stage_output["doc_id"].to_pylist()) == sorted(remaining_ids)

    texts[405] = texts[405].replace("jo@example.org", "[EMAIL]")
    expected = [
        (doc_id, texts[doc_id], len(texts[doc_id] or ""))
        for doc_id in sorted(remaining_ids)
    ]
    assert (
        collect_sorted_rows(stage_output.select(["doc_id", "text", "n_chars"]))
        == expected
    )
    lengths = list(
        zip(
            sorted(remaining_ids),
            count_sentencepiece_tokens([text for _, text, _ in expected]),
        )
    )
    assert_packs_exactly(packed.toArrow().to_pylist(), lengths, sequence_costs())


def test_stages_handle_edge_cases_and_preserve_conflicting_columns(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], {}, [BENCHMARK_ITEM])
    conflicting_columns = (
        "score",
        "predicted",
        "contaminated",
        "n_words",
        "spans",
        "masked_text",
        "n_tokens",
    )
    docs = create_documents_df(
        spark,
        with_edge_case_rows([generate_text(1, 40), BENCHMARK_ITEM]),
        *conflicting_columns,
        "extra_0",
    )
    results = map_concurrently(
        spark,
        lambda stage: stage[1](spark, docs, data_dir).toArrow(),
        corpus_pipeline.STAGES,
    )
    assert [len(result) for result in results[:4]] == [14, 7, 11, 14]
    for result in results[:4]:
        assert result.column_names == docs.columns
        assert set(collect_sorted_rows(result.select(conflicting_columns))) == {
            conflicting_columns
        }
    assert results[4]["piece"].to_pylist().count(0) == 14


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, [])).count() == 0


def test_resumes_from_stage_with_failed_write(spark, tmp_path, monkeypatch):
    source = write_corpus(tmp_path, ["a", "b", "c"], {}, [])
    output = tmp_path / "out"
    calls = []

    def stable_stage(spark, docs, sf_dir):
        calls.append("steady")
        return docs.filter("doc_id > 0")

    def flaky_stage(spark, docs, sf_dir):
        calls.append("flaky")
        should_fail = calls.count("flaky") == 1
        return docs.withColumn(
            "text", upper(raise_error("disk full") if should_fail else "text")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("steady", stable_stage), ("flaky", flaky_stage)]
    )
    argv = ["--source", source, "--output", str(output)]
    with pytest.raises(Exception, match="disk full"):
        corpus_pipeline.main(argv)
    assert [stage_dir.name for stage_dir in output.iterdir()] == ["steady"]
    with pytest.raises(FileExistsError, match="steady"):
        corpus_pipeline.main(argv)

    corpus_pipeline.main([*argv, "--resume"])
    result = corpus_pipeline.run(spark, source, str(output), resume=True)
    assert collect_sorted_rows(result.select("doc_id", "text")) == [(1, "B"), (2, "C")]
    assert calls == ["steady", "flaky", "flaky"]
