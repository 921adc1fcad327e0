"""End-to-end tests for the corpus pipeline. The email address is synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, length, lit
from pyspark.sql.types import StructType

import corpus_pipeline
from hireforge.llm.pieces import decode_pieces
from hireforge.llm.queries import PIECE_MODEL, read_table
from hireforge.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support.frames import create_arrow_table, to_multiset

BENCHMARK_QUESTION = generate_text(50, 20)
CLEAN_DOCS = {
    1: generate_text(11, 300),
    2: generate_text(12, 20_000),
    None: generate_text(13, 40),
}
PII_DOCS = {3: f"{generate_text(14, 50)} jane@example.com wrote"}
DROPPED_DOCS = {
    4: CLEAN_DOCS[1],
    5: f"{CLEAN_DOCS[1]} and more",
    6: f"{generate_text(15, 90)} {BENCHMARK_QUESTION}",
    7: "spam " * 99,
    8: None,
    9: "",
}


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_corpus(documents):
        schema = StructType.fromDDL(
            "doc_id long, text string, lang string, source string, n_chars long"
        )
        rows = [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in documents
        ]
        pq.write_table(create_arrow_table(rows, schema), tmp_path / "documents.parquet")
        benchmark = create_arrow_table(
            [(0, BENCHMARK_QUESTION)], StructType.fromDDL("item_id long, text string")
        )
        pq.write_table(benchmark, tmp_path / "benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_applies_all_stages_and_preserves_clean_documents(spark, corpus_of):
    encoded_df = corpus_pipeline.run(
        spark,
        corpus_of(
            [*(CLEAN_DOCS | PII_DOCS | DROPPED_DOCS).items(), (4, CLEAN_DOCS[1])]
        ),
    )
    expected = CLEAN_DOCS | {3: PII_DOCS[3].replace("jane@example.com", "[EMAIL]")}
    assert to_multiset(
        decode_pieces(encoded_df, tokenizer_path(PIECE_MODEL))
    ) == to_multiset(expected.items())


def test_non_final_stages_preserve_schema_on_edge_cases(spark, corpus_of):
    corpus_dir = corpus_of(
        [*enumerate(EDGE_CASE_TEXTS), *PII_DOCS.items(), *PII_DOCS.items()]
    )
    docs_df = read_table(spark, corpus_dir).withColumns(
        {"kept": lit(1), "spans": create_map(lit(1), lit(2))}
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, corpus_dir)
        assert result_df.dtypes == docs_df.dtypes and not result_df.isEmpty()
    assert result_df.filter(~col("n_chars").eqNullSafe(length("text"))).isEmpty()


def test_empty_corpus_returns_no_rows(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of([])).collect() == []
