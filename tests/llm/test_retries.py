"""Test that file writes and cross-task aggregations are idempotent when every Python task is retried once."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from hireforge.llm import batches
from hireforge.llm.language_model import TrainingConfig, train_language_model
from hireforge.llm.maxent import ModelShape
from hireforge.llm.token_store import write_token_store
from hireforge.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import create_documents_df, generate_text


@pytest.fixture
def docs(spark):
    return create_documents_df(
        spark, ((doc_id, generate_text(doc_id, 40)) for doc_id in range(30))
    )


@pytest.fixture
def lose_first_attempts(monkeypatch, tmp_path):
    """Each failure notes the files that were being written at that moment, as `<name>.interrupted`."""

    def fail_first_attempt(columns, schema):
        if TaskContext.get().attemptNumber() == 0:
            for temp_file in tmp_path.glob("*/*.draft"):
                (tmp_path / f"{temp_file.name}.interrupted").touch()
            raise OSError("made-up loss of an executor")
        # The module is not patched on executors, so this calls the original function.
        return batches._batch(columns, schema)

    return lambda: monkeypatch.setattr(batches, "_batch", fail_first_attempt)


def test_retries_do_not_duplicate_documents_in_token_store(
    docs, tmp_path, lose_first_attempts
):
    def write_and_read_store(name):
        write_token_store(
            docs,
            str(tmp_path / name),
            tokenizer_path("word_bpe_49k.json"),
            end_id=1,
            shards=2,
        )
        return {
            file.name: file.read_bytes() for file in (tmp_path / name).glob("*.bin")
        }

    baseline_files = write_and_read_store("undisturbed")
    lose_first_attempts()
    assert write_and_read_store("retried") == baseline_files
    assert all(
        any(tmp_path.glob(f"shard-{shard:06d}.*.interrupted")) for shard in range(2)
    )


def test_retries_do_not_double_count_gradients(docs, lose_first_attempts):
    config = TrainingConfig(ModelShape(branching=4, row_bits=8), updates=1)
    baseline_model = train_language_model(docs, config)
    lose_first_attempts()
    retried_model = train_language_model(docs, config)
    assert retried_model.train_tokens == baseline_model.train_tokens
    assert retried_model.maxent.weights == pytest.approx(
        baseline_model.maxent.weights, abs=1e-5
    )
