"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the other corpus tables. The cheap
quality filter runs first. PII is redacted after deduplication and decontamination, because the redaction placeholders
would otherwise affect matching.

Every stage processes full texts of any length and returns no rows for empty input. All stages except the last pass
extra columns through unchanged, regardless of their names or null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hireforge.llm.compression import drop_low_quality
from hireforge.llm.decontamination import drop_contaminated
from hireforge.llm.jaccard import SimilarityConfig, drop_near_duplicates
from hireforge.llm.pieces import encode_pieces
from hireforge.llm.pii import redact_personal_data
from hireforge.llm.queries import PIECE_MODEL, read_table
from hireforge.llm.tokenizer_files import tokenizer_path
from hireforge.sources.scratch import ScratchFolder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, very short, repetitive or incompressible texts. Duplicate rows are evaluated independently."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each cluster.

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows that share an id are kept or dropped together."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. All rows are kept, and null text stays null."""
    redacted = redact_personal_data(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def sentencepiece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and check that its token ids decode back to its text. Null or empty text produces no ids."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("sentencepiece_ids", sentencepiece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output is kept in shared scratch storage until the next stage completes."""
    docs = read_table(spark, sf_dir)
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchFolder(spark)
        docs = scratch.materialize(stage(spark, docs, sf_dir))
        if previous_scratch is not None:
            previous_scratch.folder.remove()
        previous_scratch = scratch
    return docs
