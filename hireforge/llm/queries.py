"""Corpus operators configured with their production settings and applied to a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from hireforge.llm.compression import evaluate_quality
from hireforge.llm.decontamination import flag_contamination
from hireforge.llm.jaccard import JaccardJoin, SimilarityConfig
from hireforge.llm.language import identify_language, train_language_classifier
from hireforge.llm.language_model import score_texts, train_language_model
from hireforge.llm.pieces import encode_pieces
from hireforge.llm.pii import find_personal_data
from hireforge.llm.pii_patterns import PATTERN_KINDS
from hireforge.llm.quality_classifier import score_quality, train_quality_network
from hireforge.llm.token_counts import count_tokens
from hireforge.llm.token_store import (
    fetch_tokens,
    read_document_locations,
    write_token_store,
)
from hireforge.llm.tokenizer_files import tokenizer_path
from hireforge.sources.scratch import ScratchFolder

PIECE_MODEL = "piece_bpe_32k.model"
STORE_TOKENIZER = "word_bpe_49k.json"
COUNT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document PII pattern match counts by kind, a hash of the matches and all spans as `kind:start:end`."""
    matches = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_table(spark, sf_dir)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def sentencepiece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode back to the original text."""
    return encode_pieces(read_table(spark, sf_dir), tokenizer_path(PIECE_MODEL))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a third of the labels for evaluation."""
    docs = read_table(spark, sf_dir)
    is_holdout = _is_holdout(folds=3, remainder=1)
    network = train_quality_network(
        docs, read_table(spark, sf_dir, "labels").filter(~is_holdout)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, network).select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted
    )


def token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store, read each back by key, and return its offset, length and checksum."""
    store_dir = str(ScratchFolder(spark).folder)
    write_token_store(
        read_table(spark, sf_dir), store_dir, tokenizer_path(STORE_TOKENIZER), END_ID
    )
    tokens_df = fetch_tokens(read_document_locations(spark, store_dir), store_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on the corpus with a seventh held out."""
    docs = read_table(spark, sf_dir)
    is_holdout = _is_holdout(folds=7, remainder=2)
    model = train_language_model(docs.filter(~is_holdout))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return score_texts(docs, model).select(*columns)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word statistics, compression ratio and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, sf_dir))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts_df = count_tokens(read_table(spark, sf_dir), tokenizer_path(COUNT_TOKENIZER))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark passage and how many benchmark items it matches."""
    return flag_contamination(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    return JaccardJoin(
        read_table(spark, sf_dir), SimilarityConfig(shingle_words=3, percent=90)
    ).components()


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation."""
    docs = read_table(spark, sf_dir)
    is_holdout = _is_holdout(folds=5, remainder=0)
    predictions_df = identify_language(
        docs, train_language_classifier(docs.filter(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


JOBS = (
    personal_data,
    sentencepiece_ids,
    quality_scores,
    token_store,
    language_model_scores,
    quality_rules,
    token_counts,
    benchmark_contamination,
    similar_documents,
    languages,
)


def _is_holdout(folds: int, remainder: int) -> Column:
    """Flag holdout rows by CRC32 of the ID, so other tools can reproduce the split. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(remainder)
