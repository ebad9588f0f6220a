"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last return the `documents` schema,
with `n_chars` kept in sync with the text. The first stage drops null and empty texts; an empty table passes through.
No stage truncates long texts, and extra columns are passed through unchanged, regardless of their names.

Documents are not deduplicated until the fourth stage. The two earlier stages that count line frequencies therefore
count each group of exact or near-duplicates once; otherwise they would treat its text as boilerplate and drop the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import column
from riskloom.llm.jaccard import find_jaccard_components
from riskloom.llm.line_dedup import drop_boilerplate
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality_rules import apply_quality_rules
from riskloom.llm.queries import (
    MIN_QUALITY,
    PACKING_TOKENIZER,
    read_corpus_table,
    quality_model,
)
from riskloom.llm.tokenizer_files import tokenizer_path
from riskloom.llm.workspace import Workspace
from riskloom.runtime import materialize_lookup


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original row in a struct to avoid collisions with added columns."""
    return docs.select(
        "doc_id",
        "source",
        "text",
        F.struct(*map(column, docs.columns)).alias("document"),
    )


def _unnest_with_updated_text(nested_df: DataFrame) -> DataFrame:
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    field_names = nested_df.schema["document"].dataType.names
    return nested_df.select(
        *(
            updated_columns.get(name, F.col("document")[name]).alias(name)
            for name in field_names
        )
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's most frequent lines, and drop documents that are short, repetitive or lost too much text."""
    return _unnest_with_updated_text(
        apply_quality_rules(_nest_documents(docs), copies_once=True).filter("kept")
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scored below `MIN_QUALITY` by the line model trained on the labelled documents in `sf_dir`."""
    scored_df = quality_model(spark, sf_dir).score(_nest_documents(docs))
    return scored_df.filter(F.col("score") >= MIN_QUALITY).select("document.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that still appear in over one percent of a source's documents, then drop blank documents."""
    return _unnest_with_updated_text(
        drop_boilerplate(_nest_documents(docs), copies_once=True).filter(
            F.col("text").rlike(r"\S")
        )
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group and one row per id.

    Documents with no words or a null id are not assigned to a group and are retained.
    """
    near_duplicate_ids_df = (
        find_jaccard_components(docs).filter("doc_id != component_id").select("doc_id")
    )
    duplicate_ids_df = materialize_lookup(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    retained_df = _nest_documents(docs).join(
        materialize_lookup(near_duplicate_ids_df), "doc_id", "left_anti"
    )
    deduplicated_df = (
        retained_df.join(duplicate_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("document").alias("document"))
    )
    return (
        retained_df.join(duplicate_ids_df, "doc_id", "left_anti")
        .select("document.*")
        .union(deduplicated_df.select("document.*"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 1,024-token sequences, returning one row per chunk with its ids."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark, "corpus-stages") as workspace:
        for _, stage in filter_stages:
            docs = workspace.stage(stage(spark, docs, sf_dir))
        return Workspace(spark, "corpus").stage(final_stage(spark, docs, sf_dir))
