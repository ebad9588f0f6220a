"""Job entry points for the corpus operators: each reads from input paths and writes its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import chat
from riskloom.llm.best_fit import WINDOW, chunk_documents, place_pieces
from riskloom.llm.bpe import BytePairTokenizer
from riskloom.llm.embedding_dedup import CosineSearch, find_near_duplicate_vectors
from riskloom.llm.jaccard import JaccardConfig, find_jaccard_components
from riskloom.llm.language_models import PartialMatchModel
from riskloom.llm.line_dedup import BOILERPLATE_RATIO, drop_boilerplate
from riskloom.llm.packing import assemble_sequences, pack_documents
from riskloom.llm.periodic_runs import MIN_RUN_WORDS, collapse_runs, strip_repetitions
from riskloom.llm.prefix_trie import build_prefix_trie
from riskloom.llm.quality_classifier import LineCrf, fit_line_crf
from riskloom.llm.quality_rules import QualityThresholds, apply_quality_rules
from riskloom.llm.site_lines import PageColumns
from riskloom.llm.url_filter import ALLOW, UrlIndex
from riskloom.sources.tables import (
    read_source,
    read_table,
    materialize_table,
    write_table,
)


def remove_boilerplate(
    spark: SparkSession,
    pages: str,
    destination: str,
    max_ratio: float = BOILERPLATE_RATIO,
    columns: PageColumns = PageColumns(),
) -> DataFrame:
    """Remove lines that appear in too large a fraction of a host's pages and write the cleaned pages."""
    cleaned = drop_boilerplate(
        read_source(spark, pages, destination), max_ratio, columns=columns
    )
    return materialize_table(cleaned, destination)


def index_urls(spark: SparkSession, rules: str, index: str) -> None:
    """Build a URL index from a table of rules (host, path, verdict) in the new directory `index`."""
    UrlIndex.build(read_table(spark, rules), index)


def judge_urls(
    spark: SparkSession, pages: str, index: str, destination: str, default: str = ALLOW
) -> DataFrame:
    """Write the pages with the matching rule and verdict for their `url`."""
    with_verdicts = UrlIndex.load(spark, index).judge(
        read_source(spark, pages, destination), default=default
    )
    return materialize_table(with_verdicts, destination)


def check_quality(
    spark: SparkSession,
    documents: str,
    destination: str,
    limits: QualityThresholds = QualityThresholds(),
    columns: PageColumns = PageColumns(),
) -> DataFrame:
    """Remove each host's frequent lines and write the documents with their quality metrics and a `kept` flag."""
    return materialize_table(
        apply_quality_rules(
            read_source(spark, documents, destination), limits, columns
        ),
        destination,
    )


def train_language_model(
    spark: SparkSession, documents: str, model: str, order: int = 4
) -> None:
    """Count byte contexts of up to `order` bytes across all documents and save them to the directory `model`."""
    PartialMatchModel.fit(read_table(spark, documents), order).save(model)


def score_language(
    spark: SparkSession, documents: str, model: str, destination: str
) -> DataFrame:
    """Write each document's probability and code length under a saved prediction by partial matching (PPM) model."""
    scores = PartialMatchModel.load(spark, model).score(
        read_source(spark, documents, destination)
    )
    return materialize_table(scores, destination)


def train_quality_model(
    spark: SparkSession, documents: str, labels: str, model: str, label: str = "quality"
) -> None:
    """Train the line-level CRF on labeled documents and save it to the JSON file `model`."""
    fit_line_crf(read_table(spark, documents), read_table(spark, labels), label).save(
        spark, model
    )


def score_quality(
    spark: SparkSession, documents: str, model: str, destination: str
) -> DataFrame:
    """Write the documents with their document-level and line-level quality scores."""
    return materialize_table(
        LineCrf.load(spark, model).score(read_source(spark, documents, destination)),
        destination,
    )


def format_chats(
    spark: SparkSession,
    turns: str,
    destination: str,
    visitor: chat.PartVisitor = chat.PartVisitor(),
) -> DataFrame:
    """Write conversations as formatted text with loss spans and attachments. Each turn has `parts` or plain `text`."""
    turns_df = read_source(spark, turns, destination)
    with_parts = (
        turns_df if "parts" in turns_df.columns else chat.with_text_parts(turns_df)
    )
    return materialize_table(
        chat.format_conversations(with_parts, visitor), destination
    )


def pack_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    destination: str,
    window: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Write the documents as padded training sequences of `window` tokens."""
    pieces = pack_documents(
        read_source(spark, documents, destination), tokenizer, window, end_id
    )
    return materialize_table(assemble_sequences(pieces, window, end_id), destination)


def pack_whole_documents(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    destination: str,
    window: int = WINDOW,
    end_id: int = 1,
) -> DataFrame:
    """Write the documents as padded training sequences, splitting only those longer than `window` tokens."""
    pieces = chunk_documents(
        read_source(spark, documents, destination), tokenizer, window, end_id
    )
    return materialize_table(
        assemble_sequences(place_pieces(pieces, window), window, end_id), destination
    )


def collapse_loops(
    spark: SparkSession,
    documents: str,
    destination: str,
    min_words: int = MIN_RUN_WORDS,
) -> DataFrame:
    """Write the documents with their periodic runs and the words that remain after collapsing each run to one period.

    `collapsed` joins those words with single spaces, while `cleaned` preserves line breaks and indentation.
    """
    with_runs = collapse_runs(read_source(spark, documents, destination), min_words)
    return materialize_table(
        with_runs.withColumn(
            "cleaned", strip_repetitions(with_runs["text"], with_runs["runs"])
        ),
        destination,
    )


def merge_conversations(
    spark: SparkSession, turns: str, destination: str, ends: str
) -> DataFrame:
    """Write a prefix trie that stores shared turns once, and write each conversation's terminal node to `ends`."""
    read_source(spark, turns, ends)
    turns_df = read_source(spark, turns, destination)
    trie = build_prefix_trie(turns_df)
    write_table(trie.ends.selectExpr("explode(conv_ids) AS conv_id", "node"), ends)
    return materialize_table(trie.with_turns(turns_df), destination)


def encode_texts(
    spark: SparkSession, documents: str, tokenizer: str, destination: str
) -> DataFrame:
    """Write the documents with their token `ids`."""
    encoded = BytePairTokenizer.from_file(tokenizer).encode(
        read_source(spark, documents, destination)
    )
    return materialize_table(encoded, destination)


def decode_ids(
    spark: SparkSession, encoded: str, tokenizer: str, destination: str
) -> DataFrame:
    """Write rows of token `ids` with their `decoded` text."""
    decoded = BytePairTokenizer.from_file(tokenizer).decode(
        read_source(spark, encoded, destination)
    )
    return materialize_table(decoded, destination)


def group_documents(
    spark: SparkSession,
    documents: str,
    destination: str,
    similarity: JaccardConfig = JaccardConfig(),
) -> DataFrame:
    """Write each document's near-duplicate cluster."""
    return materialize_table(
        find_jaccard_components(read_source(spark, documents, destination), similarity),
        destination,
    )


def group_vectors(
    spark: SparkSession,
    embeddings: str,
    destination: str,
    search: CosineSearch = CosineSearch(),
) -> DataFrame:
    """Write each vector's near-duplicate cluster."""
    return materialize_table(
        find_near_duplicate_vectors(
            read_source(spark, embeddings, destination), search
        ),
        destination,
    )


JOBS = (
    remove_boilerplate,
    index_urls,
    judge_urls,
    check_quality,
    train_language_model,
    score_language,
    train_quality_model,
    score_quality,
    format_chats,
    pack_sequences,
    pack_whole_documents,
    collapse_loops,
    merge_conversations,
    encode_texts,
    decode_ids,
    group_documents,
    group_vectors,
)
