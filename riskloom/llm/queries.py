"""Predefined queries that apply each corpus operator, with its production settings, to a data directory."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import chat
from riskloom.llm.best_fit import chunk_documents, place_pieces
from riskloom.llm.bpe import BytePairTokenizer
from riskloom.llm.embedding_dedup import find_near_duplicate_vectors
from riskloom.llm.jaccard import find_jaccard_components
from riskloom.llm.language_models import PartialMatchModel, UnigramModel
from riskloom.llm.line_dedup import drop_boilerplate
from riskloom.llm.packing import pack_documents
from riskloom.llm.periodic_runs import collapse_runs
from riskloom.llm.prefix_trie import build_prefix_trie
from riskloom.llm.quality_classifier import LineCrf, fit_line_crf
from riskloom.llm.quality_rules import apply_quality_rules
from riskloom.llm.tallies import sum_by_document
from riskloom.llm.tokenizer_files import tokenizer_path
from riskloom.llm.url_filter import ALLOW, BLOCK, UrlIndex
from riskloom.llm.workspace import Workspace
from riskloom.runtime import materialize, create_small_dataframe
from riskloom.sources.tables import read_table

URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]
MIN_QUALITY = 0.7
PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
DIGESTS_PER_BATCH = 10_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return read_table(spark, f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, folds: int) -> Column:
    """Check whether a document is in the given fold, using the CRC-32 of its id so other tools can reproduce it."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _is_language_model_holdout() -> Column:
    return _is_in_fold(0, 10)


def _is_classifier_holdout() -> Column:
    return _is_in_fold(2, 4)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 1% of a source's documents."""
    cleaned = drop_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "source",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    index = UrlIndex.build(
        create_small_dataframe(
            spark, URL_RULES, "host string, path string, verdict string"
        )
    )
    return index.judge(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and its quality flags before and after frequent line removal."""
    flagged = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    n_removed_lines = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return flagged.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        n_removed_lines,
        "removed_words",
        "depleted",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the partial-match and unigram models, with a 10% holdout."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_language_model_holdout()
    with Workspace(spark, "language-models") as workspace:
        unigram_model = UnigramModel.fit(
            documents.filter(~held_out), workspace=workspace
        )
        ppm_model = PartialMatchModel.fit(
            documents.filter(~held_out), workspace=workspace
        )
        scores = materialize(
            sum_by_document(
                documents,
                unigram_model.lookup(),
                ppm_model.lookup(documents, workspace),
            )
        )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_model(spark: SparkSession, data_dir: str) -> LineCrf:
    """Fit the line-level CRF on the directory's quality labels, with a 25% holdout."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_classifier_holdout()
    )
    return fit_line_crf(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the line-level CRF. `predicted` is 1 if the score is at least `MIN_QUALITY`."""
    scored = quality_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_classifier_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns, parse the result, and return each conversation's counts and SHA-256 digests.

    The digests cover the transcript (role, newline, text and newline for each turn) and the text selected by the
    loss mask, so that the formatting can be audited against its source.
    """
    segments = chat.format_conversations(chat.with_text_parts(turns))
    segments = segments.withColumn("turns", chat.parse_turns(F.col("text")))
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = chat.extract_loss_text(F.col("text"), F.col("loss_spans"))
    parsed_segment = F.struct(
        "segment",
        "section",
        F.array_join(transcript, "").alias("transcript"),
        loss_text.alias("loss"),
    )
    conversations = segments.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(parsed_segment)).alias("segments"),
    )
    full_transcript = F.array_join("segments.transcript", "")
    full_loss_text = F.array_join("segments.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(full_transcript, 256).alias("turns_sha256"),
        F.length(full_loss_text).cast("long").alias("loss_chars"),
        F.sha2(full_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path(PACKING_TOKENIZER),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-BPE token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    return tokenizer.round_trip(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose five-word shingles have a Jaccard similarity >= 0.8."""
    return find_jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, its component, and whether deduplication keeps it."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and SHA-256 digests of its runs and collapsed text.

    Ties for the longest run are broken by earliest start, then by shortest period. The runs digest covers one
    'start,length,period' line per run.
    """
    run_lines_sql = "array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')"
    longest_run_sql = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    collapsed = collapse_runs(documents.select("doc_id", "text")).withColumn(
        "longest", F.expr(longest_run_sql)
    )
    return collapsed.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2({run_lines_sql}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def _hash_terminal_ids(ends: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each node's comma-separated ids, streaming rows to avoid collecting them in memory."""

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for node, node_rows in groupby(rows, itemgetter(0)):
            digest = sha256(next(node_rows)[1].encode())
            for _, ids in node_rows:
                digest.update(f",{ids}".encode())
            yield node, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), DIGESTS_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), ["node", "ends_sha256"]
            )

    sorted_ends = ends.repartition("node").sortWithinPartitions(
        "node", F.col("conv_ids")[0]
    )
    serialized_ids = sorted_ends.select(
        "node", F.array_join(F.col("conv_ids").cast("array<string>"), ",")
    )
    return serialized_ids.mapInArrow(hash_partition, "node binary, ends_sha256 string")


def prefix_digests(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with the code points it saves and a digest of the conversation ids ending there."""
    trie = build_prefix_trie(turns, conversations)
    return trie.nodes.join(_hash_terminal_ids(trie.ends), "node", "left").selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved AS saved_tokens",
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def best_fit_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-fit pack documents into 4,096-token sequences and return each piece's position and token id checksum.

    A document is split only if it exceeds the sequence length.
    """
    pieces = chunk_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER)
    )
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
