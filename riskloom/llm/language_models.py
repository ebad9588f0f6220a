"""Score texts by their likelihood under a language model of the corpus.

Models are stored as unpruned tables. A score is the log10 probability of the whole text, including its
end-of-text marker; a null or empty text is scored on that marker alone.
Every row is counted and scored, including duplicates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.kernels.texts import byte_grams, word_tokens
from riskloom.llm.tallies import Lookup, count_keys, sum_by_document
from riskloom.llm.workspace import Workspace
from riskloom.runtime import materialize
from riskloom.sources.files import read_json, write_json
from riskloom.sources.tables import read_table, write_table

ALPHABET = 256
MAX_ORDER = 6
TRIE_SCHEMA = "context long, symbols map<long, double>, escape double, order int"


def _last_bytes(packed: Column, n_bytes: Column | int) -> Column:
    return packed.bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(8) * n_bytes) - 1
    )


def _build_context_trie(ngrams: DataFrame, order: int) -> DataFrame:
    """Build one row per context of up to `order` bytes from the highest-order n-gram counts.

    Any symbol seen after a context is also seen after its suffix, so an escape excludes exactly the context's own
    symbols. This rescales the suffix's remaining probabilities by a single factor, which is included in `escape`.
    """
    by_order = ngrams.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(order))).alias("order")
    )
    edges = by_order.groupBy(
        "order", _last_bytes(F.col("key"), F.col("order") + 1).alias("gram")
    )
    edges = edges.agg(F.sum("count").alias("count")).withColumn(
        "context", F.shiftright("gram", 8)
    )
    edges = edges.withColumn(
        "weight", F.sum(F.col("count") + 1).over(Window.partitionBy("order", "context"))
    )

    lower_order = edges.selectExpr(
        "order + 1 AS order", "gram AS suffix", "count AS excluded", "weight AS below"
    )
    with_suffix = edges.withColumn("suffix", _last_bytes(F.col("gram"), F.col("order")))
    with_suffix = with_suffix.join(lower_order, ["order", "suffix"], "left").fillna(
        {"excluded": 1, "below": ALPHABET}
    )
    exclusion_factor = F.first("below") / F.greatest(
        F.first("below") - F.sum("excluded"), F.lit(1)
    )
    symbol_entry = F.struct(
        _last_bytes(F.col("gram"), 1), F.log10(F.col("count") / F.col("weight"))
    )
    return with_suffix.groupBy("order", "context").agg(
        F.map_from_entries(F.collect_list(symbol_entry)).alias("symbols"),
        F.log10(F.count("*") / F.first("weight") * exclusion_factor).alias("escape"),
    )


@dataclass(frozen=True)
class PartialMatchModel:
    """Prediction by partial matching (PPM) over UTF-8 bytes, with escape method C (Moffat, 1990) and full exclusion.

    Each byte is predicted from the longest context, up to `order` bytes, that preceded it in training. Each longer
    known context incurs an escape, whose count is the context's number of distinct symbols. The empty context backs
    off to a uniform distribution over the remaining bytes; a model fitted on no texts uses only that distribution.

    `trie` has one row per context: its `order`, its bytes packed into the integer `context`, and the log
    probabilities of its `symbols` and its `escape`.
    """

    trie: DataFrame
    order: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 4,
        text: str = "text",
        workspace: Workspace | None = None,
    ) -> Self:
        """Fit the model on all contexts. The trie is staged in the shared directory, under `workspace` if given."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")
        model_workspace = workspace or Workspace(
            documents.sparkSession, "partial-matching"
        )
        with Workspace(documents.sparkSession, "grams") as temp_workspace:
            ngrams = temp_workspace.stage(
                count_keys(documents, partial(byte_grams, order=order), text)
            )
            return cls(model_workspace.stage(_build_context_trie(ngrams, order)), order)

    def save(self, path: str) -> None:
        """Save the model with the trie partitioned by order, so each lookup step reads only one partition."""
        write_table(self.trie, f"{path}/trie.parquet", partition_by=["order"])
        write_json(self.trie.sparkSession, {"order": self.order}, f"{path}/model.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PartialMatchModel:
        return cls(
            read_table(spark, f"{path}/trie.parquet", TRIE_SCHEMA),
            **read_json(spark, f"{path}/model.json"),
        )

    def _log_probabilities(self, ngrams: DataFrame, order: int) -> DataFrame:
        """Compute the `score` of the last byte of each distinct `key`. Skew is bounded at 256 rows per join key."""
        if order:
            ngrams = ngrams.withColumn("suffix", _last_bytes(F.col("key"), order))
            backoff_scores = self._log_probabilities(
                ngrams.selectExpr("suffix AS key").distinct(), order - 1
            )
            ngrams = ngrams.join(backoff_scores.toDF("suffix", "fallback"), "suffix")
        else:
            ngrams = ngrams.withColumn("fallback", F.lit(-math.log10(ALPHABET)))
        nodes = self.trie.filter(F.col("order") == order)
        joined = ngrams.withColumn("context", F.shiftright("key", 8)).join(
            nodes, "context", "left"
        )
        log_prob = F.try_element_at("symbols", _last_bytes(F.col("key"), 1))
        return joined.select(
            "key",
            F.coalesce(log_prob, F.col("escape") + F.col("fallback"), "fallback").alias(
                "score"
            ),
        )

    def lookup(
        self, documents: DataFrame, workspace: Workspace, text: str = "text"
    ) -> Lookup:
        """Stage a lookup table in `workspace` with the `score` of each byte and context that occurs in `documents`."""
        key_fn = partial(byte_grams, order=self.order)
        ngrams = workspace.stage(count_keys(documents, key_fn, text).select("key"))
        return Lookup(
            key_fn,
            workspace.stage(self._log_probabilities(ngrams, self.order)),
            {"score": math.nan},
        )

    def score(
        self, documents: DataFrame, id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's ID, `score` and `code_bits`, the compressed size of its text under the model.

        Rows are scored independently, including duplicates, and long texts are not truncated. Other columns are ignored.
        """
        with Workspace(documents.sparkSession, "code-lengths") as workspace:
            scores = sum_by_document(
                documents, self.lookup(documents, workspace, text), id=id, text=text
            )
            return materialize(
                scores.withColumn("code_bits", -F.col("score") * math.log2(10))
            )


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model with additive smoothing, used as a baseline for context-aware models.

    Tokens are ASCII-lowercased words plus one end-of-text token per text. `counts` is keyed by 64-bit token hash.
    """

    counts: DataFrame
    tokens: int
    vocabulary: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text: str = "text",
        workspace: Workspace | None = None,
    ) -> Self:
        """Fit the model on all tokens. The counts are staged in the shared directory, under `workspace` if given."""
        model_workspace = workspace or Workspace(documents.sparkSession, "unigrams")
        counts = model_workspace.stage(count_keys(documents, word_tokens, text))
        n_tokens, vocab_size = counts.agg(F.sum("count"), F.count("*")).first()
        return cls(counts, n_tokens or 0, vocab_size)

    def lookup(self, smoothing: float = 0.1) -> Lookup:
        """Build a lookup of each token's `base_score` and its contribution to `n_tokens` and `n_known`.

        Out-of-vocabulary tokens share one extra vocabulary entry.
        """
        total = self.tokens + smoothing * (self.vocabulary + 1)
        seen = {
            "base_score": F.log10((F.col("count") + smoothing) / total),
            "n_tokens": F.lit(1),
            "n_known": F.lit(1),
        }
        unseen = {
            "base_score": math.log10(smoothing / total),
            "n_tokens": 1.0,
            "n_known": 0.0,
        }
        return Lookup(word_tokens, self.counts.withColumns(seen), unseen)
