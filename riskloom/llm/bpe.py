"""Byte-pair encoding and decoding of a corpus, matching the output of the tokenizers library."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.columns import column, map_texts, with_struct_fields
from riskloom.llm.kernels.chunks import ChunkEncoder
from riskloom.llm.kernels.word_trie import Codec
from riskloom.llm.tokenizer_files import read_tokenizer_definition

UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class BytePairTokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix.

    Each task inserts its distinct uncached words into a trie and encodes them in one depth-first traversal,
    so a shared prefix is encoded only once. Rows are processed independently, without a shuffle.

    Duplicate rows are preserved, long text is not truncated, and empty input yields empty output. Output columns
    overwrite input columns of the same name.
    """

    definition: str

    @classmethod
    def from_file(cls, path: str) -> BytePairTokenizer:
        """Load a tokenizers library file, rejecting options for which this implementation's output would differ."""
        definition = read_tokenizer_definition(path)
        config = json.loads(definition)
        model = config["model"]
        word_suffix = config["model"].get("end_of_word_suffix") or ""
        base_symbols = {
            byte + suffix
            for byte in ByteLevel.alphabet()
            for suffix in ("", word_suffix)
        }
        if model["type"] != "BPE" or not base_symbols <= model["vocab"].keys():
            raise ValueError(f"{path!r} is not a byte-level BPE tokenizer")
        unsupported = {name for name in UNSUPPORTED_MODEL_OPTIONS if model.get(name)}
        unsupported |= {
            name
            for token in config["added_tokens"]
            for name in UNSUPPORTED_TOKEN_OPTIONS
            if token[name]
        }
        if unsupported:
            raise ValueError(
                f"{path!r} uses the unsupported options {sorted(unsupported)}"
            )
        return cls(definition)

    def encode(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add an `ids` column of token ids, which is empty for null or empty text. No special tokens are added."""
        definition = self.definition
        ids = map_texts(
            column(text), lambda: ChunkEncoder(Codec(definition).encode), "array<int>"
        )
        return documents.withColumn("ids", ids)

    def decode(self, df: DataFrame, ids: str = "ids") -> DataFrame:
        """Decode token ids into a `decoded` text column, keeping special tokens. Nulls and unknown ids are skipped."""
        definition = self.definition

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(Codec(definition).decode, batches)

        return df.withColumn("decoded", decode(F.coalesce(column(ids), F.array())))

    def round_trip(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Like `encode` followed by `decode`, but with one data transfer between Spark and Python instead of two."""
        definition = self.definition

        def build_transform() -> Callable[[pa.Array], pa.Array]:
            codec = Codec(definition)
            encode = ChunkEncoder(codec.encode)

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["ids", "decoded"]
                )

            return encode_and_decode

        return with_struct_fields(
            documents,
            map_texts(column(text), build_transform, "ids array<int>, decoded string"),
        )
