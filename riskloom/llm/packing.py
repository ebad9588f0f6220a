"""Pack tokenized documents into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.columns import column, null_to_empty
from riskloom.llm.kernels.chunks import build_library_encoder
from riskloom.llm.kernels.levels import LevelPacker, Piece, iter_document_pieces
from riskloom.llm.kernels.texts import slice_batches
from riskloom.llm.tokenizer_files import read_tokenizer_definition

ID_BYTES = 4
MAX_OPEN_TOKENS = 1 << 24
WINDOWS_PER_BATCH = 512
_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    eos_id: int = 0,
    top_up: bool = True,
    id: str = "doc_id",
    text: str = "text",
    max_open_tokens: int = MAX_OPEN_TOKENS,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and pack the result into sequences of at most `window` tokens.

    Each document is split into full windows, and the remainder is placed by online sum-of-squares bin packing.
    Partitions are packed independently in ID order, so there is no shuffle and task retries are deterministic.
    Open windows are flushed at the end of the partition, or when their total capacity reaches `max_open_tokens`,
    which bounds task memory. With `top_up`, each flush splits the emptiest windows to fill the others, leaving
    at most one partial window.

    Returns one row per piece: `doc_id`, the piece's `start` and `length` within the document's `doc_tokens`, its
    `sequence_id` and `offset` in that sequence, and its `ids` as little-endian 32-bit integers. A null or empty text
    encodes to just `eos_id`. Every row is packed, even if its integer ID is null or duplicated. Empty input produces
    empty output, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token")
    definition = read_tokenizer_definition(tokenizer_file)

    def iter_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Piece]]:
        encode = build_library_encoder(definition)
        packer = LevelPacker(window)
        for batch in slice_batches(batches):
            for document in iter_document_pieces(
                batch["id"], encode(batch["text"]), eos_id
            ):
                yield from packer.add(document)
                if packer.open_windows * window >= max_open_tokens:
                    yield from packer.close(top_up)
        yield from packer.close(top_up)

    def iter_piece_rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            yield doc_id, start, len(ids), doc_tokens, sequence_id, offset, ids.astype(
                "<u4"
            ).tobytes()
            offset += len(ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            numbered = enumerate(
                iter_windows(chain([first_batch], batches)),
                first_batch["partition"][0].as_py() << 32,
            )
            for sequences in batched(numbered, WINDOWS_PER_BATCH):
                rows = (
                    row for sequence in sequences for row in iter_piece_rows(*sequence)
                )
                yield pa.record_batch(
                    list(map(list, zip(*rows, strict=True))), schema=PIECE_SCHEMA
                )

    texts = documents.select(
        column(id).cast("long").alias("id"), null_to_empty(column(text)).alias("text")
    )
    sorted_texts = texts.sortWithinPartitions("id", "text").withColumn(
        "partition", F.spark_partition_id()
    )
    return sorted_texts.mapInArrow(pack_partition, from_arrow_schema(PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids`, `n_tokens`, and the `doc_ids` and `offsets` of its pieces.

    Token IDs are padded to `window`, unless the token count is a power of two and so fits a shorter batch shape.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padded_size = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(window)
        * ID_BYTES
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            ids, padded_size.cast("int"), F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
