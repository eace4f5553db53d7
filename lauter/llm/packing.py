"""Pack pieces of tokenized documents into training sequences with little padding.

The packing plan is computed from the length histogram. Each piece's position is then derived from its
row number among pieces of the same length, so each task only needs its own rows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from lauter.llm.corpus import read_corpus_table, store, temp_column_name
from lauter.llm.numbering import add_row_numbers
from lauter.llm.packing_plan import PackingPattern, plan_packing
from lauter.llm.tokenizing import tokenize_and_chunk, resolve_tokenizer_path
from lauter.sources.tables import create_small_df

SEQUENCE_LENGTH = 2048
VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

_SLOT_SCHEMA = "length long, first_piece long, n_pieces long, per_sequence long, first_sequence long, first_offset long"


def _iter_slots(
    patterns: Iterable[PackingPattern], window: int
) -> Iterator[tuple[int, ...]]:
    """Yield one `_SLOT_SCHEMA` row per pattern and length, with its range of pieces and their start position."""
    n_assigned, first_sequence = [0] * (window + 1), 0
    for piece_counts, n_sequences in patterns:
        offset = 0
        for length, per_sequence in piece_counts.items():
            yield length, n_assigned[
                length
            ], per_sequence * n_sequences, per_sequence, first_sequence, offset
            n_assigned[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences


def pack_pieces(pieces_df: DataFrame, window: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length`) a `sequence_id` and `offset`, both zero-based and gapless.

    Every length must be between 1 and `window`. Duplicate pieces and pieces with a null id each get
    their own position, and empty input produces no sequences. Existing `sequence_id` and `offset`
    columns are overwritten; all other columns are preserved.
    """
    row_number_col = temp_column_name()
    slot_col = temp_column_name()
    numbered_df = add_row_numbers(
        pieces_df, row_number_col, order=["doc_id", "start"], within=["length"]
    )
    histogram = np.zeros(window + 1, np.int64)
    length_or_zero = when(col("length").between(1, window), col("length")).otherwise(0)
    for length, count in numbered_df.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length between 1 and {window}"
        )

    # Each pattern exhausts a length, most of a length, or a combination, so `window` bounds the size of this table.
    slots_df = create_small_df(
        pieces_df.sparkSession,
        _iter_slots(plan_packing(histogram), window),
        _SLOT_SCHEMA,
    )
    slot = col(slot_col)
    index_in_slot = col(row_number_col) - slot.first_piece
    join_condition = (col("length") == slot["length"]) & index_in_slot.between(
        0, slot.n_pieces - 1
    )
    position_columns = {
        "sequence_id": slot.first_sequence
        + call_function("div", index_in_slot, slot.per_sequence),
        "offset": slot.first_offset + index_in_slot % slot.per_sequence * col("length"),
    }
    joined_df = numbered_df.join(
        broadcast(slots_df.select(struct("*").alias(slot_col))), join_condition
    )
    return joined_df.withColumns(position_columns).drop(slot_col, row_number_col)


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence, with its token `ids` padded to `window` and the `lengths` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(token_ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def pack_documents(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the `packing_layout` columns plus each piece's token `ids`, as input for `assemble_sequences`.

    The token ids are about as large as the corpus, and `pack_pieces` materializes its input twice, so it
    receives only the piece keys. The ids are materialized once and joined to the resulting positions.
    """
    pieces_df = tokenize_and_chunk(
        docs_df,
        resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
        SEQUENCE_LENGTH,
    )
    pieces_df = store(pieces_df.withColumn("piece", monotonically_increasing_id()))
    positions_df = pack_pieces(
        pieces_df.select("piece", "doc_id", "start", "length")
    ).select("piece", "sequence_id", "offset")
    return pieces_df.join(positions_df, "piece").select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's packed position, replacing its token ids with a checksum to avoid shuffling them."""
    pieces_df = tokenize_and_chunk(
        docs_df,
        resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
        SEQUENCE_LENGTH,
    )
    return pack_pieces(
        pieces_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into 2,048-token sequences to reduce padding during training.

    Returns one row per piece, with its position in the document, token id checksum and position in the sequence.
    """
    return packing_layout(read_corpus_table(spark, data_dir, "documents"))
