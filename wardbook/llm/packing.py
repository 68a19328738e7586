"""Pack tokenised documents into training sequences using shortest-pack-first histogram packing.

The packing plan is computed from the length histogram alone (Krell et al., "Efficient sequence packing
without cross-contamination", 2021), so its cost does not depend on the number of documents. Each chunk
is then assigned a slot in the resulting patterns by its rank among chunks of the same length.
"""

import heapq
import os
from collections.abc import Iterator, Mapping
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm import arrays
from wardbook.llm.corpus import passthrough_columns, normalize_documents, store
from wardbook.llm.tokenising import ID_TYPE, Encoder, Vocabulary
from wardbook.schemas import BIGINT, columns
from wardbook.sources.local import from_rows

# Salting limits for ranking chunks: minimum target rows per bucket, and maximum buckets (plus one per length).
_ROWS_PER_SALT = 100
_MAX_SALT_BUCKETS = 1 << 17
_TOKENISE_BYTES = 16 << 20


def tokenise_and_split(
    documents: DataFrame,
    tokenizer_file: str | os.PathLike,
    capacity: int,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id, start, length, doc_tokens`` and the ``ids`` as little-endian 32-bit integers. A null
    or empty text yields only the EOS token. Rows with a null id are dropped, and the rest are deduplicated
    by id. The tokenizer file is read where the job is submitted and sent to the executors.
    """
    vocabulary = Vocabulary.of(Path(tokenizer_file).read_text(encoding="utf-8"))
    column_names = ["doc_id", "start", "length", "doc_tokens", "ids"]

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in arrays.rebatch_by_bytes(batches, _TOKENISE_BYTES):
            encoded = encoder.encode(batch["text"])
            for row_slice in arrays.slice_by_bytes(batch["text"]):
                chunks = []
                for doc_id in batch["doc_id"][row_slice].to_pylist():
                    ids = np.append(next(encoded), eos_id).astype(ID_TYPE)
                    for start in range(0, len(ids), capacity):
                        chunk = ids[start : start + capacity]
                        chunks.append(
                            (doc_id, start, len(chunk), len(ids), chunk.tobytes())
                        )
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*chunks, strict=True)],
                    column_names,
                )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return normalize_documents(documents).mapInArrow(tokenise_partition, schema)


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[tuple[int, ...], int]]:
    """Compute packing patterns for a length histogram, as pairs of (lengths in the pack, number of packs).

    Lengths are placed in descending order, each into the currently shortest packs. Chunks that fit
    in no existing pack open new packs, each filled with as many of them as fit.
    """
    heap: list[tuple[int, tuple[int, ...], int]] = []

    def push_packs(pattern: tuple[int, ...], count: int) -> None:
        if pattern and count:
            heapq.heappush(heap, (sum(pattern), pattern, count))

    for length, unplaced in sorted(histogram.items(), reverse=True):
        while unplaced and heap and heap[0][0] + length <= capacity:
            _, pattern, count = heapq.heappop(heap)
            placed = min(count, unplaced)
            push_packs(pattern, count - placed)
            push_packs((*pattern, length), placed)
            unplaced -= placed
        full_packs, remainder = divmod(unplaced, capacity // length)
        push_packs((length,) * (capacity // length), full_packs)
        push_packs((length,) * remainder, 1)
    return [(pattern, count) for _, pattern, count in sorted(heap, reverse=True)]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> Iterator[tuple[int, ...]]:
    """Yield the length, rank range, repeats, first sequence id and offset of each run of equal lengths in a pattern."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern, count in patterns:
        offset = 0
        for length, run in groupby(pattern):
            repeats = len(list(run))
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * count
            yield length, first_rank, next_rank[length], repeats, sequence_id, offset
            offset += repeats * length
        sequence_id += count


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence; both are zero-based with no gaps.

    Chunks are keyed by ``doc_id, start`` and must have a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Extra columns pass through the single shuffle. The result does not depend
    on the order or partitioning of the input.
    """
    spark = chunks.sparkSession
    payload = F.struct(*passthrough_columns(chunks, ("sequence_id", "offset")))
    rows = store(
        chunks.select(F.col("length").cast("bigint"), payload.alias("piece")), "pieces"
    )
    histogram = dict(rows.groupBy("length").count().take(capacity + 1))
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    # Each length splits at most one pattern and creates at most two, so the capacity bounds this table's size.
    slot_schema = columns(
        slot=BIGINT, low=BIGINT, high=BIGINT, repeats=BIGINT, sequence=BIGINT, at=BIGINT
    )
    slots = from_rows(
        spark, _slots(shortest_pack_first(histogram, capacity)), slot_schema
    )
    assigned = _rank_within_length(rows, histogram).join(
        F.broadcast(slots), F.expr("length = slot AND rank >= low AND rank < high")
    )
    return assigned.selectExpr(
        "piece.*",
        "sequence + (rank - low) DIV repeats AS sequence_id",
        "at + (rank - low) % repeats * length AS offset",
    )


def _rank_within_length(rows: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the chunks of each length from 0. Frequent lengths are salted into buckets that are ranked separately."""
    rows_per_salt = max(
        _ROWS_PER_SALT, sum(histogram.values()) // _MAX_SALT_BUCKETS + 1
    )
    salts_per_length = [
        (length, count // rows_per_salt + 1) for length, count in histogram.items()
    ]
    salt_counts = from_rows(
        rows.sparkSession, salts_per_length, columns(length=BIGINT, lanes=BIGINT)
    )
    salted = rows.join(F.broadcast(salt_counts), "length").selectExpr(
        "length", "pmod(xxhash64(piece.doc_id, piece.start), lanes) AS lane", "piece"
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_rows.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("piece.doc_id", "piece.start")
    )
    ranked = salted.withColumn("within", local_rank).join(
        F.broadcast(salt_offsets), ["length", "lane"]
    )
    return ranked.selectExpr("length", "before + within - 1 AS rank", "piece")


def build_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Build one row per sequence: ``ids``, unpadded ``tokens`` count and ``pieces`` (``offset, doc_id, start, length``).

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    grouped = packed.groupBy("sequence_id").agg(
        F.expr(
            "sort_array(collect_list(struct(offset, doc_id, start, length, ids))) AS parts"
        ),
        F.sum("length").alias("tokens"),
    )
    token_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    padded_bytes = F.expr(
        f"int(if(bit_count(tokens) = 1, tokens, {capacity}) * {ID_TYPE.itemsize})"
    )
    return grouped.select(
        "sequence_id",
        F.rpad(
            token_ids, padded_bytes, F.lit(np.array(pad_id, ID_TYPE).tobytes())
        ).alias("ids"),
        "tokens",
        F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
