import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import TextGenerator, documents, with_edge_case_rows
from tests.support import assert_rows_equal, collect_rows
from wardbook.llm import packing, queries


@settings(max_examples=200)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_patterns_preserve_histogram_and_leave_at_most_one_pack_half_empty(histogram):
    patterns = packing.shortest_pack_first(histogram, 64)
    packed_counts = Counter()
    for pattern, count in patterns:
        assert sum(pattern) <= 64
        packed_counts.update(
            {length: repeats * count for length, repeats in Counter(pattern).items()}
        )
    assert packed_counts == histogram
    assert sum(count for pattern, count in patterns if sum(pattern) <= 32) <= 1


@settings(max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_packing_matches_sequential_packing(lengths):
    packs = []
    remaining = sorted(lengths, reverse=True)
    while remaining:
        length = remaining.pop(0)
        shortest = min(packs, key=lambda pack: (sum(pack), pack), default=None)
        if shortest is not None and sum(shortest) + length <= 20:
            shortest.append(length)
            continue
        packs.append([length])
        while remaining[:1] == [length] and sum(packs[-1]) + length <= 20:
            packs[-1].append(remaining.pop(0))
    patterns = packing.shortest_pack_first(Counter(lengths), 20)
    assert sorted(
        list(pattern) for pattern, count in patterns for _ in range(count)
    ) == sorted(packs)


def test_assigns_piece_to_shortest_pack():
    assert sorted(packing.shortest_pack_first({8: 2, 6: 1, 2: 1}, 10)) == [
        ((6, 2), 1),
        ((8,), 2),
    ]


@pytest.mark.parametrize("vocabulary", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    generator = TextGenerator(13)
    capacity = 96
    tokenizer_path = queries.tokenizer_file().with_name(vocabulary)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "　",
        "\x1c",
        "'s",
        "'",
        "a",
        "7",
        "…",
        "語",
        "<|endoftext|>",
    ]
    texts = [generator.text(30_000), None, "", " "] + [
        generator.text(generator.randrange(70)) for _ in range(150)
    ]
    texts += ["ba"] * 300
    texts = dict(
        enumerate(
            texts + ["".join(generator.choices(fragments, k=40)) for _ in range(100)]
        )
    )
    packed_df = packing.pack(
        packing.tokenise_and_split(
            documents(spark, with_edge_case_rows(texts)), tokenizer_path, capacity
        ),
        capacity,
    )
    rows = packing.build_sequences(packed_df, capacity, pad_id=7).collect()

    pieces_by_doc = defaultdict(dict)
    for row in rows:
        token_ids = np.frombuffer(row.ids, packing.ID_TYPE).tolist()
        end = 0
        for piece in row.pieces:
            assert (
                piece.offset == end and piece.start not in pieces_by_doc[piece.doc_id]
            )
            end += piece.length
            pieces_by_doc[piece.doc_id][piece.start] = token_ids[piece.offset : end]
        assert end == row.tokens <= capacity and token_ids[end:] == [7] * (
            0 if end.bit_count() == 1 else capacity - end
        )
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    reconstructed = {
        doc_id: [token for start in sorted(pieces) for token in pieces[start]]
        for doc_id, pieces in pieces_by_doc.items()
    }
    encoded = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False)
        for doc_id, text in texts.items()
    }
    assert reconstructed == {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in encoded.items()
    }
    assert sorted(row.sequence_id for row in rows) == list(range(len(rows)))
    assert sum(row.tokens for row in rows) > 0.98 * capacity * len(rows)


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    pieces_df = spark.range(900).selectExpr(
        "id AS doc_id",
        "0 AS start",
        "1 + id % 3 AS length",
        "-id AS rank",
        "0 AS offset",
    )
    packed_df = packing.pack(pieces_df, 16)
    assert packed_df.columns == [
        "doc_id",
        "start",
        "length",
        "rank",
        "sequence_id",
        "offset",
    ]
    assert packed_df.filter("rank <> -doc_id").isEmpty()
    assert_rows_equal(
        packing.pack(pieces_df.repartition(5), 16), collect_rows(packed_df)
    )
    with pytest.raises(ValueError, match="length"):
        packing.pack(pieces_df, 2)


def test_empty_input_returns_no_sequences(spark):
    assert packing.pack(
        packing.tokenise_and_split(documents(spark, []), queries.tokenizer_file(), 8), 8
    ).isEmpty()


def test_query_returns_token_id_checksums(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file()))
    for row in (
        queries.packed_pieces(spark, data_dir)
        .join(queries.read(spark, data_dir, "documents"), "doc_id")
        .collect()
    ):
        token_ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], "<u4"
        )
        assert (row.doc_tokens, row.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[row.start : row.start + row.length]),
        )
