import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from riskledger.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    packed_pieces,
)
from riskledger.llm.tokenizing import ID_TYPE
from tests.llm.support import (
    documents,
    generate_text,
    read_stored_texts,
    with_clashing_columns,
)


def get_validated_sequence_lengths(pieces, capacity):
    """Return each sequence's token count, asserting contiguous pieces and no overflow."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_every_placement_minimises_sum_of_squares():
    capacity, rng = 30, random.Random(0)
    packer, bin_loads = SumOfSquaresPacker(capacity), []

    def placement_cost(bin_index, length):
        levels = [
            load + length * (i == bin_index) for i, load in enumerate([*bin_loads, 0])
        ]
        return sum(
            n * n for level, n in Counter(levels).items() if 0 < level < capacity
        )

    for length in (rng.randint(1, capacity) for _ in range(300)):
        candidates = [
            i for i, load in enumerate([*bin_loads, 0]) if load + length <= capacity
        ]
        bin_index, offset = packer.place(length)
        assert placement_cost(bin_index, length) == min(
            placement_cost(i, length) for i in candidates
        )
        bin_loads += [0] * (bin_index == len(bin_loads))
        assert offset == bin_loads[bin_index]
        bin_loads[bin_index] += length


def test_sequences_contain_every_token_once_including_edge_case_rows(spark, plain_ids):
    rows = [(n, generate_text(n, n * 3)) for n in range(1, 40)]
    rows += [
        (None, "nameless"),
        (50, None),
        (51, ""),
        (52, generate_text(0, 20_000)),
        (53, "b"),
        (53, "b"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    packed_df = pack_documents(
        docs_df, end_id=1, sequence_length=128, documents_per_stream=20
    )
    pieces = packed_df.collect()
    get_validated_sequence_lengths(pieces, 128)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in assemble_sequences(
            packed_df, pad_id=50256, sequence_length=128
        ).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {128}
    reconstructed = defaultdict(list)
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    for doc_id, text in rows:
        expected[doc_id] += [*plain_ids(text), 1]
    assert reconstructed == expected
    padding = sum(ids.count(50256) for ids in sequences.values())
    assert padding == 128 * len(sequences) - sum(map(len, expected.values()))

    repacked_df = pack_documents(
        docs_df.repartition(3), 1, sequence_length=128, documents_per_stream=20
    )
    assert Counter(repacked_df.collect()) == Counter(pieces)


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), end_id=1).collect() == []


def test_stored_documents_are_packed_with_low_padding_overhead(
    spark, sample_dir, plain_ids
):
    pieces = packed_pieces(spark, sample_dir).collect()
    ids = {
        doc_id: [*plain_ids(text), 1]
        for doc_id, text in read_stored_texts(sample_dir).items()
    }
    lengths = get_validated_sequence_lengths(pieces, 2048)
    assert sum(lengths) == sum(map(len, ids.values())) > 0.98 * 2048 * len(lengths)
    for piece in pieces:
        piece_tokens = np.array(
            ids[piece.doc_id][piece.start :][: piece.length], ID_TYPE
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(ids[piece.doc_id]),
        )
