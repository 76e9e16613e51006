"""Test document chunking and sequence packing."""

import random
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lakemart.llm.packing import assemble_sequences, pack_best_fit, tokenize_and_split
from lakemart.llm.queries import WORD_TOKENIZER
from lakemart.llm.tokens import resolve_tokenizer_path
from lakemart.operators.skew import SKEW_THRESHOLD_SETTING
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples

RNG = random.Random(1)
LENGTHS = {
    "mixed": [min(int(RNG.lognormvariate(3.2, 0.9)) + 1, 100) for _ in range(1500)],
    "one hot size": [1] * 1000 + [RNG.randint(1, 100) for _ in range(300)],
    "pairs that fit exactly": [*range(1, 100)] * 4,
}


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def validate_and_measure_sequences(packed_df: DataFrame) -> list[int]:
    """Assert that no sequence has gaps or overlaps, and return the sorted sequence lengths."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return sorted(end_offsets.values())


@pytest.mark.parametrize("case", LENGTHS)
def test_sequence_count_is_within_one_percent_of_best_fit_decreasing(strained, case):
    lengths = LENGTHS[case]
    sequence_lengths = validate_and_measure_sequences(
        pack_best_fit(create_df(strained, "length int", zip(lengths)), capacity=100)
    )
    assert sum(sequence_lengths) == sum(lengths) and max(sequence_lengths) <= 100
    assert len(sequence_lengths) <= 1.01 * best_fit_decreasing(lengths, 100)


def test_assigns_best_fit_and_leaves_invalid_lengths_unassigned(spark):
    chunks_df = create_df(spark, "length int", zip([60, 70, 80, 25, None, 0, 101]))
    packed_df = pack_best_fit(
        with_conflicting_columns(chunks_df, "piece", "offset"), capacity=100
    )
    assignments = {
        row.length: (row.sequence_id, row.offset) for row in packed_df.collect()
    }
    assert assignments[25] == (assignments[70][0], 70)
    assert assignments[None] == assignments[0] == assignments[101] == (None, None)
    assert preserves_conflicting_columns(packed_df)


def test_packing_is_independent_of_partition_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "29")
    session.conf.set(SKEW_THRESHOLD_SETTING, "3")
    rows = list(enumerate(LENGTHS["mixed"][:120]))
    assert_same_rows(
        *(
            pack_best_fit(create_df(test_session, "id int, length int", rows), 100)
            for test_session in (spark, session)
        )
    )


def test_documents_can_be_reconstructed_from_sequences(choppy):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 3000), "a " * 63, "a " * 64]
    packed_df = pack_best_fit(
        tokenize_and_split(
            with_conflicting_columns(create_documents_df(choppy, texts), "ids"),
            path,
            capacity=64,
        ),
        capacity=64,
    )
    chunks = {}
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == sequence.length <= 64
        chunks |= {
            (chunk.doc_id, chunk.piece): token_ids[chunk.offset :][: chunk.length]
            for chunk in sequence.pieces
        }

    tokenizer = Tokenizer.from_file(path)
    expected = {}
    for doc_id, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected |= {
            (doc_id, start // 64): token_ids[start : start + 64]
            for start in range(0, len(token_ids), 64)
        }
    assert chunks == expected


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = create_df(
        spark, "doc_id bigint, text string", [(1, "a b"), (1, "a b"), (None, "a b")]
    )
    assert validate_and_measure_sequences(
        pack_best_fit(
            tokenize_and_split(docs_df, resolve_tokenizer_path(WORD_TOKENIZER))
        )
    ) == [9]
    assert pack_best_fit(
        tokenize_and_split(docs_df.limit(0), resolve_tokenizer_path(WORD_TOKENIZER))
    ).isEmpty()
