"""Test per-section token counts against the offsets from tokenizing whole documents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakemart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from lakemart.llm.token_counts import (
    CROSSING_RULES,
    SECTIONS_TYPE,
    count_tokens,
    concat_fields_with_sections,
    line_sections,
)
from lakemart.llm.tokens import resolve_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df


def reference_token_counts(
    tokenizer: Tokenizer, text: str, sections: list[tuple], rule: str
) -> tuple:
    section_by_offset = {}
    for index, (_, start, end) in sorted(
        enumerate(sections), key=lambda section: section[1][1]
    ):
        section_by_offset = dict.fromkeys(range(start, end), index) | section_by_offset
    offsets = tokenizer.encode(text, add_special_tokens=False).offsets
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in offsets:
        if overlaps := Counter(
            section_by_offset[offset]
            for offset in range(start, end)
            if offset in section_by_offset
        ):
            assigned_section = {
                "first": [*overlaps][0],
                "last": [*overlaps][-1],
                "most": max(overlaps, key=overlaps.get),
            }[rule]
            token_counts[assigned_section] += 1
            crossing_counts[assigned_section] += len(overlaps) > 1
    counts = [
        (token_counts[index], crossing_counts[index]) for index in range(len(sections))
    ]
    return len(offsets), counts, len(offsets) - token_counts.total()


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@pytest.mark.parametrize("rule", CROSSING_RULES)
def test_handles_overlapping_gapped_and_out_of_bounds_sections(choppy, name, rule):
    rng, rows = random.Random(1), []
    for doc_id, text in enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_prose(1, 2000),
            generate_prose(2, 50, "ru"),
            generate_prose(3, 50, "de"),
        ]
    ):
        starts = [rng.randrange(-2, len(text or "") + 2) for _ in range(40)]
        rows.append(
            (
                doc_id,
                text,
                [("part", start, start + rng.randrange(-1, 9)) for start in starts],
            )
        )
    docs_df = create_df(choppy, f"doc_id int, text string, parts {SECTIONS_TYPE}", rows)
    path = resolve_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    for (_, text, sections), row in zip(
        rows,
        collect_sorted_by_id(count_tokens(docs_df, F.col("parts"), path, rule)),
        strict=True,
    ):
        counts = [
            (section["n_tokens"], section["n_crossing"]) for section in row["sections"]
        ]
        assert (row["n_tokens"], counts, row["n_outside"]) == reference_token_counts(
            tokenizer, text or "", sections, rule
        )


def test_line_sections_cover_text_and_sum_to_total_tokens(spark):
    texts = [*EDGE_CASE_TEXTS, "a\n" * 50_000, "\n"]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "sections", "n_tokens"
    )
    counts_df = count_tokens(
        docs_df.union(docs_df), line_sections(), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    for text, row in zip(texts, collect_sorted_by_id(counts_df)[::2], strict=True):
        lines = [(text or "")[line["start"] : line["end"]] for line in row["sections"]]
        assert "".join(lines) == (text or "") and not any(
            "\n" in line[:-1] for line in lines
        )
        assert sum(line["n_tokens"] for line in row["sections"]) == row["n_tokens"]
    assert preserves_conflicting_columns(counts_df.drop("sections"))


def test_token_spanning_two_fields_is_assigned_by_largest_overlap(spark):
    docs_df = create_df(
        spark,
        "doc_id int, title string, note string, body string",
        [(0, "The in", None, "formation age")],
    )
    text, sections = concat_fields_with_sections(
        ["title", "note", "body"], separator=""
    )
    (row,) = collect_sorted_by_id(
        count_tokens(
            docs_df.withColumn("text", text),
            sections,
            resolve_tokenizer_path(BYTE_TOKENIZER),
        )
    )
    counts = [
        (field["name"], field["n_tokens"], field["n_crossing"])
        for field in row["sections"]
    ]
    assert counts == [("title", 1, 0), ("note", 0, 0), ("body", 2, 1)]


def test_null_sections_and_empty_input(spark):
    rows = [
        (0, "two words", None),
        (1, "two words", [None, ("open", None, 5), ("open", 0, None)]),
    ]
    docs_df = create_df(spark, f"doc_id int, text string, parts {SECTIONS_TYPE}", rows)
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert [
        row["n_outside"]
        for row in collect_sorted_by_id(count_tokens(docs_df, F.col("parts"), path))
    ] == [2, 2]
    assert count_tokens(create_documents_df(spark, []), line_sections(), path).isEmpty()
