"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All but the last preserve the
input columns. The first stage drops texts that are null or have no letters; later stages leave such input to their
underlying operator. Texts are never truncated. Only the second stage removes duplicate rows; the others process each
copy the same way. Extra columns pass through regardless of name, and empty input produces empty output.

When run as a script, it writes the cleaned documents and the packed sequences.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import language, packing, queries, secret_scan, simhash, suffixes
from lakemart.llm.corpus import DOCUMENTS, WORD_PATTERN, reattach_text, detach_text
from lakemart.llm.secret_model import RandomnessModel, build_labelled_samples
from lakemart.llm.tokens import resolve_tokenizer_path
from lakemart.runtime import build_session, materialize_parquet
from lakemart.sources.tables import read_input


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus's labelled languages."""
    classified_df = language.identify_language(
        detach_text(docs), language.train_dictionaries(docs)
    )
    return reattach_text(classified_df.filter("NOT rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents using SimHash over three-word shingles, with a maximum Hamming distance of 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 50-word passage, and drop documents that lose all their words."""
    is_modified = F.col("removed_words") > 0
    deduplicated_df = suffixes.remove_repeated_spans(detach_text(docs))
    return reattach_text(
        deduplicated_df.filter(~is_modified | F.col("text").rlike(WORD_PATTERN)),
        changed=is_modified,
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace detected credentials with a placeholder."""
    scanned_df = secret_scan.find_secrets(
        detach_text(docs), RandomnessModel.train(build_labelled_samples(docs))
    )
    return reattach_text(secret_scan.redact(scanned_df), changed=F.size("secrets") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a long document, to a 2048-token sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    return _apply_stages(spark, sf_dir, STAGES)


def export(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str,
    tokenizer_path: str | None = None,
) -> None:
    """Write the cleaned ``documents`` and the packed token id ``sequences`` to ``output_dir``.

    Fails if either table already exists.
    """
    *upstream_stages, (_, last_cleaning_stage), _ = STAGES
    cleaned_df = last_cleaning_stage(
        spark, _apply_stages(spark, corpus_dir, upstream_stages), corpus_dir
    )
    cleaned_df.write.parquet(f"{output_dir}/{DOCUMENTS.name}.parquet")
    tokenizer_path = tokenizer_path or resolve_tokenizer_path(queries.WORD_TOKENIZER)
    chunks_df = packing.tokenize_and_split(
        read_input(spark, output_dir, DOCUMENTS), tokenizer_path
    )
    packing.assemble_sequences(packing.pack_best_fit(chunks_df)).write.parquet(
        f"{output_dir}/sequences.parquet"
    )


def _apply_stages(
    spark: SparkSession, corpus_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    docs = read_input(spark, corpus_dir, DOCUMENTS)
    for name, stage in stages:
        docs = materialize_parquet(stage(spark, docs, corpus_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("corpus_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="where documents.parquet and sequences.parquet are written"
    )
    parser.add_argument(
        "--tokenizer-path", help=f"default: $TOKENIZER_DIR/{queries.WORD_TOKENIZER}"
    )
    arguments = parser.parse_args()
    export(build_session("corpus-pipeline"), **vars(arguments))
