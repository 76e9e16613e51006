"""Queries that run each operator with its production settings on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import (
    bitslices,
    bpe,
    language,
    packing,
    quality,
    secret_scan,
    simhash,
    suffixes,
    token_counts,
    urls,
)
from lakemart.llm.corpus import DOCUMENTS, PAGES
from lakemart.llm.secret_model import RandomnessModel, build_labelled_samples
from lakemart.llm.tokens import resolve_tokenizer_path
from lakemart.sources.tables import read_input

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to host reputation."""
    return urls.filter_urls(read_input(spark, data_dir, PAGES), URL_RULES).drop(
        "url", "html"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position and token ID checksum."""
    return build_packing_plan(_read_texts(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Build the :func:`packed_pieces` output for any DataFrame of documents."""
    chunks = packing.tokenize_and_split(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    return packing.pack_best_fit(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum ID in its near-duplicate group."""
    groups = simhash.find_near_duplicates(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 50 or more words from each document and report what was removed."""
    return suffixes.remove_repeated_spans(_read_texts(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    round_tripped = bpe.round_trip(
        _read_texts(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return round_tripped.select("doc_id", "n_tokens", *digests)


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and per-line token counts."""
    docs = _read_texts(spark, data_dir)
    return token_counts.count_tokens(
        docs, token_counts.line_sections(), resolve_tokenizer_path(BYTE_TOKENIZER)
    ).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by quantised inner product for each vector whose ID is divisible by 100."""
    vectors = bitslices.quantise(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return bitslices.top_k(vectors, vectors.filter("vec_id % 100 = 0"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of the regex matches plus all detected spans."""
    docs = _read_texts(spark, data_dir)
    scanned = secret_scan.find_secrets(
        docs, RandomnessModel.train(build_labelled_samples(docs))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries trained without the 20% ``held_out`` split."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    docs = read_input(spark, data_dir, DOCUMENTS).withColumn("held_out", held_out)
    dictionaries = language.train_dictionaries(docs.filter("NOT held_out"))
    return language.identify_language(
        docs.select("doc_id", "held_out", "text"), dictionaries
    ).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, distances from its language reference and pass/fail flags."""
    docs = read_input(spark, data_dir, DOCUMENTS).select("doc_id", "text", "lang")
    return quality.score_quality(docs, quality.build_language_references(docs)).drop(
        "text", "lang"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, DOCUMENTS).select("doc_id", "text")
