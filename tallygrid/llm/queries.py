"""Queries that run each corpus operator on a folder of Parquet tables with production parameters.

The tables are ``documents``, ``labels`` and ``pages``. Large outputs such as token ids and payloads
are reported as digests, so two runs can be compared without storing their full output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.llm.exact_dedup import find_exact_duplicates
from tallygrid.llm.host_rules import apply_host_rules
from tallygrid.llm.language import fit_language_model, identify_languages
from tallygrid.llm.near_dedup import find_near_duplicates
from tallygrid.llm.packing import split_into_pieces, pack_pieces
from tallygrid.llm.piece_bpe import PieceCodec
from tallygrid.llm.pii import DISCOVERED_KIND, RECOGNISERS, find_personal_data
from tallygrid.llm.quality import fit_quality_classifier, score_quality
from tallygrid.llm.token_shards import write_token_shards
from tallygrid.llm.tokens import EncodingConfig, vocabulary_path
from tallygrid.llm.warc import read_archives, resolve_revisits, write_archives
from tallygrid.sources.scratch import scratch_folder

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"

# Holdout sets for the two classifiers, excluded from training so they can be used for evaluation.
QUALITY_HOLDOUT_FILTER = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"
LANGUAGE_HOLDOUT_FILTER = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by deduplication, with the SHA-256 of their text."""
    dedup_results = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return dedup_results.selectExpr(
        "* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256"
    )


def wavelet_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read back and summarise each document."""
    encoding = EncodingConfig(
        vocabulary_path(WORD_VOCABULARY_FILE), end_id=1, by_word=True
    )
    docs = read_table(spark, data_dir, "documents")
    shards = write_token_shards(docs, scratch_folder(spark, "tokens").path, encoding)
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and decode them back to text."""
    codec = PieceCodec(spark, vocabulary_path(PIECE_VOCABULARY_FILE))
    return codec.encode(
        read_table(spark, data_dir, "documents"), decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and a filter result that accounts for its source."""
    return apply_host_rules(read_table(spark, data_dir, "documents"), host="source")


def byte_cnn_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a network trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(
        f"NOT {QUALITY_HOLDOUT_FILTER}"
    )
    return score_quality(docs, fit_quality_classifier(docs, labels)).selectExpr(
        "doc_id",
        f"{QUALITY_HOLDOUT_FILTER} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back and summarise each record."""
    pages = read_table(spark, data_dir, "pages")
    archives = write_archives(
        pages, scratch_folder(spark, "archives").path, min_revisit_bytes=0
    )
    return resolve_revisits(read_archives(archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def centroid_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using centroids fitted on four fifths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(f"NOT {LANGUAGE_HOLDOUT_FILTER}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id",
        f"{LANGUAGE_HOLDOUT_FILTER} AS held_out",
        "lang_pred",
        "score",
        "rejected",
    )


def bin_completion_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    encoding = EncodingConfig(
        vocabulary_path(WORD_VOCABULARY_FILE), end_id=0, by_word=True
    )
    pieces = split_into_pieces(read_table(spark, data_dir, "documents"), encoding)
    return pack_pieces(pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def bootstrapped_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's PII: counts and a digest of the seeds, and all spans as text."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    seed_spans = f"filter(spans, s -> s.kind != '{DISCOVERED_KIND}')"
    return find_personal_data(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in RECOGNISERS
        ),
        f"sha2({format_spans(seed_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def order_minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% order-sensitive similarity of five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))
