"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet on
shared storage and read back, so losing an executor never recomputes an earlier stage. All stages
except the last preserve every input column, regardless of name. Empty input yields empty output.

    spark-submit corpus_pipeline.py INPUT OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm.exact_dedup import drop_exact_duplicates
from tallygrid.llm.near_dedup import drop_near_duplicates
from tallygrid.llm.packing import split_into_pieces, pack_pieces
from tallygrid.llm.pii import redact_personal_data
from tallygrid.llm.quality import drop_low_quality, fit_quality_classifier
from tallygrid.llm.queries import (
    QUALITY_HOLDOUT_FILTER,
    WORD_VOCABULARY_FILE,
    read_table,
)
from tallygrid.llm.tokens import EncodingConfig, vocabulary_path
from tallygrid.operators.quality import table_row_counts
from tallygrid.session import get_session
from tallygrid.sources.scratch import scratch_folder
from tallygrid.sources.tables import TableFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    The classifier uses only the full document text. Null text is treated as an empty string.
    """
    train_labels = read_table(spark, sf_dir, "labels").filter(
        f"NOT {QUALITY_HOLDOUT_FILTER}"
    )
    classifier = fit_quality_classifier(
        read_table(spark, sf_dir, "documents"), train_labels
    )
    return drop_low_quality(docs, classifier)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest id.

    Null and empty texts are equal, null ids sort last, and identical rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Texts with no words form one cluster, null ids sort last, and identical rows collapse to one.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if present.

    No rows are dropped. Texts without PII, including null and empty ones, are unchanged.
    """
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2,048-token sequences.

    Returns one row per document piece, with its token ids and position in the sequence. Only
    documents longer than a sequence are split. Null or empty text yields a single piece containing
    only the end token.
    """
    encoding = EncodingConfig(
        vocabulary_path(WORD_VOCABULARY_FILE), end_id=0, by_word=True
    )
    return pack_pieces(split_into_pieces(docs, encoding)).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("pii_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes its table to ``output_dir``, which defaults to a new scratch folder.
    """
    folder = (
        TableFolder(spark, output_dir)
        if output_dir
        else scratch_folder(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = folder.write(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for one table per stage")
    args, spark = parser.parse_args(), get_session()
    run(spark, args.input, args.output)
    table_row_counts(spark, TableFolder(spark, args.output)).show()


if __name__ == "__main__":
    main()
