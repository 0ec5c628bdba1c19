"""Ready-made queries over a data folder with ``documents.parquet``, ``labels.parquet`` and ``pages.parquet``."""

import os
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    lower,
    lpad,
    raise_error,
    sha2,
    transform,
    when,
)

from coverbook.llm import (
    extraction,
    language,
    line_frequency,
    mixing,
    packing,
    secret_scan,
    simhash,
    toxicity,
    warc,
)
from coverbook.llm.domains import fit_domains
from coverbook.storage import files
from coverbook.storage.scratch import new_scratch_path

TARGET_WEIGHTS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12}
"""Default mixture weights, which allocate half of the tokens to languages other than English."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(files.table_path(data_dir, name))


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether the document is in the fold held out for evaluation. A null id is never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the labels table, holding out a third of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out(3, 1))
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mixing_rates(
    spark: SparkSession,
    data_dir: str,
    domain: str = "lang",
    weights: Mapping[str, float] = TARGET_WEIGHTS,
) -> DataFrame:
    """Return each document's domain membership, sampling rate and number of copies in the mixture."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.build_mixing_plan(
        docs, mixing.fit_mixture(docs, fit_domains(docs, domain), weights)
    )
    return plan.select("doc_id", "source", "n_tokens", "membership", "rate", "n_copies")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file or default_tokenizer()
    )
    return chunks.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "seed_id",
        "bm25",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extraction.extract_main_text(pages, extraction.fit_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out(3, 1), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, how much per-source boilerplate is removed, and whether it is kept."""
    return line_frequency.apply_quality_rules(
        read_table(spark, data_dir, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("n_removed_lines", "n_removed_words"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new directory and read the records back. A corrupt record fails the query."""
    output_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), output_dir, datetime.now(UTC)
    )
    error = raise_error(
        concat_ws(" ", "fault", lit("in"), "archive", lit("at"), "offset")
    )
    records = warc.read_archives(spark, files.escape_glob(output_dir)).filter(
        when(isnull("fault"), True).otherwise(error)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based ones, but no secret values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it is in the 25% held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out(4, 2)))
    )
    return predictions.select(
        "doc_id", held_out(4, 2), "lang_pred", "score", "ambiguous"
    )
