"""Corpus queries over a directory of Parquet tables: ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvigil.llm.html_text import extract_text
from cardvigil.llm.inner_products import top_inner_products
from cardvigil.llm.jaccard import find_similarity_groups
from cardvigil.llm.lexicon import Lexicon
from cardvigil.llm.mixing import plan_mix, assign_schedules_round_robin, word_count
from cardvigil.llm.passages import remove_repeated_passages
from cardvigil.llm.secret_scan import RANDOM_KIND, RULES, find_secrets
from cardvigil.llm.tokenization import Tokenizer
from cardvigil.llm.toxicity import train_lexicon, score_toxicity
from cardvigil.llm.warc import extract_page_id, read_archives, write_archives
from cardvigil.runtime.scratch import materialize, new_scratch_path

CURRICULUM = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.5, 0.75, 2.0))
"""Weights at the start, middle and end of training. They integrate to 5, 2 and 1, and even out towards the end."""

IS_HELD_OUT = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0"
"""Predicate for the 20% holdout set, whose labels are reserved for evaluation and never used in training."""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, storing duplicate payloads as revisit records, and read the records back."""
    files = write_archives(table(spark, data_dir, "pages"), new_scratch_path(spark))
    return read_archives(files, keep_payloads=False).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
        "target_uri",
        "problem",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    return extract_text(table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th vector by inner product, with components quantized to 1/256."""
    quantize_expr = "transform(embedding, x -> IF(abs(x) < double('inf'), floor(256 * double(x)), NULL)) AS embedding"
    vectors = table(spark, data_dir, "embeddings").selectExpr("vec_id", quantize_expr)
    return top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, exclude_own=True
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of the regex-matched spans, and all spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(table(spark, data_dir, "documents"), whole_matches=True).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        F.sha2(
            format_spans(F.filter("secrets", lambda s: s["kind"] != RANDOM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the labels, excluding the holdout set."""
    return train_lexicon(
        table(spark, data_dir, "documents"),
        table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    scored = score_toxicity(
        table(spark, data_dir, "documents"), toxicity_lexicon(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted", "n_matches"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.75 on five-word shingles."""
    return find_similarity_groups(table(spark, data_dir, "documents"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled amount and training positions under `CURRICULUM`, ordered by first position."""
    documents = table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mix(
        sizes, assign_schedules_round_robin(sizes, CURRICULUM), F.col("size")
    )
    sorted_plan = plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")
    return sorted_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and check whether its token ids decode back to the original text."""
    encoded = Tokenizer.load(model_path).encode(
        table(spark, data_dir, "documents"), verify=True
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")
