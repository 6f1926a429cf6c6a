"""Queries that run each corpus operator with its production settings. Each takes `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import quality, toxicity
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import mark_contaminated
from tillhouse.llm.exact_dedup import mark_exact_duplicates
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.identifiers import IDENTIFIER_RULES
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.sanitisation import TERM_KIND, sanitise
from tillhouse.llm.simhash import group_near_duplicates
from tillhouse.llm.training import HeldOutSplit
from tillhouse.operators.sizing import spread_if_small

QUALITY_SPLIT = HeldOutSplit("quality", folds=5, fold=0)
TOXICITY_SPLIT = HeldOutSplit("toxic", folds=3, fold=1)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the overlap with its question and answer."""
    return mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span counts, identifier span digest, spans as `kind:start:end` and sanitised text."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(rule.kind) for rule in IDENTIFIER_RULES],
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != TERM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(TERM_KIND),
        "text",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of three folds held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, TOXICITY_SPLIT.training_labels(labels))
    return TOXICITY_SPLIT.scores(docs, model, toxicity.THRESHOLD)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in earlier documents and report what was removed from each document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (F.col("removed_words") > 0).alias("has_repeats"),
        "removed_words",
        "removed_spans",
        "text",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(
        spread_if_small(read_table(spark, data_dir, "pages"), "page_id")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set the size of the corpus, with small sources upweighted."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one of five folds held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, QUALITY_SPLIT.training_labels(labels))
    return QUALITY_SPLIT.scores(docs, model, quality.THRESHOLD)
