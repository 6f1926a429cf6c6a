"""From raw documents to a training mixture: filter, deduplicate, decontaminate and mix.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

`DATA_DIR` contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage reads the output of
the previous one. Stage results are materialized in the shared folder, so losing an executor requires
recomputing at most part of one stage.

Every stage treats null text as empty, processes long texts without truncation, returns no rows for empty
input, and passes other columns through regardless of their names or null values.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse import start_session
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.quality import fit_quality, filter_by_quality
from tillhouse.llm.queries import QUALITY_SPLIT
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.scratch import materialize, create_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents in `sf_dir`.

    The filter depends only on the text, so duplicate rows get the same result and ids may be null.
    """
    labels = QUALITY_SPLIT.training_labels(read_table(spark, sf_dir, "labels"))
    return filter_by_quality(
        docs, fit_quality(read_table(spark, sf_dir, "documents"), labels)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the lowest id (nulls last). Only one row is kept on ties."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id (nulls last) in each SimHash cluster. All rows tied on that id are kept."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item, regardless of id and including duplicate rows."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, treating null as its own source.

    Duplicate rows are sampled together. Adds `epoch`, `position` and `source_weight`, overwriting any
    existing columns with those names.
    """
    return mix_sources(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_output_folder(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
    return docs


def main() -> None:
    """Run the pipeline and write the mixture to the output directory, which must not already exist."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    run(start_session(), args.data_dir).write.parquet(
        args.output_dir, compression="zstd"
    )


if __name__ == "__main__":
    main()
