"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage reads the full output of the previous one, and all but the last preserve their input
columns. Results are persisted between stages, so losing an executor recomputes at most part of one
stage. See each operator for how it handles nulls, empty texts and duplicate rows.
"""

import os
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genemelt.llm import jobs
from genemelt.llm.decontamination import remove_contaminated
from genemelt.llm.line_dedup import drop_repeated_lines
from genemelt.llm.simhash import drop_near_duplicates
from genemelt.session import ObjectStore, build_session, session_settings
from genemelt.sources.scratch import new_scratch_path

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "8m"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Also sets the Arrow batch size limit for all stages, unless the session already has one.
    Executors hold several copies of each batch off-heap, and batch size does not affect results.
    """
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    )
    docs = jobs.repartition_if_small(docs)
    return docs.where(
        jobs.build_quality_model(docs, sf_dir).score() >= jobs.MIN_QUALITY_SCORE
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and drop documents that contain nothing else."""
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap verbatim with a benchmark item in ``sf_dir``."""
    return remove_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token IDs, sequence and position."""
    return jobs.tokenize_and_pack(docs, keep_ids=True)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each stage writes Parquet to a subdirectory of ``output`` named after it. ``output`` defaults
    to a new directory under ``spark.checkpoint.dir``. Existing data is never overwritten.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder that gets each stage's result")
    args = parser.parse_args()
    settings = session_settings(ObjectStore.from_environment(os.environ))
    with build_session("corpus pipeline", settings) as spark:
        run(spark, args.data_dir, args.output)


if __name__ == "__main__":
    main()
