"""Corpus pipeline: language ID, quality filtering, near-deduplication, decontamination, then byte-pair encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result is
checkpointed as Parquet in the shared directory and read back, so losing an executor never recomputes more than part
of one stage. Given a work directory, an interrupted run resumes after its last completed stage.

Every stage processes texts without truncation and returns empty output for empty input. All but the last preserve
their input columns, including extra columns of any name. Nulls are retained unless a stage documents otherwise.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from townledger.errors import ConfigurationError
from townledger.execution import new_run_dir
from townledger.filesystem import FileSystem, scratch_folder
from townledger.llm import bpe, decontamination, language, quality, simhash
from townledger.storage import new_version, read_current, list_committed_periods

# Each task holds several off-heap copies of a batch of texts, so Spark's default of 64 MiB adds up.
# Every stage that uses Python workers sets this itself, since stages can run standalone; ``run`` restores the setting.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 * 1024 * 1024

# Config key for the directory of a saved ``language.train`` model, used when the corpus has no language labels.
LANGUAGE_MODEL_SETTING = "spark.townledger.languageModel"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or cannot be confidently assigned to one of the model's languages.

    Null texts are dropped, a null ``lang`` is filled in, and duplicate rows are retained. Uses the saved model if
    one is configured, and otherwise trains on the corpus labels. Raises a descriptive error if neither is available.
    """
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    model_path = spark.conf.get(LANGUAGE_MODEL_SETTING, None)
    return language.filter_by_language(
        docs,
        language.load_model(spark, model_path) if model_path else language.train(docs),
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or classified as low quality by the combined rules.

    Null texts count as too short. Duplicate rows get the same result, and rows with a null id are evaluated normally.
    """
    return quality.filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each connected component of similar SimHash fingerprints.

    Null and blank texts form one cluster. Ties on id are broken by text, and all rows with a null id are retained.
    """
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove the overlapping spans from the rest.

    Null texts and uncontaminated duplicate rows pass through unchanged.
    """
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return decontamination.decontaminate(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ids, with checksums of the ids and the decoded text for auditing.

    Null texts produce no tokens, duplicate rows are retained, and extra columns are dropped.
    """
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    vocabulary = bpe.Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return bpe.encode(docs, vocabulary, decode_again=True).select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "ids",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def _write_stage_outputs(
    spark: SparkSession, sf_dir: str, output_dirs: list[str]
) -> DataFrame:
    """Run each stage and write its output, skipping stages that already have a committed result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    original_batch_bytes = spark.conf.get(ARROW_BATCH_SETTING)
    try:
        for (_, stage), output_dir in zip(STAGES, output_dirs):
            if not list_committed_periods(spark, output_dir):
                result_df = stage(spark, docs, sf_dir)
                with new_version(result_df, output_dir) as version_dir:
                    result_df.write.parquet(version_dir)
            docs = read_current(spark, output_dir)
    finally:
        spark.conf.set(ARROW_BATCH_SETTING, original_batch_bytes)
    return docs


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``. Empty input produces empty output.

    Stage outputs are checkpointed in ``work_folder``, so a rerun on the same input skips completed stages.
    Without it, only the final output is retained after the run.
    """
    if work_folder is None:
        with scratch_folder(spark) as scratch_dir:
            intermediate_dirs = [f"{scratch_dir}/{name}" for name, _ in STAGES[:-1]]
            return _write_stage_outputs(
                spark, sf_dir, [*intermediate_dirs, new_run_dir(spark)]
            )

    fs = FileSystem(spark, work_folder)
    input_path = FileSystem(spark, sf_dir).qualified(sf_dir)
    if (
        previous_input_path := fs.read_text(f"{work_folder}/input") or input_path
    ) != input_path:
        raise ConfigurationError(f"{work_folder} holds a run on {previous_input_path}")
    fs.write_text(f"{work_folder}/input", input_path)
    return _write_stage_outputs(
        spark, sf_dir, [f"{work_folder}/{name}" for name, _ in STAGES]
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the tokens")
    parser.add_argument(
        "--work-folder",
        help="keep each stage's result here, and go on from the last finished one",
    )
    parser.add_argument(
        "--language-model",
        help="folder of a stored model, for a corpus without language labels",
    )
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if arguments.language_model:
        session.conf.set(LANGUAGE_MODEL_SETTING, arguments.language_model)
    run(session, arguments.data_dir, arguments.work_folder).write.parquet(
        arguments.output_dir
    )
