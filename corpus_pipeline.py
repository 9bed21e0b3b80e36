"""Pipeline that turns raw documents into training sequences.

Each stage consumes the output of the previous one. All stages but the last preserve their input columns, including any
beyond ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. Empty input produces empty output at every stage.
"""

from __future__ import annotations

import json
from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from orderloom.llm.host_quality import (
    apply_host_scores,
    apply_quality_rules,
    score_hosts,
)
from orderloom.llm.language import fit_language_model, filter_by_language
from orderloom.llm.minhash import SimilarityConfig
from orderloom.llm.near_duplicates import drop_near_duplicates
from orderloom.llm.pii import mask_pii
from orderloom.llm.queries import build_packing_plan, read_documents, training_sequences
from orderloom.llm.steps import materialize_once
from orderloom.session import build_session
from orderloom.sources.scratch import ScratchDir, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the document labels and drop documents that match none of the languages.

    Texts that are null or contain no letters are dropped. A null label only excludes the document from training.
    """
    return filter_by_language(docs, fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short or repetitive documents, and all documents from sources that mostly fail the quality rules.

    Documents with a null source are evaluated individually.
    """
    checked_df = apply_quality_rules(
        docs.select("text", "source", struct("*").alias("document"))
    )
    return (
        apply_host_scores(checked_df, score_hosts(checked_df))
        .filter("kept")
        .select("document.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping a single row with the lowest ID.

    Documents with no words or a null ID never count as near duplicates and are retained.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` from the masked text. No rows are dropped."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1024-token sequence. Null text is treated as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    result_dir = ScratchDir(spark)
    with ScratchDir(spark) as intermediate_dir:
        for _, stage in filter_stages:
            with scratch_scope():
                docs = intermediate_dir.save(stage(spark, docs, sf_dir))
        with scratch_scope():
            return result_dir.save(final_stage(spark, docs, sf_dir))


def build_corpus(spark: SparkSession, data_dir: str, folder: str) -> dict[str, str]:
    """Run the pipeline like ``run``, but persist each stage under a shared folder and output the final ``sequences``.

    Returns the path of each output. Stages already completed in the folder are skipped, so reusing it resumes an
    interrupted build. Use a new folder for different input documents.
    """
    docs, paths = read_documents(spark, data_dir), {}
    for name, stage in STAGES[:-1]:
        paths[name] = materialize_once(
            spark, f"{folder}/{name}", partial(stage, spark, docs, data_dir)
        )
        docs = spark.read.parquet(paths[name])
    return {
        **paths,
        "sequences": materialize_once(
            spark, f"{folder}/sequences", partial(training_sequences, docs)
        ),
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Build a corpus, and print the path and the number of rows of each result as JSON."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "folder",
        help="shared folder for the results; the same one resumes a stopped build",
    )
    options = parser.parse_args(arguments)
    spark = build_session()
    paths = build_corpus(spark, options.data_dir, options.folder)
    print(
        json.dumps(
            {
                name: {"path": path, "rows": spark.read.parquet(path).count()}
                for name, path in paths.items()
            }
        )
    )


if __name__ == "__main__":
    main()
