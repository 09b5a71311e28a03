"""Turn raw documents into token files for training.

    python corpus_pipeline.py DATA WORK_DIR

Each stage takes the previous stage's output and ``sf_dir``, the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last return input rows unmodified,
preserving every column regardless of its name. Null text is treated as empty, long text is never
truncated, and an empty table produces an empty result.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm import queries
from tallyworks.llm.decontamination import drop_contaminated, find_benchmark_matches
from tallyworks.llm.mixing import mix_sources
from tallyworks.llm.near_dedup import drop_near_duplicates
from tallyworks.llm.token_files import read_token_files
from tallyworks.llm.toxicity import drop_toxic
from tallyworks.session import build_session
from tallyworks.sources.folders import is_published, publishing
from tallyworks.sources.scratch import resolve_work_folder
from tallyworks.sources.tables import open_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a model trained on ``labels``. Each row is classified independently."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, and all rows with no words or a null id."""
    return drop_near_duplicates(docs)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of ids whose text contains half of a ``benchmark`` item. Null ids are kept."""
    matches = find_benchmark_matches(docs, open_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, matches)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times according to its source's target. Null counts as a source."""
    return mix_sources(docs, queries.TRAINING_MIX)


def store_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the token ids of every row, including duplicates, and list the stored documents."""
    return queries.stored_token_ids(spark, {"documents": docs}, path)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_items),
    ("mixing", mix_to_targets),
    ("token_ids", store_token_ids),
]


def run(
    spark: SparkSession, sf_dir: str, work_dir: str | os.PathLike | None = None
) -> DataFrame:
    """Run all stages on ``documents`` and return a listing of the documents in the token files.

    Each stage writes to a subdirectory of ``work_dir`` named after it: Parquet for the next stage
    to read, or the final token files. A rerun with the same directory resumes after the last
    completed stage. Without ``work_dir``, the output is kept until the Spark application ends.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    run_params = {"tables": os.fspath(sf_dir)}
    docs = open_table(spark, sf_dir, "documents")
    *transform_stages, (final_stage_name, write_tokens) = STAGES
    for name, transform in transform_stages:
        if not is_published(work_folder / name, run_params):
            with publishing(work_folder, name) as staging:
                staging.write_rows(transform(spark, docs, sf_dir))
                staging.write_parameters(run_params)
        docs = (work_folder / name).read_rows(docs.schema)

    tokens_folder = work_folder / final_stage_name
    if tokens_folder.exists():
        return read_token_files(spark, tokens_folder.path, with_ids=False)
    return write_tokens(spark, docs, sf_dir, tokens_folder.path)


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder of tables")
    parser.add_argument("work_dir", help="where each stage leaves its result")
    args = parser.parse_args()
    stored_df = run(build_session("corpus_pipeline"), args.data, args.work_dir)
    stored_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
