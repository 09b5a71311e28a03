"""End-to-end pipeline tests on a synthetic corpus with rows to remove at every stage."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tallyworks.sources.folders import OwnedFolder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_unchanged_rows,
    make_documents_df,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support import assert_rows, list_files_with_mtime, make_df, rows, stopping_at


def write_tables(spark, data_dir, docs, labels, items):
    tables = {
        "documents": make_documents_df(spark, docs, ", source string"),
        "labels": make_df(spark, "doc_id long, toxic int", labels),
        "benchmark": make_df(spark, "item_id long, text string", items),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return tables["documents"]


def test_chains_stages_and_resumes_after_interruption(spark, tmp_path):
    rng = random.Random(11)
    data_dir = tmp_path / "in"
    work_dir = tmp_path / "work"
    item = random_words(rng, 20)
    originals = [random_words(rng, 80) for _ in range(120)]
    clean = [(i, " ".join(words), "ab"[i % 2]) for i, words in enumerate(originals)]
    clean += [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS, 200)]
    clean += [(None, "no id", "a"), (300, "twice", "a"), (300, "twice", "a")]
    # These have the smallest IDs, so the originals are kept only if toxicity filtering precedes dedup.
    toxic = [(-i, " ".join([*originals[i], "snerkish"]), "a") for i in range(1, 30)]
    duplicates = [
        (400 + i, " ".join(apply_random_edits(rng, originals[i], 1)), "b")
        for i in range(5)
    ]
    contaminated = [(500, " ".join(random_words(rng, 30) + item[10:] + item[:10]), "a")]
    labels = [(row[0], int(row in toxic)) for row in clean + toxic]
    input_df = write_tables(
        spark,
        data_dir,
        clean + toxic + duplicates + contaminated,
        labels,
        [(1, " ".join(item))],
    )

    with stopping_at(OwnedFolder, "write_parameters", call=3):
        corpus_pipeline.run(spark, data_dir, work_dir)
    partial_files = list_files_with_mtime(work_dir)
    stored_rows = rows(corpus_pipeline.run(spark, data_dir, work_dir))
    final_files = list_files_with_mtime(work_dir)
    assert final_files > partial_files

    def read_output(stage):
        return spark.read.parquet(str(work_dir / stage))

    assert_unchanged_rows(
        read_output("toxicity"), input_df, clean + duplicates + contaminated
    )
    assert_unchanged_rows(read_output("near_dedup"), input_df, clean + contaminated)
    assert_unchanged_rows(read_output("decontamination"), input_df, clean)
    mixed = [row[:3] for row in rows(read_output("mixing"))]
    word_counts = [
        sum(len(split_words(row[1])) for row in records) for records in (mixed, clean)
    ]
    assert set(mixed) <= set(clean) and word_counts[0] == pytest.approx(
        1.5 * word_counts[1], abs=80
    )
    assert Counter(row[0] for row in stored_rows) == Counter(row[0] for row in mixed)

    assert rows(corpus_pipeline.run(spark, data_dir, work_dir)) == stored_rows
    assert list_files_with_mtime(work_dir) == final_files
    with pytest.raises(FileExistsError, match="was made with"):
        corpus_pipeline.run(spark, data_dir / ".." / "in", work_dir)


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert_rows(corpus_pipeline.run(spark, tmp_path))
