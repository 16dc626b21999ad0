"""Operational tests for the corpus operators: task retries, scratch cleanup and the CLI."""

import random
import runpy

import pytest

from kerbflow.llm import queries
from kerbflow.llm.block_naming import BlockNamingConfig, find_exact_duplicate_groups
from kerbflow.llm.frequent_phrases import frequent_phrases
from kerbflow.llm.line_dedup import remove_similar_lines
from kerbflow.llm.packing import pack_documents
from kerbflow.llm.simhash import near_duplicate_groups
from kerbflow.llm.spelling import group_spelling_variants, extract_words
from kerbflow.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import documents, apply_random_edits, prose
from tests.support import fail_first_attempt, collect_sorted, list_scratch_folders

OPERATORS = {
    "lines": lambda docs: remove_similar_lines(docs).select("doc_id", "row.text"),
    "simhash": near_duplicate_groups,
    "passages": lambda docs: remove_repeated_passages(docs).select("doc_id", "kept"),
    "mixing": lambda docs: queries.build_standard_mix(docs).usage(),
    "packing": lambda docs: pack_documents(
        docs, queries.get_standard_tokenizer_path(), capacity=256
    ),
    "naming": lambda docs: find_exact_duplicate_groups(
        docs, BlockNamingConfig(block_bytes=256)
    ).drop("row"),
    "phrases": lambda docs: frequent_phrases(
        docs.withColumnRenamed("source", "lang"), 2, 3
    ),
    "spelling": lambda docs: group_spelling_variants(extract_words(docs), 4, ratio=2),
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = [prose(rng, 60) for _ in range(8)]
    texts += [texts[0], *(apply_random_edits(rng, text, 2) for text in texts)]
    return documents(
        spark, [(n, text, "ab"[n % 2]) for n, text in enumerate(texts)], partitions=2
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(docs, name):
    assert collect_sorted(OPERATORS[name](fail_first_attempt(docs))) == collect_sorted(
        OPERATORS[name](docs)
    )


def test_line_dedup_retains_only_removals_in_scratch_storage(spark, docs):
    existing_dirs = list_scratch_folders(spark)
    deduped_df = remove_similar_lines(docs)
    non_empty_dirs = [
        path
        for path in list_scratch_folders(spark) - existing_dirs
        if spark.read.parquet(path).count()
    ]
    assert (
        len(non_empty_dirs) == 1
        and deduped_df.filter("size(removed_lines) > 0").count() == 9
    )


def test_cli_lists_and_runs_jobs_by_name(spark, docs, tmp_path, monkeypatch, capsys):
    def run_cli(*args: str) -> None:
        monkeypatch.setattr("sys.argv", ["kerbflow.llm", *args])
        runpy.run_module("kerbflow.llm", run_name="__main__")

    run_cli("list")
    assert len(capsys.readouterr().out.splitlines()) == 13
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    run_cli("job", "packing_plan", "--data", str(tmp_path), "--out", f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out/packing_plan").count() == docs.count()
