"""Integration tests for the five-stage corpus pipeline."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from kerbflow.storage import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, make_labels_df, prose
from tests.llm.test_packing import check_sequence_lengths
from tests.support import collect_sorted, list_scratch_folders


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    footer = prose(rng, 12)
    clean_texts = [prose(rng, 200) for _ in range(40)]
    rows = [(n, text, [None, "a", "b"][n % 3]) for n, text in enumerate(clean_texts)]
    rows += [(100 + n, junk(rng, 100), "a") for n in range(30)]
    rows += [(200 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    bodies = [prose(rng, 50) for _ in range(3)]
    rows += [
        (300, f"{bodies[0]}\n{footer}", "b"),
        (301, f"{bodies[1]}\n{footer} more", "b"),
    ]
    # Add a duplicate text, a duplicate row, a null id, and a copy differing only in line breaks.
    words = clean_texts[2].split()
    reflowed = "\n".join(" ".join(words[i : i + 50]) for i in range(0, 200, 50))
    rows += [
        (400, clean_texts[0], "a"),
        rows[1],
        (None, bodies[2], "a"),
        (401, reflowed, "a"),
    ]
    labels = [(n, 1) for n in range(30)] + [(100 + n, 0) for n in range(24)]
    make_labels_df(spark, labels, "quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    results = [
        documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    _, filtered, line_deduped, near_deduped, mixed, packed = (
        Counter(doc_id for (doc_id,) in collect_sorted(df, "doc_id")) for df in results
    )
    expected = Counter([*range(40), 300, 301, None])
    assert filtered == expected + Counter([400, 1, 401])
    assert line_deduped == expected + Counter([401]) and near_deduped == expected
    shortened = collect_sorted(results[2].filter("doc_id = 301"), "text", "n_chars")
    assert shortened == [(bodies[1], len(bodies[1]))]
    assert max(mixed.values()) == 2 and 1.4 < mixed.total() / expected.total() < 1.6
    assert packed == mixed and check_sequence_lengths(results[-1], 2048)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [None, 50, 50]),
        ("line_dedup", [None, *range(8), 50]),
        ("near_dedup", [None, 0, *range(3, 8), 50]),
        ("mix_sources", None),
        ("pack_sequences", [None, *range(8), 50, 50]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, expected):
    duplicate_text, null_id_text = (prose(random.Random(seed), 30) for seed in (2, 3))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, duplicate_text),
        (50, duplicate_text),
        (None, null_id_text),
    ]
    make_labels_df(spark, [(None, 1), (50, None)], "quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = documents(spark, rows).withColumn("n_chars", lit(None).cast("bigint"))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    per_doc_df = (
        result_df.filter("piece = 0") if name == "pack_sequences" else result_df
    )
    ids = [doc_id for (doc_id,) in collect_sorted(per_doc_df, "doc_id")]
    if name == "mix_sources":
        assert set(ids) == {None, *range(3, 8), 50}
    else:
        assert ids == expected


def test_empty_corpus_returns_no_sequences_and_cleans_up_intermediate_tables(
    spark, tmp_path
):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_labels_df(spark, [], "quality").write.parquet(str(tmp_path / "labels.parquet"))
    existing_dirs = list_scratch_folders(spark)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert len(list_scratch_folders(spark) - existing_dirs) == 1
