"""Tests for each corpus pipeline stage, using the previous stage's output as input."""

import pytest

import corpus_pipeline
from laketrail.session import write_scratch_table
from laketrail.sources.tables import read_table, table_path
from tests.helpers import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import sample_rows, with_clashing_columns


@pytest.fixture(scope="module")
def results(spark, sample_dir, few_partitions):
    tables = {
        "documents": with_clashing_columns(read_table(spark, sample_dir, "documents"))
    }
    for name, stage in corpus_pipeline.STAGES:
        tables[name] = write_scratch_table(
            stage(spark, [*tables.values()][-1], sample_dir), name
        )
    return tables


def collect_texts(docs):
    return dict(sorted(collect_rows(docs, "doc_id", "text")))


def test_all_stages_except_packing_preserve_schema(results):
    assert all(
        docs.dtypes == results["documents"].dtypes
        for name, docs in results.items()
        if name != "packing"
    )


def test_toxicity_filter_drops_most_toxic_documents_and_keeps_clean_ones(
    results, sample_dir
):
    retained = collect_texts(results["toxicity"])
    labels = sample_rows(sample_dir, "labels", "doc_id", "toxic")
    assert all(doc_id in retained for doc_id, toxic in labels if not toxic)
    assert sum(doc_id in retained for doc_id, toxic in labels if toxic) < 0.3 * sum(
        toxic for _, toxic in labels
    )


def test_line_dedup_keeps_first_occurrence(results):
    texts = collect_texts(results["toxicity"])
    deduplicated = brute_force.remove_duplicate_lines(list(texts.values()))
    expected = {
        doc_id: text
        for doc_id, (text, runs) in zip(texts, deduplicated)
        if not runs or text.strip()
    }
    assert collect_texts(results["line_dedup"]) == expected != texts


def test_near_dedup_keeps_one_document_per_cluster(results):
    texts = collect_texts(results["line_dedup"])
    clusters = brute_force.simhash_groups(
        {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    )
    assert collect_texts(results["near_dedup"]) == {
        doc_id: texts[doc_id] for doc_id in clusters.values()
    }


def test_decontamination_drops_contaminated_documents(results, sample_dir):
    texts = collect_texts(results["near_dedup"])
    reference = brute_force.contamination(
        list(texts.values()), sample_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = {
        doc_id: texts[doc_id]
        for doc_id, (*_, contaminated) in zip(texts, reference)
        if not contaminated
    }
    assert collect_texts(results["decontamination"]) == expected != texts


def test_packing_includes_all_remaining_documents(results):
    assert sorted(
        collect_rows(results["packing"].filter("piece = 0"), "doc_id")
    ) == list(zip(collect_texts(results["decontamination"])))


@pytest.mark.parametrize(
    ("rows", "packed"),
    [
        ([], []),
        (
            [(None, None), (2, None), (1, ""), (3, "word"), (3, "word")],
            [(1, 1), (3, 2)],
        ),
    ],
    ids=["empty", "nulls_and_copies"],
)
def test_handles_empty_and_minimal_tables(
    spark, frame, sample_dir, tmp_path, rows, packed
):
    docs = frame(
        "doc_id bigint, text string, lang string, n_chars bigint",
        [(*row, None, None) for row in rows],
    )
    docs.write.parquet(table_path(tmp_path, "documents"))
    for name in ("labels", "benchmark"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            table_path(tmp_path, name)
        )
    assert (
        sorted(
            collect_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "length")
        )
        == packed
    )
