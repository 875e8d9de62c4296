"""Tests for line deduplication against a brute-force comparison of each position with all earlier ones."""

import random

from laketrail.llm.line_dedup import drop_repeated_lines, find_repeated_lines
from laketrail.llm.queries import repeated_lines
from tests.helpers import assert_rows
from tests.llm.brute_force import remove_duplicate_lines
from tests.llm.corpora import sample_rows, with_clashing_columns


def assert_matches_brute_force(df, rows, min_chars=0):
    ids, texts = zip(*sorted(rows))
    lines = {doc_id: (text or "").split("\n") for doc_id, text in rows}
    actual = df.orderBy("doc_id").collect()
    assert [row.doc_id for row in actual] == list(ids)
    assert [
        (row.text, [run[:2] for run in row.runs]) for row in actual
    ] == remove_duplicate_lines(texts, min_chars)
    for row in actual:
        assert row.n_removed == len(
            {
                start + offset
                for start, length, *_ in row.runs
                for offset in range(length)
            }
        )
        for start, length, source_id, source_line in row.runs:
            assert (source_id, source_line) < (row.doc_id, start)
            assert (
                lines[source_id][source_line:][:length]
                == lines[row.doc_id][start:][:length]
            )


def test_random_documents_with_few_distinct_lines_match_brute_force(
    documents, any_size
):
    rng = random.Random(1)
    common_lines = ["", "a", "bb", "a long line"]
    texts = [
        "\n".join(
            rng.choice(common_lines) if rng.random() < 0.9 else str(rng.random())
            for _ in range(rng.randrange(16))
        )
        for _ in range(40)
    ]
    texts += [texts[3], f"{texts[5]}\n{texts[6]}", "\n".join("xy" * 19), None]
    rows = [(i * 7 % 47, text) for i, text in enumerate(texts)]
    assert_matches_brute_force(
        find_repeated_lines(documents(rows), min_chars=5), rows, 5
    )


def test_preserves_other_columns_for_edge_case_rows(frame):
    notice, long_line = "n" * 50, "h" * 3_000_000
    rows = [
        (None, f"{notice}\nno id"),
        (1, f"{notice}\n}}"),
        (1, f"{notice}\n}}"),
        (2, f"é\n{notice}\n}}\nz\n}}"),
    ]
    rows += [
        (3, f"{notice}\n "),
        (4, None),
        (5, ""),
        (6, ""),
        (7, long_line),
        (8, f"{long_line}\nown"),
    ]
    docs = with_clashing_columns(
        frame(
            "doc_id bigint, text string, n_chars bigint", [(*row, -1) for row in rows]
        )
    )
    deduplicated = drop_repeated_lines(docs)
    assert deduplicated.dtypes == docs.dtypes
    unchanged_rows = [(*row, -1) for row in rows if row[0] in (1, 4, 5, 6, 7)]
    expected = [*unchanged_rows, (None, "no id", 5), (2, "é\nz", 3), (8, "own", 3)]
    assert_rows(
        deduplicated.select("doc_id", "text", "n_chars", "runs"),
        [(*row, "own runs") for row in expected],
    )


def test_keeps_only_first_occurrence_of_frequent_short_line(documents):
    footer = "f" * 30
    rows = [
        (doc_id, f"title {doc_id}\n\nbody {doc_id}\n \nend {doc_id}\n{footer}")
        for doc_id in range(300)
    ]
    expected = [
        rows[0],
        *((doc_id, text.removesuffix(f"\n{footer}")) for doc_id, text in rows[1:]),
    ]
    assert_rows(drop_repeated_lines(documents(rows)).select("doc_id", "text"), expected)


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_matches_brute_force(repeated_lines(spark, sample_dir), rows)
