from sprintloom.llm.passage_dedup import remove_repeated_passages
from sprintloom.llm.queries import repeated_passages
from tests.llm.corpora import (
    reference_duplicate_clusters,
    make_documents_df,
    replace_words,
    generate_text,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows

PARAGRAPH = generate_text(1, 90)
PASSAGE = generate_text(2, 50)
SHORT = generate_text(3, 49)
OWN = generate_text(4, 60)
LONG = generate_text(5, 100_000)
# Input columns followed by the expected clean_text, or None if the text is unchanged.
CASES = [
    (1, f"one\n{PARAGRAPH}\nbefore {PASSAGE} after\n{SHORT}", None),
    # The edit leaves no exact 50-word match, so only near-duplicate detection catches this paragraph.
    (2, f"two\n{replace_words(PARAGRAPH, 45)}\nend 😀", "two\nend 😀"),
    (3, f"😀 {OWN} {PASSAGE.upper()} rest\nnext", f"😀 {OWN} rest\nnext"),
    (4, f"four\n{SHORT}", None),
    (5, PASSAGE.replace(" ", "\n") + " tail", "tail"),
    (6, f" {PASSAGE}\n", ""),
    (6, f" {PASSAGE}\n", ""),
    (7, f"{generate_text(7, 60)}\n{generate_text(7, 60)}", None),
    (None, f"{LONG} {PASSAGE}", LONG),
    (8, "", None),
    (9, None, None),
]


def reference_remaining_words(texts):
    lines = {
        (doc_id, n): line
        for doc_id, text in texts.items()
        for n, line in enumerate(text.split("\n"))
    }
    canonical_line_keys = reference_duplicate_clusters(
        {
            line_key: line
            for line_key, line in lines.items()
            if len(split_words(line)) >= 50
        },
        5,
        80,
    )
    first_doc_by_window, remaining_words = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, keep_mask = split_words(text), []
        for n, line in enumerate(text.split("\n")):
            keep_mask += [
                canonical_line_keys.get((doc_id, n), (doc_id,))[0] == doc_id
            ] * len(split_words(line))
        for start in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(
                    " ".join(words[start : start + 50]), doc_id
                )
                != doc_id
            ):
                keep_mask[start : start + 50] = [False] * 50
        remaining_words[doc_id] = [word for word, keep in zip(words, keep_mask) if keep]
    return remaining_words


def test_keeps_near_and_exact_duplicate_passages_only_in_first_document(
    spark, without_broadcasts
):
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, (case[:2] for case in CASES))
    )
    rows = collect_sorted_rows(
        cleaned_df, "doc_id", "text", "clean_text", "n_chars_removed", "removed_spans"
    )
    assert [row[:3] for row in rows] == sort_rows(
        (doc_id, text, text if expected_text is None else expected_text)
        for doc_id, text, expected_text in CASES
    )
    for _, text, clean_text, n_removed, spans in rows:
        for start, stop in reversed(spans):
            text, n_removed = text[:start] + text[stop:], n_removed - (stop - start)
        assert (text, n_removed) == (clean_text, 0)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_reference(spark, tiny_dir):
    texts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{tiny_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    rows = repeated_passages(spark, tiny_dir).collect()
    assert {
        row.doc_id: split_words(row.text) for row in rows
    } == reference_remaining_words(texts)
    assert all(
        (row.text == texts[row.doc_id]) == (row.n_chars_removed == 0) for row in rows
    )
    assert any(row.n_chars_removed for row in rows)
