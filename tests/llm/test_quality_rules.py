"""Tests for text statistics against a Python reference, and group thresholds on known outliers."""

import random
from collections import Counter

from rowfold.llm import queries
from rowfold.llm.quality_rules import QualityRules, compute_text_stats
from tests.llm.texts import (
    documents,
    make_df,
    generate_words,
    text_of,
    with_conflicting_columns,
    split_words,
)
from tests.results import collect_by_key, collect_rows, table

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def test_text_stats_match_reference_on_edge_cases(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\n\t\n \n", "a", "a a", "a a a", "a a a a"]
    texts += ["x\nx\r\nx \nx\n\u00a0\n\u00a0"]
    texts += [
        "😀#*$%&|<> é\vb\fc",
        "ab c d a bc d",
        text_of(generate_words(1, 200_000)),
    ]
    texts += ["".join(rng.choices("ab \n", k=80)) for _ in range(40)]
    stats = collect_by_key(
        compute_text_stats(
            with_conflicting_columns(documents(spark, texts), "n_words words")
        ),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        assert counts(text).items() <= stats[doc_id].items()


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    def make_text(seed, word_length):
        return " ".join(f"{seed}{i}".rjust(word_length, "w") for i in range(10, 70))

    # (language, source, typical word length, document count)
    groups = [("de", "news", 12, 30), ("de", None, 5, 12)]
    groups += [("en", "chat", 5, 120), (None, None, 5, 3)]
    rows = [
        (0, make_text(n, length), *group)
        for *group, length, count in groups
        for n in range(count)
    ]
    for n, (*group, _, _) in enumerate(groups):
        rows += [
            (10 * n + 1, make_text(0, 5), *group),
            (10 * n + 2, make_text(0, 12), *group),
        ]
    rows += [
        (41, make_text(0, 5).replace("w", "#"), "en", "chat"),
        (42, "too short", "en", "chat"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "n_words kept grp counts words fences"
    )
    result_df = QualityRules(least_group=20).judge(docs_df)

    assert result_df.filter("doc_id = 0 AND kept").count() == 165
    case_results = collect_by_key(result_df.filter("doc_id > 0"), "doc_id")
    assert {i: (row["kept"], row["scope"]) for i, row in case_results.items()} == {
        1: (False, "source"),
        2: (True, "source"),
        11: (True, "lang"),
        12: (True, "lang"),
        21: (True, "source"),
        22: (False, "source"),
        31: (True, "corpus"),
        32: (False, "corpus"),
        41: (False, "source"),
        42: (False, "source"),
    }
    assert (case_results[22]["outside"], case_results[41]["outside"]) == (
        "word_length",
        "symbols",
    )


def test_handles_input_with_no_valid_documents(spark):
    results = collect_rows(
        QualityRules().judge(
            make_df(spark, [(None, None, None, None)] * 2, DOCS_SCHEMA)
        )
    )
    assert [(row["base_failed"], row["kept"]) for row in results] == [(True, False)] * 2
    assert QualityRules().judge(make_df(spark, [], DOCS_SCHEMA)).isEmpty()


def test_query_matches_reference_stats_and_agrees_with_labels(spark, generated):
    results = collect_by_key(queries.quality_rules(spark, generated), "doc_id")
    for doc in table(generated, "documents"):
        row, expected = results[doc["doc_id"]], counts(doc["text"])
        assert expected.items() <= row.items()
        failed = row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        assert row["base_failed"] == failed and not (failed and row["kept"])
    label_matches = [
        row["kept"] == label["quality"]
        for label in table(generated, "labels")
        if not (row := results[label["doc_id"]])["base_failed"]
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches)
