"""End-to-end tests for the corpus pipeline, with documents that trigger each stage."""

import pytest

import corpus_pipeline
from rowfold.workspace import materialize
from tests.llm.texts import (
    make_df,
    generate_words,
    replaced,
    text_of,
    with_conflicting_columns,
)
from tests.results import assert_same_rows, collect_by_key, collect_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LOW_QUALITY_IDS = range(0, 60, 3)
COPY = 101
NEAR_COPY = 106
LEAK = 102
SECRET = 103
LONG = 104
NO_TEXT = 105


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    benchmark_item = generate_words(500, 25)
    # The low-quality text and the credential are synthetic test data.
    texts = {
        n: ("!! " if n in LOW_QUALITY_IDS else " ").join(generate_words(n, 80))
        for n in range(60)
    } | {
        COPY: text_of(generate_words(1, 80)),
        LEAK: text_of(generate_words(LEAK, 50), replaced(benchmark_item, 9, 15)),
        SECRET: text_of(generate_words(SECRET, 80), ["password=q7Zp0Kx3VbN9"]),
        LONG: text_of(generate_words(LONG, 20_000)),
        NEAR_COPY: text_of(replaced(generate_words(LONG, 20_000), 5, 900, 7000)),
        NO_TEXT: None,
    }
    rows = [
        (n, text, None, ("a", "b", None, "b")[n % 4], None) for n, text in texts.items()
    ]
    labels = [(n, int(n not in LOW_QUALITY_IDS and n != NO_TEXT)) for n in texts]
    tables = {
        "documents": with_conflicting_columns(
            make_df(spark, rows + rows[:3], DOCS_SCHEMA), "score seed size doc"
        ),
        "labels": make_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": make_df(
            spark, [(0, text_of(benchmark_item))], "item_id bigint, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder), name))
    assert [result.schema for result in results[1:5]] == [results[0].schema] * 4

    ids = [{row["doc_id"] for row in collect_rows(result)} for result in results[:5]]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [
        {*LOW_QUALITY_IDS, NO_TEXT},
        {COPY, NEAR_COPY},
        {LEAK},
        set(),
    ]

    before = collect_by_key(results[3], "doc_id")
    after = collect_by_key(results[4], "doc_id")
    redacted = text_of(generate_words(SECRET, 80), ["[SECRET]"])
    assert after == before | {
        SECRET: before[SECRET] | {"text": redacted, "n_chars": len(redacted)}
    }

    mixed_rows = collect_rows(results[5])
    assert all(after[row["doc_id"]].items() < row.items() for row in mixed_rows)
    assert {row["epoch"] for row in mixed_rows} == {1, 2}
    upsampled_ids = [doc_id for doc_id, row in after.items() if row["source"] != "a"]
    assert sorted(r["doc_id"] for r in mixed_rows if r["source"] != "a") == sorted(
        upsampled_ids * 2
    )
    assert_same_rows(collect_rows(corpus_pipeline.run(spark, folder)), mixed_rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_input_and_all_null_rows(spark, folder, name, stage):
    assert stage(spark, make_df(spark, [], DOCS_SCHEMA), folder).isEmpty()
    row_count = stage(
        spark, make_df(spark, [(None,) * 5] * 2, DOCS_SCHEMA), folder
    ).count()
    assert row_count == {"simhash_dedup": 1, "source_mix": 0}.get(name, 2)
