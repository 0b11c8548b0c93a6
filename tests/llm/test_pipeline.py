import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from roadledger.llm import jobs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    random_prose,
    with_clashing_columns,
    words,
    write_corpus,
)

FOOTER = "all rights are reserved by the makers"


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic corpus covering every stage; return its path and each retained document's expected text."""
    rng = random.Random(1)
    clean_texts = {n: random_prose(rng, 150) for n in range(100)}
    benchmark_text = random_prose(rng, 30)
    texts = {**clean_texts, **{n: f"{clean_texts[n]}\n{FOOTER}" for n in range(10, 30)}}
    texts |= {n: "!!! ".join(words(rng, 150)).upper() for n in range(100, 160)}
    texts |= {
        200: clean_texts[1],
        201: clean_texts[2].replace(" ", " new ", 1),
        202: f"{random_prose(rng, 100)} {benchmark_text}",
    }
    texts |= dict.fromkeys(range(300, 310), clean_texts[3])
    labels = [(n, int(n < 100), 0) for n in range(0, 160, 2)]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=rows,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    return corpus_dir, {**clean_texts, 10: texts[10]}


def test_pipeline_removes_injected_defects_and_keeps_clean_documents(
    spark, planted, piece_model
):
    corpus_dir, expected = planted
    processor = SentencePieceProcessor(model_file=str(piece_model))
    assert {
        row.doc_id: processor.decode(row.ids)
        for row in corpus_pipeline.run(spark, corpus_dir).collect()
    } == expected


@pytest.mark.parametrize(("name", "function"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_schema(
    spark, planted, tmp_path, name, function
):
    rows = [
        (n, text, None, None, None if text is None else len(text))
        for n, text in enumerate(EDGE_CASE_TEXTS, 1000)
    ]
    edge_case_dir = write_corpus(
        tmp_path, documents=[*rows, *rows, (None, None), (None, "a", None, None, 1)]
    )
    docs_df = jobs.read_corpus_table(spark, planted[0], "documents").union(
        jobs.read_corpus_table(spark, edge_case_dir, "documents")
    )
    docs_df = with_clashing_columns(docs_df).selectExpr(
        "*", "'own' AS score", "'own' AS dropped_lines"
    )
    result_df = function(spark, docs_df, planted[0])
    assert result_df.dtypes == docs_df.dtypes
    assert_passed_through(result_df)
    for row in result_df.collect():
        assert (row.score, row.dropped_lines) == ("own", "own")
        assert row.n_chars == (None if row.text is None else len(row.text))


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
