import random

import pytest
from pyspark.sql import functions as F

from roadledger.catalog import get_reference_sql
from roadledger.llm import jobs
from roadledger.llm.__main__ import main
from tests.llm.corpus import EDGE_CASE_TEXTS, random_prose, write_corpus
from tests.support.plain_sql import assert_matches_sql


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    """Write a synthetic corpus of texts and chat turns with nulls, ties and duplicate rows."""
    rng = random.Random(1)
    items = [random_prose(rng, count) for count in (3, 12, 13, 14, 40) * 3]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_prose(rng, n * 9)} {'. '.join(rng.sample(items, 3)).title()[n:]}"
            for n in range(60)
        ),
    ]
    choices = (
        [None, 1, 2, 3],
        [None, 0, 1, 2],
        [None, "user", "assistant"],
        [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]\\"],
    )
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=enumerate(texts),
        benchmark=[
            *enumerate([*items, *EDGE_CASE_TEXTS]),
            (None, items[0]),
            (2, items[2]),
        ],
        conversations=[tuple(map(rng.choice, choices)) for _ in range(150)] * 2,
    )


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_benchmark_overlap_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.benchmark_overlap(spark, data_dir),
        get_reference_sql(jobs.benchmark_overlap),
        data_dir,
    )


def test_chat_digests_match_reference_sql(spark, data_dir):
    digests = jobs.chat_digests(
        jobs.read_corpus_table(spark, data_dir, "conversations")
    )
    assert_matches_sql(
        digests.drop("formatted_chars"), get_reference_sql(jobs.chat_digests), data_dir
    )
    assert digests.where(F.col("formatted_chars") <= F.col("loss_chars")).isEmpty()


@pytest.mark.parametrize("name", jobs.JOBS)
def test_empty_input_returns_no_rows(spark, empty_corpus, name):
    assert jobs.JOBS[name](spark, empty_corpus).collect() == []


def test_cli_writes_token_files_and_job_results(spark, odd_corpus, tmp_path):
    main(["token_files", "--input-dir", odd_corpus, "--output-dir", str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path / "results" / "token_files")).count()
        == len(EDGE_CASE_TEXTS) + 60
    )
    assert list((tmp_path / "tokens").glob("*.planes"))


@pytest.mark.parametrize(
    "job",
    [jobs.texts_without_boilerplate, jobs.document_shards],
    ids=lambda job: job.__name__,
)
def test_native_operators_do_not_serialize_python_functions(
    spark, odd_corpus, monkeypatch, job
):
    monkeypatch.setattr(
        "pyspark.serializers.CloudPickleSerializer.dumps",
        lambda *_: pytest.fail("Python was sent"),
    )
    assert job(spark, odd_corpus).collect()
