"""The corpus jobs on whole tables: a small made-up corpus, and empty tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from officina.llm import queries

JOBS = [queries.document_quality, queries.near_copies, queries.benchmark_leaks, queries.secret_spans, queries.source_mix,
        queries.text_likelihood, queries.toxic_documents, queries.page_text, queries.url_verdicts]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = {"labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string", "pages": "page_id long, url string, html string"}


def prose(seed: int, n: int = 60) -> str:
    letters = random.Random(seed)
    return " ".join("".join(letters.choices("abcdefghijklmnop", k=letters.randint(3, 9))) for _ in range(n))


def write(spark, folder, documents, **tables) -> str:
    documents.write.parquet(f"{folder}/documents.parquet")
    for name, schema in TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("nothing"), spark.createDataFrame([], DOCUMENTS))


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, nothing, job):
    assert job(spark, nothing).collect() == []


# Made-up documents: nulls, an exact and a near copy, a benchmark item within a text, a credential, too short a text.
ITEM = "How many of the nineteen yellow boats left the old harbour before the storm came in"
CLEAN = {i: prose(i) for i in range(10, 30)}
SECRET = prose(2) + ' password = "Zx81qPw2Lk77"'
LONG = prose(3, 40_000)
CORPUS = {1: None, 2: SECRET, 3: LONG, 4: CLEAN[10], 5: prose(5) + " " + ITEM + " " + prose(6), 6: "too short", 7: "", **CLEAN}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = [(i, t, None, None if i % 3 == 0 else f"s{i % 3}", None if t is None else len(t)) for i, t in CORPUS.items()]
    # The last document lies in the table twice, and two columns are named like results.
    documents = spark.createDataFrame([*rows, rows[-1]], DOCUMENTS).withColumns({"kept": F.lit("mine"), "n_words": F.lit("mine")})
    return write(spark, tmp_path_factory.mktemp("corpus"), documents, benchmark=[(1, ITEM), (2, None)],
                 labels=[(10, None, None), (11, 1, 0)], pages=[(1, None, None), (1, None, None), (2, "", "")])


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_row_gets_a_result(spark, corpus, job):
    got = job(spark, corpus).collect()
    if job is queries.benchmark_leaks:
        assert [(r.doc_id, r.item_id) for r in got] == [(5, 1)]
    elif job in (queries.page_text, queries.url_verdicts):
        assert sorted(r.page_id for r in got) == [1, 1, 2]
    else:
        assert {r.doc_id for r in got} == set(CORPUS)
        assert len(got) == len(CORPUS) + (job is not queries.text_likelihood)  # there, rows of one id are one document


def test_pipeline_drops_what_each_stage_is_for(spark, corpus):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, corpus).collect()}
    assert set(got) == {2, 3, 4, *CLEAN} - {10}  # 4 and 10 are copies
    assert {i: got[i].text for i in got if i > 2} == {i: CORPUS[i] for i in got if i > 2}
    assert "Zx81" not in got[2].text and got[2].text.startswith(prose(2)) and got[2].n_chars == len(got[2].text)
    assert {(r["kept"], r["n_words"]) for r in got.values()} == {("mine", "mine")}
    size = sum(len(r.text.split()) for r in got.values())
    assert size < sum(r.taken for r in got.values()) <= 1.5 * size + 3
