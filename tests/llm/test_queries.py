"""Test the pipeline, and compare the named corpus queries with reference SQL on typical, edge-case and empty tables."""

import math

import pytest
from smeltery.llm import duckdb_sql, queries, stages
from smeltery.llm.__main__ import main
from smeltery.llm.tables import read_corpus
from tests.llm.support import assert_matches_sql, generate_text, write_corpus
from tests.support import run_queries_concurrently

REFERENCE_SQL_BY_QUERY = {
    queries.near_duplicate_components: duckdb_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.quality_verdicts: duckdb_sql.QUALITY_VERDICTS,
    queries.nearest_embeddings: duckdb_sql.NEAREST_EMBEDDINGS,
    queries.archived_pages: duckdb_sql.ARCHIVED_PAGES,
}
QUERIES_WITHOUT_SQL = [
    queries.toxicity_scores,
    queries.dropout_encodings,
    queries.ppm_scores,
    queries.document_languages,
]

CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 90, lang), lang)
    for doc_id, lang in enumerate(["en", "de", "es"] * 10)
]
CLEAN_DOCS += [(30, generate_text(30, 30_000), "en"), (31, generate_text(31, 60), None)]
LOW_QUALITY_DOCS = [
    (40, None, "en"),
    (41, "", None),
    (42, "too short", "en"),
    (43, generate_text(43, 90).upper(), "en"),
]
MIXED_LANGUAGE_DOCS = [
    (50, " ".join(generate_text(50, 30, lang) for lang in ("en", "de", "es")), None)
]
DUPLICATE_DOCS = [
    (60, generate_text(0, 90), "en"),
    (61, generate_text(1, 88, "de"), "de"),
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    vectors = [
        [0.5, -0.0001],
        [0.5, -0.0001],
        None,
        [1.0, None],
        [math.nan, 0.0],
        [math.inf, 1.0],
        [0.0, 0.0],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=CLEAN_DOCS + LOW_QUALITY_DOCS + MIXED_LANGUAGE_DOCS + DUPLICATE_DOCS,
        labels=[(0, 1, 0), (1, None, 1), (40, 0, None), (43, 0, 0)],
        embeddings=[(50 * i, vector) for i, vector in enumerate(vectors * 2)],
        pages=[
            (1, None, None),
            (2, "u", ""),
            *((i, "u", "ü" * (498 + i % 3)) for i in range(3, 12)),
        ],
    )


@pytest.mark.parametrize("tables", ["sample", "odd_corpus"])
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir)


def test_cli_writes_job_result_to_parquet(spark, odd_corpus, tmp_path):
    main(["quality_verdicts", odd_corpus, str(tmp_path / "result")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        duckdb_sql.QUALITY_VERDICTS,
        odd_corpus,
    )


def test_scoring_queries_return_one_row_per_document(spark, odd_corpus):
    for future in run_queries_concurrently(
        spark, odd_corpus, QUERIES_WITHOUT_SQL
    ).values():
        assert sorted(future.result()["doc_id"].to_pylist()) == [
            row[0]
            for row in CLEAN_DOCS
            + LOW_QUALITY_DOCS
            + MIXED_LANGUAGE_DOCS
            + DUPLICATE_DOCS
        ]


def test_downstream_stages_handle_unfiltered_null_and_empty_texts(spark, odd_corpus):
    docs_df = read_corpus(spark, odd_corpus, "documents").filter(
        "doc_id IN (0, 40, 41)"
    )
    assert [
        row.doc_id
        for row in stages.keep_known_languages(spark, docs_df, odd_corpus).collect()
    ] == [0]
    assert (
        stages.keep_known_languages(
            spark, docs_df.filter("doc_id > 0"), odd_corpus
        ).count()
        == 2
    )
    packed_df = stages.pack_sequences(spark, docs_df.filter("doc_id > 0"), odd_corpus)
    assert [row.n_tokens for row in packed_df.collect()] == [1, 1]
