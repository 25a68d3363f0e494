"""Test the corpus pipeline end to end on a corpus seeded with one test case per stage."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.plain import documents, edge_case_documents, generate_text
from tests.support import assert_rows, collect_rows
from tillhouse.llm.corpus import read_table, materialise, tokenizer_path
from tillhouse.llm.queries import BYTE_TOKENIZER

FOOTER = "This footer stands under very many pages, since 2024."
CLEAN_DOC_IDS = range(100, 140)
TOO_SHORT, COPY, REFLOWED, NEAR_FOOTER = range(200, 204)


@pytest.fixture(scope="module")
def results(spark, small) -> list:
    """Return the seeded corpus followed by the output of each successive stage."""
    rows = edge_case_documents(3_000) + [
        (doc_id, f"{generate_text(doc_id, 200)}\n{FOOTER}") for doc_id in CLEAN_DOC_IDS
    ]
    rows += [
        (TOO_SHORT, generate_text(7, 20)),
        (COPY, generate_text(100, 200)),
        (REFLOWED, generate_text(101, 200, 17)),
    ]
    rows += [(NEAR_FOOTER, f"{generate_text(8, 200)}\n{FOOTER.replace('4', '5')}")]
    stage_dfs = [
        documents(
            spark, rows, "kept", "topic", "line", "node", "token_ids"
        ).withColumns(
            {
                "lang": F.when(F.col("doc_id") > 110, "en"),
                "source": F.when(F.col("doc_id") % 5 > 0, "web"),
                "n_chars": F.lit(None).cast("long"),
            }
        )
    ]
    for _, apply_stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(apply_stage(spark, stage_dfs[-1], small)))
    return stage_dfs


def collect_texts_by_id(df) -> dict:
    return dict(collect_rows(df.select("doc_id", "text")))


def test_all_stages_except_last_preserve_schema(results):
    assert all(df.dtypes == results[0].dtypes for df in results[1:-1])


def test_each_stage_drops_only_its_seeded_document(results):
    seeded_ids = [
        {doc_id for doc_id in collect_texts_by_id(df) if 100 <= (doc_id or 0) < 300}
        for df in results[:4]
    ]
    assert [before - after for before, after in zip(seeded_ids, seeded_ids[1:])] == [
        {TOO_SHORT},
        {COPY},
        {REFLOWED},
    ]


def test_deduplicates_lines_and_updates_n_chars(results):
    cleaned = collect_texts_by_id(results[2])
    assert [doc_id for doc_id, text in cleaned.items() if "footer" in text] == [
        CLEAN_DOC_IDS[0]
    ]
    assert cleaned[NEAR_FOOTER] == generate_text(8, 200)
    assert results[2].filter("n_chars IS DISTINCT FROM length(text)").isEmpty()


def test_encodes_only_sampled_documents(results):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(BYTE_TOKENIZER)))
    sampled = collect_rows(results[4].select("doc_id", "text"))
    assert 0 < len(sampled) < results[3].count()
    assert_rows(
        results[5].select("doc_id", "token_ids", "decodes_exactly"),
        [(doc_id, tokenizer.encode(text).ids, True) for doc_id, text in sampled],
    )


def test_empty_corpus(spark, small, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_sample_corpus(spark, small):
    encoded = collect_rows(
        corpus_pipeline.run(spark, small).select("doc_id", "decodes_exactly")
    )
    assert 80 < len(set(encoded)) == len(encoded) < 170 and all(
        exact for _, exact in encoded
    )
