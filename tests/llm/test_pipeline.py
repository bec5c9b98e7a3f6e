"""Tests that each stage removes exactly the documents injected for it. Abusive text is synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_rows

CLEAN_DOC_IDS = range(120)


@pytest.fixture(scope="module")
def planted_corpus(tmp_path_factory) -> str:
    rng = random.Random(0)
    item_text = generate_text(rng, 25)
    clean = [generate_text(rng, rng.randint(40, 300)) for _ in CLEAN_DOC_IDS]
    toxic = [
        f"{generate_text(rng, 30)} stupid idiot {generate_text(rng, 30)} loser"
        for _ in range(60)
    ]
    low_quality = [generate_text(rng, 80).replace(" ", "### ") for _ in range(60)]
    duplicates = [clean[0], clean[1].replace(" ", "  ", 1).capitalize()]
    contaminated = [
        f"{generate_text(rng, 90)} {' '.join(item_text.split()[5:15])} {generate_text(rng, 9)}"
    ]
    texts = clean + toxic + low_quality + duplicates + contaminated
    labels = [
        (n, int(texts[n] not in low_quality), int(texts[n] in toxic))
        for n in range(240)
        if n % 4
    ]
    output_dir = tmp_path_factory.mktemp("planted")
    return write_corpus(
        output_dir,
        documents=enumerate(texts),
        labels=labels,
        benchmark=[(1, item_text)],
    )


def test_packs_exactly_the_clean_documents(spark, planted_corpus):
    packed_df = corpus_pipeline.run(spark, planted_corpus)
    assert_rows_equal(
        packed_df.select("doc_id"), [(doc_id,) for doc_id in CLEAN_DOC_IDS]
    )
    assert packed_df.filter(
        "length(ids) != 4 * length OR offset + length > 2048"
    ).isEmpty()


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert_rows_equal(corpus_pipeline.run(spark, empty_corpus), [])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, planted_corpus, name, stage):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    result_df = stage(spark, docs_df, planted_corpus)
    if name == "packing":
        assert_rows_equal(
            result_df.filter("piece = 0").select("doc_id"),
            collect_rows(docs_df.select("doc_id")),
        )
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert set() < set(collect_rows(result_df)) <= set(collect_rows(docs_df))
