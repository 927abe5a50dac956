"""Tests that each filter stage applies and the remainder is packed. Injected texts are synthetic."""

import corpus_pipeline
from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.support import to_sorted_pandas, get_sample_data_dir
from weekahead.llm.queries import read_corpus_table
from weekahead.sources.storage import materialize

DATA_DIR = get_sample_data_dir("sf0.01")


def load_labelled_documents(spark):
    docs, labels = (
        read_corpus_table(spark, DATA_DIR, name) for name in ("documents", "labels")
    )
    return to_sorted_pandas(docs.join(labels, "doc_id", "left"), "doc_id")


def test_pipeline_packs_clean_documents_once_and_drops_most_others(spark):
    docs = load_labelled_documents(spark)
    packed = to_sorted_pandas(corpus_pipeline.run(spark, DATA_DIR), "doc_id")
    is_packed = docs["doc_id"].isin(packed["doc_id"])
    assert (
        is_packed[docs["quality"] == 0].mean() < 0.05
        and is_packed[docs["toxic"] == 1].mean() < 0.15
    )
    assert is_packed[(docs["quality"] == 1) & (docs["toxic"] == 0)].mean() > 0.85
    assert docs["text"][is_packed].is_unique
    by_document = packed.groupby("doc_id")
    assert by_document["length"].sum().equals(by_document["doc_tokens"].first())
    assert packed["token_ids"].map(len).equals(4 * packed["length"])


def test_each_stage_drops_expected_edge_case_rows(spark):
    clean_docs = load_labelled_documents(spark).query(
        "quality == 1 and toxic == 0 and n_chars > 1000"
    )
    first, second, third, *others = clean_docs["text"].drop_duplicates()
    rows = [
        (1, first),
        (1, first),
        (2, first + " End."),
        (5, None),
        (6, ""),
        (None, third),
    ]
    rows += [
        (3, second + " You stupid idiot, you moron."),
        (4, " ### ".join(third.split())),
    ]
    rows += [(7, "\n".join(others))]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "score kept toxic quality length"
    )
    input_columns, doc_ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, DATA_DIR))
        doc_ids_by_stage.append({row.doc_id for row in docs.select("doc_id").collect()})
    assert doc_ids_by_stage == [
        {1, 2, 3, 7, None},
        {1, 2, 7, None},
        {1, 7, None},
        {1, 7, None},
    ]
    assert docs.where("doc_id = 1 AND start = 0").count() == 1


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, DATA_DIR, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
