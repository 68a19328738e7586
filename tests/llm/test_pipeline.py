import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import TextGenerator, documents, with_edge_case_rows

# A synthetic stand-in for a toxic word.
TOXIC_WORD = "zwixq"
TOXIC_DOC_IDS = range(100, 120)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    generator = TextGenerator(14)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = generator.text(30)
    texts = {doc_id: " ".join(generator.sentences(20)) for doc_id in range(120)}
    texts |= {doc_id: f"{texts[doc_id]} You {TOXIC_WORD}." for doc_id in TOXIC_DOC_IDS}
    texts |= {
        200: texts[1],
        201: generator.reworded(texts[2], 1),
        202: f"{generator.text(50)} {generator.misspelled(benchmark_text, 1)}",
    }
    texts |= {203: "", 204: None, 205: generator.text(40_000)}
    documents(spark, with_edge_case_rows(texts)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labelled_ids = list(range(0, 115))
    labels = pa.table(
        {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id in TOXIC_DOC_IDS) for doc_id in labelled_ids],
        }
    )
    pq.write_table(labels, data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tables, monkeypatch):
    stage_inputs = {}

    def capture_input(name, stage):
        return name, lambda spark, docs_df, data_dir: stage(
            spark, stage_inputs.setdefault(name, docs_df), data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [capture_input(*stage) for stage in corpus_pipeline.STAGES],
    )
    pieces_df = corpus_pipeline.run(spark, tables)
    stage_rows = [docs_df.collect() for docs_df in stage_inputs.values()]
    doc_ids = [{row.doc_id for row in rows} for rows in stage_rows]
    assert [before - after for before, after in zip(doc_ids, doc_ids[1:])] == [
        {None, *TOXIC_DOC_IDS},
        {1, 203},
        {201},
        {202},
    ]
    assert all(
        docs_df.schema == stage_inputs["toxicity"].schema
        for docs_df in stage_inputs.values()
    )
    assert set(stage_rows[-1]) <= set(stage_rows[0]) and len(stage_rows[-1]) == len(
        doc_ids[-1]
    )
    assert {row.doc_id for row in pieces_df.collect()} == doc_ids[-1]


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (1, None), (None, "ba"), (2, "do"), (2, "do")]],
    ids=["empty", "odd"],
)
def test_each_stage_handles_edge_case_input_in_isolation(spark, tables, stage, rows):
    result_df = stage(spark, documents(spark, rows), tables)
    assert sorted(row.doc_id for row in result_df.collect()) == ([1, 2] if rows else [])
