"""Tests that each pipeline stage drops only the documents it targets. The documents and toxic term are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from adtally.workspace import stored
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import values

ITEM = generate_text(999, 30)
CLEAN = range(200)
TOXIC = range(200, 240)
JUNK = range(240, 262)
COPIES = range(262, 266)
LEAKS = range(266, 268)
TEXTS = [
    *(generate_text(doc_id, 80) for doc_id in CLEAN[:-1]),
    generate_text(0, 50_000, 10**5),
    *(f"{generate_text(doc_id, 80)} blorg" for doc_id in TOXIC),
    *(generate_text(doc_id, 80).replace(" ", "### ") for doc_id in JUNK[:-2]),
    None,
    "",
    *(generate_text(doc_id % 2, 80) + " more" * (doc_id % 3) for doc_id in COPIES),
    *(
        f"{generate_text(doc_id, 60)} {ITEM} {generate_text(-doc_id - 1000, 60)}"
        for doc_id in LEAKS
    ),
]
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "kept",
    "document",
    "leaks",
    "stratum",
    "node",
    "row",
    "n_words",
)


@pytest.fixture
def data_dir(tmp_path):
    labeled_ids = [doc_id for doc_id in range(len(TEXTS)) if doc_id % 4]
    labels = {
        "quality": [int(i not in JUNK) for i in labeled_ids],
        "toxic": [int(i in TOXIC) for i in labeled_ids],
    }
    pq.write_table(
        pa.table({"doc_id": labeled_ids, **labels}), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return tmp_path


def test_each_stage_filters_previous_stage_output(spark, data_dir):
    nulls_df = documents(
        spark, [generate_text(5000, 80)], doc_id=[None], lang=[None], source=[None]
    )
    docs_df = with_conflicting_columns(
        documents(spark, TEXTS).union(nulls_df).union(documents(spark, TEXTS[:1])),
        *CONFLICTING_COLUMNS,
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = [None, 0, *range(len(TEXTS))]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, (TOXIC, JUNK, [0, *COPIES], LEAKS), strict=True
    ):
        docs_df = stored(stage(spark, docs_df, str(data_dir)))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert (docs_df.dtypes, values(docs_df, "doc_id")) == (
            expected_dtypes,
            expected_ids,
        ), name
    assert values(pack(spark, docs_df, str(data_dir)).where("start = 0"), "doc_id") == [
        None,
        *CLEAN,
    ]


def test_pipeline_handles_empty_corpus(spark, data_dir):
    pq.write_table(documents(spark, []).toArrow(), data_dir / "documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(data_dir))
    assert packed_df.collect() == [] and {"doc_id", "sequence_id", "ids"} < set(
        packed_df.columns
    )
