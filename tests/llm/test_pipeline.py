"""Test the corpus pipeline on synthetic documents designed to exercise each stage."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tillbook.llm.secret_scan import REDACTED

SCHEMAS = {
    "documents": dict(
        doc_id="int64",
        text="string",
        lang="string",
        source="string",
        n_chars="int64",
        row="string",
    ),
    "labels": dict(doc_id="int64", quality="int32"),
    "benchmark": dict(item_id="int64", text="string"),
}


def write_corpus(data_dir, **tables):
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, values)) for values in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_affects_only_targeted_rows(spark, tmp_path, byte_bpe, monkeypatch):
    clean = {i: prose(i) for i in range(30)}
    low_quality = {100 + i: prose(100 + i).replace(" ", "### ") for i in range(15)}
    benchmark_item = prose(500, 30)
    secret = hashlib.sha1(b"made up").hexdigest()
    injected = {
        200: None,
        201: clean[3].replace(" ", "  ", 1),
        202: f"{prose(202)} {benchmark_item}",
        203: f'{prose(203)} token = "{secret}" {prose(204)}',
    }
    texts = clean | low_quality | injected
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, None, text and len(text), "x")
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality],
        benchmark=[(0, benchmark_item)],
    )
    inputs = []

    def capture_input(stage):
        def wrapper(session, docs, sf_dir):
            assert docs.columns == list(SCHEMAS["documents"])
            inputs.append({row.doc_id: row for row in docs.collect()})
            return stage(session, docs, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, data_dir).collect()

    dropped_ids = [
        before.keys() - after.keys() for before, after in zip(inputs, inputs[1:])
    ]
    assert dropped_ids == [{*low_quality, 200}, {201}, {202}, set()]
    expected_texts = clean | {203: injected[203].replace(secret, REDACTED)}
    assert {
        doc_id: (row.text, row.n_chars, row.row) for doc_id, row in inputs[-1].items()
    } == {doc_id: (text, len(text), "x") for doc_id, text in expected_texts.items()}
    tokenizer = Tokenizer.from_file(byte_bpe)
    assert {piece.doc_id: piece.ids_crc32 for piece in pieces} == {
        doc_id: zlib.crc32(np.array([*tokenizer.encode(text).ids, 2], "<u4"))
        for doc_id, text in expected_texts.items()
    }


def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0),
        prose(0),
        prose(1, 20_000),
        prose(2).replace(" ", "### "),
    ]
    ids = [*[None] * len(EDGE_CASE_TEXTS), 1, 1, 2, 3]
    data_dir = write_corpus(
        tmp_path, labels=[(1, 1), (2, 1), (3, 0)], benchmark=[(None, prose(0))]
    )
    docs = documents(spark, texts, ids, clashing=True).withColumns(
        {"n_chars": F.lit(None).cast("long"), "document": F.lit(0)}
    )
    *filtered_dfs, pieces_df = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    ids_by_stage = [
        sorted(row.doc_id for row in df.collect() if row.doc_id) for df in filtered_dfs
    ]
    assert ids_by_stage == [[1, 1, 2], [1, 2, 3], [2, 3], [1, 1, 2, 3]]
    assert pieces_df.filter("piece = 0").count() == len(texts)


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
