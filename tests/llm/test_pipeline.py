"""End-to-end tests for the corpus pipeline and predefined queries. The email address in the corpus is synthetic."""

import pytest

import corpus_pipeline
from tapewise.llm import bpe, queries
from tapewise.plans.lineage import materialize
from tests.helpers import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_dataframe,
    generate_text,
    tokenizer_file,
    with_conflicting_columns,
    write_corpus,
)

QUERY_COLUMNS = {
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.personal_data_spans: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string",
    queries.quality_rule_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,source:string",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.embedding_groups: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    corpus_pipeline.run: "doc_id:bigint,lang:string,source:string,token_ids:array<int>,n_tokens:bigint,"
    "round_trips:boolean",
}


def test_stage_outputs_propagate_downstream(spark):
    clean_docs = [
        make_document(
            i, generate_text(i), lang=None, source=["big", "big", "big", None][i % 4]
        )
        for i in range(40)
    ]
    pii_doc = make_document(
        50, f"{generate_text(50)} write to ann@mail.example", source="a small source"
    )
    duplicates = [
        clean_docs[0],
        make_document(60, clean_docs[1][1]),
        make_document(61, clean_docs[2][1].capitalize() + "\n"),
    ]
    low_quality_docs = [
        make_document(70 + i, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(70).upper()])
    ]
    input_df = make_dataframe(
        spark,
        [
            *clean_docs,
            pii_doc,
            make_document(None, generate_text(51, 5_000), source="big"),
            *duplicates,
            *low_quality_docs,
        ],
    )

    docs_df = with_conflicting_columns(input_df)
    stage_outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_outputs.append(materialize(stage(spark, docs_df, "")))
        docs_df = with_conflicting_columns(stage_outputs[-1])
    assert all(output_df.dtypes == input_df.dtypes for output_df in stage_outputs[:-1])
    filtered, deduplicated, redacted, mixed, encoded = map(records, stage_outputs)

    assert len(filtered) == 45
    assert len(deduplicated) == len(redacted) == 42 and {
        row["doc_id"] for row in deduplicated
    } == {*range(40), 50, None}
    (changed,) = [row for row in redacted if row not in deduplicated]
    assert changed["text"] == f"{generate_text(50)} write to [EMAIL]" and changed[
        "n_chars"
    ] == len(changed["text"])
    assert mixed.count(changed) == 3 and all(row in redacted for row in mixed)

    tokens_by_id = {
        rank: token
        for token, rank in bpe.read_ranks(
            tokenizer_file(queries.ENCODING_RANKS_FILE)
        ).items()
    }
    decoded = [
        b"".join(map(tokens_by_id.get, row["token_ids"])).decode() for row in encoded
    ]
    assert sorted(decoded) == sorted(row["text"] for row in mixed)
    assert all(row["round_trips"] for row in encoded)


def test_cli_writes_token_ids(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path / "data",
        documents=[
            make_document(1, generate_text(1)),
            make_document(2, generate_text(1)),
        ],
    )
    corpus_pipeline.main([f"--data={data_dir}", f"--output={tmp_path}/ids"])
    (row,) = records(spark.read.parquet(f"{tmp_path}/ids"))
    assert (row["doc_id"], row["round_trips"]) == (1, True)


@pytest.mark.parametrize("query", QUERY_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, write_corpus(tmp_path))
    assert result_df.schema.simpleString() == f"struct<{QUERY_COLUMNS[query]}>"
    assert result_df.collect() == []
