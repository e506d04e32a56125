"""Tests that each stage's output propagates to the packed sequences. All test documents are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from ledgerloom.workspace import materialize_to_parquet
from tests.llm.corpus import create_documents_df, perturb_text, generate_text
from tests.support import to_records


def run_pipeline_stages(spark, docs_df, data_dir):
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = materialize_to_parquet(
            stage(spark, docs_df, data_dir), name
        )
    return stage_outputs


def test_each_stage_consumes_previous_stage_output(spark, data):
    rng = random.Random(26)
    bodies = [generate_text(rng, 150) for _ in range(12)]
    texts = [f"{body}\nSubscribe today" for body in bodies]
    texts += [
        perturb_text(rng, bodies[0], 1),
        f"{generate_text(rng, 50)} stupid idiot moron loser",
        None,
        "",
        generate_text(rng, 3000),
    ]
    rows = [(n, text, None, ["a", "b", None][n % 3]) for n, text in enumerate(texts)]
    rows += [rows[1], (None, "no id", None, "a")]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    stage_outputs = run_pipeline_stages(spark, docs_df, data)
    assert all(
        stage_outputs[name].columns == docs_df.columns
        for name, _ in corpus_pipeline.STAGES[:-1]
    )

    stage_records = {name: to_records(df) for name, df in stage_outputs.items()}
    id_counts = {
        name: Counter(row["doc_id"] for row in rows if not row.get("piece"))
        for name, rows in stage_records.items()
    }
    assert (
        id_counts["toxicity"]
        == id_counts["line_dedup"]
        == Counter([*range(13), 14, 15, 16, 1, None])
    )
    (cleaned_doc,) = (row for row in stage_records["line_dedup"] if row["doc_id"] == 2)
    assert (cleaned_doc["text"], cleaned_doc["n_chars"]) == (bodies[2], len(bodies[2]))
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == Counter([1, 12])
    assert (
        set(id_counts["mixing"]) <= set(id_counts["near_dedup"])
        and max(id_counts["mixing"].values()) == 2
    )
    assert id_counts["packing"] == id_counts["mixing"]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(0).selectExpr("id AS doc_id", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
