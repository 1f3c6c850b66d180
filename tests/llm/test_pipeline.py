from __future__ import annotations

from collections import Counter
from hashlib import sha1

import pytest

import corpus_pipeline
from rollbook.llm.queries import PACKING_FILE
from rollbook.llm.secret_scan import MASK
from rollbook.plans.lineage import scratch_tables
from tests.helpers import collect_tuples, values
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import library_encoder


def test_each_stage_processes_previous_stage_output(spark):
    # The token is a fake credential generated for this test.
    text_with_secret = (
        f'{generate_text(12, 50)} token = "{sha1(b"made up").hexdigest()}"'
    )
    texts = {
        100: generate_text(10, 200),
        101: generate_text(10, 200).replace(" ", "  "),
        102: generate_text(10, 200) + " with a new ending",
        103: generate_text(11, 50).replace(" ", " ### "),
        104: text_with_secret,
    }
    rows = [
        *make_edge_case_rows(),
        *({"doc_id": doc_id, "text": text} for doc_id, text in texts.items()),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    dropped_ids_by_stage = [[0, 1, 2, 3, 4, 5, None, 103], [-5, -5, 100], [102], []]
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES

    with scratch_tables(spark) as materialize:
        for (_, stage), dropped_ids in zip(
            cleaning_stages, dropped_ids_by_stage, strict=True
        ):
            cleaned_df = materialize(stage(spark, docs, "unused"))
            assert cleaned_df.columns == docs.columns
            assert Counter(values(docs, "doc_id")) == Counter(
                values(cleaned_df, "doc_id") + dropped_ids
            )
            docs = cleaned_df
        packed_df = packing_stage(spark, docs, "unused")
        assert Counter(values(packed_df.where("piece = 0"), "doc_id")) == Counter(
            values(docs, "doc_id")
        )
        redacted_token_ids = library_encoder(PACKING_FILE)(
            f'{generate_text(12, 50)} token = "{MASK}"'
        )
        assert (
            dict(collect_tuples(packed_df, "doc_id", "token_ids"))[104]
            == redacted_token_ids
        )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [0, 1, 2, 3, 4, 5, None]),
        ("exact_dedup", [0, 1, None, -5, -5]),
        ("jaccard_join", [-5, -5]),
        ("secret_scan", []),
        ("best_fit_packing", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, odd_docs, name, dropped):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, "unused")
    remaining_ids = values(
        result_df.where("piece = 0") if name == "best_fit_packing" else result_df,
        "doc_id",
    )
    assert Counter(remaining_ids + dropped) == Counter(
        row["doc_id"] for row in make_edge_case_rows()
    )


def test_empty_corpus_produces_empty_table(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "sequences"))
    assert (
        packed_df.select("doc_id", "sequence_id", "offset").isEmpty()
        and (tmp_path / "sequences").is_dir()
    )
