from collections import Counter

import corpus_pipeline
from bestiary.sources.scratch import materialize
from tests.helpers import collect_tuples
from tests.llm.corpus import documents, write_tables, generate_text


def test_every_stage_is_applied_and_preserves_clean_documents(spark):
    clean_rows = [
        (doc_id, generate_text(200, doc_id), "xx", "abc"[doc_id % 3])
        for doc_id in range(10, 40)
    ]
    rows = [
        *clean_rows,
        *[(1, None), (2, "", "xx", "a"), (3, "1 2 3", "xx", "a")],
        *[(4, clean_rows[0][1].upper(), "xx", "a"), clean_rows[1]],
        (50, f"{clean_rows[2][1]} and more", "xx", "a"),
        *[
            (None, generate_text(30, 60), "xx", None),
            (61, generate_text(1_000, 61), None, "a"),
        ],
    ]
    docs, id_counts = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, "unused"))
        assert name == "packing" or docs.dtypes == input_dtypes
        id_counts[name] = Counter(
            doc_id
            for (doc_id,) in collect_tuples(
                docs.filter("string(start) IN ('0', 'extra')").select("doc_id")
            )
        )

    retained_ids = Counter([*range(10, 40), None, 61])
    assert id_counts["language_id"] == retained_ids + Counter([4, 11, 50])
    assert id_counts["exact_dedup"] == retained_ids + Counter([50])
    assert id_counts["near_dedup"] == retained_ids
    # Source a and the null source are capped at two epochs, leaving a budget of 2,990 words for b and 1,495 for c.
    assert all(
        id_counts["mixing"][doc_id] == 2
        for doc_id in retained_ids
        if doc_id in (None, 61) or doc_id % 3 == 0
    )
    assert (
        sorted(id_counts["mixing"][doc_id] for doc_id in range(10, 40, 3))
        == [1] * 5 + [2] * 5
    )
    assert (
        sorted(id_counts["mixing"][doc_id] for doc_id in range(11, 40, 3))
        == [0] * 3 + [1] * 7
    )
    assert id_counts["packing"] == id_counts["mixing"]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=documents(spark, []))
    ).isEmpty()
