from bestiary.llm.__main__ import main
from tests.helpers import row_multiset
from tests.llm.corpus import documents, write_tables


def test_writes_query_result_to_output_dir(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=documents(spark, [(1, "same"), (2, "Same")])
    )
    main(["exact_duplicates", "--data", data_dir, "--output", f"{tmp_path}/result"])
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/result").select("doc_id", "kept")
    ) == row_multiset([(1, False), (2, True)])
