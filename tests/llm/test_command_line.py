from tabloom.llm.__main__ import main
from tests.support import read_table_rows


def test_writes_query_result_as_parquet(spark, small_dir, out):
    main(["document_fingerprints", small_dir, out])
    fingerprints = dict(spark.read.parquet(out).collect())
    text_fingerprints = {
        (doc["text"], fingerprints[doc["doc_id"]])
        for doc in read_table_rows(small_dir, "documents")
    }
    assert len(text_fingerprints) == len(dict(text_fingerprints))
