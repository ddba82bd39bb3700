"""Stages of the document pipeline on rows built here."""

from corpus_pipeline import drop_contaminated, drop_near_duplicates


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [
        (7, long, "a"), (3, long, "b"), (3, long, "b"), (None, long, "c"),  # one group with a repeated row
        (3, "another text under an id that is taken already", "d"),
        (None, "a text without an id that nothing else resembles", "e"),
        (9, None, "f"), (8, "", "g"),  # texts without words are equal
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["component_id"] for r in kept.collect()) == ["b", "d", "e", "g"]


def test_contaminated_documents_go_by_id_and_text(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, passage, "a"), (None, "clean", "b"), (3, passage, "c"), (3, "clean", "d"), (3, "clean", "d"), (4, None, "e")]
    kept = drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), str(tmp_path))
    assert sorted(r.source for r in kept.collect()) == ["b", "d", "d", "e"]


def test_no_documents(spark):
    assert drop_near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string"), "").count() == 0
