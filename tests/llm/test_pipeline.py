import corpus_pipeline
from kgspark.config import job_dir

QUESTION = "Tom has 12 apples and gives 5 of them to Ann. How many apples does Tom have left now?"


def test_pipeline_keeps_clean_documents_with_all_columns(spark, docs_of):
    # made-up documents and question for the test
    text = " ".join(f"word{k} of this clean text" for k in range(60))
    leaked = f"{text[::-1]} {QUESTION.replace('Tom', 'Sara').replace('12', '30')}"
    rows = [(1, text), (2, text), (3, text.upper()), (4, f"{text} end"), (5, leaked), (6, None), (7, "12 34"), (8, "short one")]
    root = job_dir(spark, "pipeline-test")
    docs_of(rows, lang=None).write.parquet(f"{root}/documents.parquet")
    items = spark.createDataFrame([(1, QUESTION), (2, None), (3, "4711")], "item_id long, text string")
    items.write.parquet(f"{root}/benchmark.parquet")
    result = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in result} == {3, 8}
    assert all(len(r.tokens) == r.n_tokens > 0 for r in result)
    docs = docs_of(rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
        assert stage(spark, docs.where("false"), root).isEmpty()
