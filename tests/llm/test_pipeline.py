import os

import corpus_pipeline
from apothecary.llm import decontamination


def test_runs_on_rows_with_nulls_and_copies(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.run(spark, folder)
    assert 0.6 * documents.count() < got.count() < documents.count()
    assert got.where("token_ids IS NULL").count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, folder).columns == documents.columns


def test_one_row_of_each_group_of_copies_stays(spark):
    text, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    rows = [(2, text), (2, text), (1, f"{text} end"), (None, text), (3, other), (3, other), (4, ""), (5, None), (None, None)]
    documents = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_distinct(spark, documents, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (1, f"{text} end"), (3, other), (4, ""), (5, "")]


def test_no_benchmark_passage_stays(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    passage = benchmark.where("length(text) > 100").first().text
    quoting = " ".join(f"w{i}" for i in range(2000))
    added = spark.createDataFrame([(10**9, f"{quoting} {passage} {quoting}")], "doc_id long, text string")
    rows = documents.unionByName(added, allowMissingColumns=True)
    kept = corpus_pipeline.keep_uncontaminated(spark, rows, folder)
    assert kept.where(f"doc_id = {10**9} AND n_chars = length(text)").count() == 1
    assert decontamination.find_passages(kept, benchmark).where("n_hit > 0").count() == 0
