"""The corpus pipeline over small documents made up for the test."""

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    from test_corpus import prose
    texts = {i: " ".join(prose(i, 60)) for i in range(200)}
    item = " ".join(prose(999, 20))
    for i in range(0, 40):
        texts[i] += " utter blockhead"
    texts[51] = texts[50]
    texts[60] += " " + item
    for i in range(70, 80):
        texts[i] += "\nOne line that stands in many documents."
    rows = [(i, t, "en", "a" if i % 3 else None, len(t), "x") for i, t in texts.items()] + [(None, None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, id string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 40)) for i in range(200)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    first = {r.doc_id: r for r in result.where("repeat = 0").collect()}
    assert set(first) == {None, *range(40, 200)} - {51, 60}
    assert [i for i in range(70, 80) if "\n" in first[i].text] == [79]
    assert all(r.n_chars == len(r.text) for i, r in first.items() if i is not None)
