from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import invented


def test_each_stage_takes_effect(spark, scratch):
    # The password is made up for the test.
    plain, passage = invented(1, 80), invented(2, 40)
    rows = [
        (1, plain, "en", "a", len(plain)),
        (2, plain, "en", "a", len(plain)),
        (3, "12345 !!", None, "b", 8),
        (4, None, "en", "b", None),
        (5, passage + " end", "en", "b", len(passage) + 4),
        (6, "my password=correcthorse1 and more words to read", None, "c", 48),
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == schema.replace(" bigint", "").replace(" string", "").split(", "), name
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[1, 2, 5, 6], [1, 5, 6], [1, 6], [1, 6]]
    masked = docs.where("doc_id = 6").first()
    assert masked["text"] == "my <redacted> and more words to read" and masked["n_chars"] == len(masked["text"])
    result = corpus_pipeline.run(spark, scratch)
    assert sorted(r["doc_id"] for r in result.collect()) == [1, 6]


def test_rows_that_share_an_id_are_judged_by_their_texts(spark, scratch):
    one, other, passage = invented(3, 80), invented(4, 80), invented(5, 40)
    texts = [(1, one), (1, one), (1, "..."), (1, passage), (None, other), (None, other), (None, None), (2, one)]
    rows = [(i, text, "en", "a", 1, "x") for i, text in texts]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, text_hash string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
    assert sorted((str(r["doc_id"]), r["text"]) for r in docs.collect()) == [("1", one), ("None", other)]
    assert sorted(str(r["doc_id"]) for r in corpus_pipeline.run(spark, scratch).collect()) == ["1", "None"]


def test_documents_without_language_labels_are_kept(spark, scratch):
    one, other = invented(6, 80), invented(7, 80)
    rows = [(1, one, None, "a", len(one)), (2, other, None, "a", len(other)), (3, "12345 !!", None, "a", 8), (4, None, None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, invented(8, 40))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()) == [1, 2]


def test_documents_in_a_language_without_labels_are_kept(spark, scratch):
    rows = [(1, "the children walked home", "en"), (2, "дети шли домой", None), (3, "12345 !!", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def stored_tables(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, invented(8, 40))], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_no_documents(spark, scratch):
    stored_tables(spark, scratch, [], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_columns_named_like_those_of_the_stages(spark, scratch):
    extra = ["id", "key", "cell", "value", "component", "is_first", "listed_key", "hash", "count"]
    one, other = invented(11, 80), invented(12, 80)
    rows = [(i, text, "en", len(text), *extra) for i, text in [(1, one), (2, one), (3, other), (3, other), (4, "12 !")]]
    schema = "doc_id bigint, text string, lang string, n_chars int, " + ", ".join(f"{c} string" for c in extra)
    stored_tables(spark, scratch, rows, schema)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch)
    assert [docs.select(c).distinct().collect() for c in extra] == [[(c,)] for c in extra]
    assert sorted(r["doc_id"] for r in docs.collect()) == [1, 3]


def test_texts_that_stay_are_not_moved(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(500)], "doc_id bigint, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    listed = docs.where("doc_id < 20").select(corpus_pipeline._key().alias("id"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with very many keys
    try:
        kept = corpus_pipeline._without(docs, listed)
        others = kept._jdf.queryExecution().optimizedPlan().children().head()
        moved = spark._jsparkSession.sessionState().executePlan(others, kept._jdf.queryExecution().mode())
        left = [x for x in moved.executedPlan().toString().split("BroadcastExchange")[0].splitlines() if "Exchange" in x]
        assert not left and "LeftAnti" in moved.executedPlan().toString()
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(20, 500))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
