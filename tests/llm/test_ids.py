"""Documents are joined with a long list of keys without a shuffle of those that aren't in it."""

from pyspark.sql import functions as F

from trafficlens.llm import ids


def test_few_documents_besides_the_listed_ones_need_the_join(spark):
    keys = spark.range(0, 40_000, 2).select((F.col("id") - 10_000).alias("doc_id"))
    docs = spark.range(-10_000, 30_000).withColumnRenamed("id", "doc_id")
    passed = {row.doc_id for row in docs.where(ids.may_be_in(keys)(F.col("doc_id"))).collect()}
    listed = set(range(-10_000, 30_000, 2))
    assert listed <= passed
    assert len(passed - listed) < 0.03 * len(listed)


def test_long_lists_leave_the_same_documents(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None), (None, "c"), (None, None), (4, "d")], "doc_id long, text string")
    some = docs.where("doc_id = 1 OR text = 'c' OR doc_id = 3").select(ids.row_key().alias("doc_id"))

    def results():
        found = ids.without(docs, some), ids.one_of_each(docs, some), ids.having(docs, spark.createDataFrame([(1,), (4,), (9,), (None,)], "doc_id long"))
        return [sorted(map(repr, df.select("doc_id", "text").collect())) for df in found]

    short = results()
    monkeypatch.setattr(ids, "BROADCAST_IDS", 1)
    assert results() == short
    assert [len(rows) for rows in short] == [3, 3, 3]


def test_spark_alone_tells_which_documents_a_long_list_can_hold(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    listed = ids.may_be_in(spark.range(1, 2))(F.col("doc_id"))
    for rows in (docs.where(listed), docs.where(~listed)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "BroadcastHashJoin" in plan
    assert [row.doc_id for row in docs.where(listed).collect()] == [1]
