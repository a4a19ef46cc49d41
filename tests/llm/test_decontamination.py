"""Values in the places of a template must correspond.  Questions are made up."""

from channelscope.llm import decontamination

ITEM = "Once Tom buys 7 apples and gives Anna 3 km of rope, how many apples does Tom have left?"


def test_different_names_stay_different_but_numbers_may_meet(spark):
    texts = [
        ITEM.replace("Tom", "Bob").replace("Anna", "Eve"),
        ITEM.replace("Tom", "Bob").replace("Anna", "Bob"),
        ITEM.replace("Tom", "Bob").replace("7", "5").replace("3", "5"),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame([(1, ITEM)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [0, 2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert decontamination.benchmark_leaks(docs.limit(0), bench).isEmpty()
    assert decontamination.benchmark_leaks(docs, bench.limit(0)).isEmpty()
