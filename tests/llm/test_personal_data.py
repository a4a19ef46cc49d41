"""Long texts with many matches.  All addresses and numbers are made up."""

import pytest

from channelscope.llm import personal_data


def spans(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.spans.split(",") if r.spans else [] for r in personal_data.personal_data_report(rows).orderBy("doc_id").collect()]


def test_a_log_of_many_addresses(spark):
    text = " ".join(f"10.{i % 250}.{i // 250 % 250}.7" for i in range(20_000))
    (found,) = spans(spark, [text])
    assert len(found) == 20_000
    kind, start, end = found[-1].split(":")
    assert (kind, text[int(start) : int(end)]) == ("ip", text.rsplit(" ", 1)[1])


@pytest.mark.parametrize("size", [255, 256, 257, 700])
def test_one_word_announces_a_list_of_any_length(spark, size):
    numbers = ", ".join(f"{100 + i}-45-{6000 + i}" for i in range(size))
    other = "No word of that kind stands beside the part number 900-45-6001, nor anywhere near it in this text. "
    texts = [f"SSN {numbers}", f"{numbers} are the SSN of all", numbers, other + numbers + " are the SSN of all", f"{numbers}. {other * 2} SSN"]
    assert list(map(len, spans(spark, texts))) == [size, size, 0, size, 0]
