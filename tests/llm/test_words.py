import time

from pyspark.sql import functions as F

from logsentry.llm.common import ANY_CASE_WORD, PLAIN_WORD

# The same words, defined by the characters between them.
DEFINED = {PLAIN_WORD: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ANY_CASE_WORD: r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"}


def test_words_hold_the_defined_characters(spark):
    text = "".join(f"{chr(c)} a{chr(c)}b " for c in [*range(0x3000), 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x1F600, 0x10FFFF])
    df = spark.createDataFrame([(text,)], "text string")
    for fast, defined in DEFINED.items():
        found = df.select(*[F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in (fast, defined)]).first()
        assert found[0] == found[1]


def test_words_are_found_fast(spark):
    df = spark.range(0, 400, 1, 1).select(F.repeat(F.concat(F.col("id").cast("string"), F.lit(" some plain words ")), 1000).alias("text"))

    def seconds(pattern):
        began = time.perf_counter()
        df.agg(F.sum(F.regexp_count("text", F.lit(pattern)))).collect()
        return time.perf_counter() - began

    for fast, defined in DEFINED.items():
        assert min(seconds(fast) for _ in range(3)) < min(seconds(defined) for _ in range(3)) / 1.5
