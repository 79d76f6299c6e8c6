"""Plans of the vocabulary reports; all words are made up for the test."""

from wordtide.operators.vocabulary import spelling_variants


def test_variants_never_send_the_vocabulary_to_the_driver(spark):
    counts = spark.createDataFrame([("the", 5), ("The", 2), ("then", 1), ("than", 1)], "word string, occurrences long")
    found = spelling_variants(counts)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.word, r.variant) for r in found.collect()} == {("the", "The"), ("the", "then"), ("than", "then")}
