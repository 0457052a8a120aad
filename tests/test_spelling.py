"""Corrections of likely misspellings against a comparison of all pairs of words."""

import random

from landfall.plans.spelling import corrections, word_corrections_query


def edits(word, letters):
    """All words one edit away from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    out |= {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return out - {word}


def expected(counts):
    letters, out = {c for w in counts for c in w}, set()
    for word, n in counts.items():
        near = [(-counts[w], w.encode(), w) for w in edits(word, letters) if w in counts]
        if near and -min(near)[0] >= 10 * n:
            out.add((word, n, min(near)[2], -min(near)[0]))
    return out


def test_made_up_words(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé𝒳-") for _ in range(rng.randint(1, 5))) for _ in range(900)}
    long = "x" * 40 + "yz" + "ω" * 3000
    words |= {long, long[1:], long.replace("yz", "zy"), long.replace("y", "q"), "yz" + long}
    counts = {w: rng.choice([1, 2, 3, 10, 20, 30, 300]) for w in words} | {long: 5000}
    got = corrections(spark.createDataFrame(list(counts.items()), "word string, count long")).collect()
    assert {tuple(r) for r in got} == expected(counts) and len(got) == len(expected(counts)) > 100
    assert corrections(spark.createDataFrame([], "word string, count long")).count() == 0


def test_corpus(spark, data_root):
    from landfall.plans.corpus import word_count_casefold_query

    for scale in ("odd", "sf0.001"):
        tables = f"{data_root}/{scale}"
        counts = {r.word: r["count"] for r in word_count_casefold_query(spark, tables).collect() if not any(c.isnumeric() for c in r.word)}
        assert {tuple(r) for r in word_corrections_query(spark, tables).collect()} == expected(counts)


def test_a_small_vocabulary_is_not_sent_to_every_executor(spark, work):
    spark.createDataFrame([("word", 30), ("wrd", 1)], "word string, count long").write.parquet(f"{work}/words")
    found = corrections(spark.read.parquet(f"{work}/words"))
    assert [tuple(r) for r in found.collect()] == [("wrd", 1, "word", 30)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
