"""Document fingerprints from the words that follow common words.

Common words (articles, prepositions, forms of "to be") are spread through
natural prose but rare in menus and boilerplate.  Each occurrence is an anchor,
and the anchor with the next content words, common ones skipped, forms a
signature.  A document's fingerprint is the set of its signatures' hashes.

Fingerprints are compared by Jaccard similarity.  Sets whose sizes differ too
much can't be similar, so documents are partitioned by set size and only the
same and the next partition are compared; within those, similar sets must share
one of their rarest signatures.  Everything here is DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.frames import documents, row_key, saved

# Common words of English, German, French and Spanish that anchor signatures.
ANCHORS = ("a an and are as at be by for from in is it of on or that the this to was with "
           "das dem den der des die ein eine im ist mit nicht und von zu "
           "au dans des du en est et la le les ou pour que qui sur un une "
           "con de del el los las para por se su y").split()
CHAIN = 3
MARK = "\u0001"


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """The sorted set of a text's signatures, as hashes of 32 bits.

    A signature is an anchor, or several in a row, with the next ``chain``
    content words, fewer at the text's end.  A text in which no anchor precedes
    a content word has the same chains at each of its words instead, and one
    without any word a single signature of the whole text.  Null and empty
    texts have none.
    """
    body = F.lower(F.coalesce(text, F.lit("")))
    anchor = rf"(?<![\p{{L}}\p{{N}}])({'|'.join(sorted(set(ANCHORS)))})[^\p{{L}}\p{{N}}]+(?=[\p{{L}}\p{{N}}])"
    words = F.array_remove(F.split(F.regexp_replace(body, anchor, f"$1{MARK}"), rf"[^\p{{L}}\p{{N}}{MARK}]+"), "")

    def chains(words: Column, anchored: bool) -> Column:
        def hashed(word: Column, i: Column) -> Column:
            follow = (F.substring_index(F.get(words, i + k), MARK, -1) for k in range(1, chain))
            return F.hash(word, *follow)

        def at_anchor(word: Column, i: Column) -> Column:
            return F.when(F.contains(word, F.lit(MARK)), hashed(word, i))

        return F.array_compact(F.transform(words, at_anchor if anchored else hashed))

    def found(words: Column) -> Column:
        anchored = chains(words, True)
        return F.when(F.size(anchored) > 0, anchored).when(F.size(words) > 0, chains(words, False)).otherwise(
            F.array(F.hash(body)))

    # As the argument of a lambda, the words are split once and not for each use.
    sets = F.transform(F.array(words), found)
    return F.when(body == "", F.array().cast("array<int>")).otherwise(F.array_sort(F.array_distinct(F.get(sets, F.lit(0)))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints; 1 for two empty ones."""
    both = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - both
    return F.when(either == 0, F.lit(1.0)).otherwise(both / either)


def as_text(signatures: Column) -> Column:
    """A fingerprint as a string: 8 hex digits for each signature, in order."""
    return F.array_join(F.transform(signatures, lambda x: F.lpad(F.hex(x.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def size_partition(signatures: Column, similarity: float) -> Column:
    """The partition by set size: similar sets lie in the same or in neighbouring ones."""
    return F.floor(F.ln(F.greatest(F.size(signatures), F.lit(1))) / -math.log(similarity) + 1e-9).cast("int")


def following(rows: DataFrame) -> DataFrame:
    """``key`` and ``next_key`` of each row in ascending order of ``doc_id``; the first follows the last.

    ``rows`` has ``key`` once each, with its ``doc_id``.  Ranges of ids are ordered side by side, and only
    the first and last key of each range meet.
    """
    ranged = saved(rows.select("key", "doc_id").repartitionByRange("doc_id", "key")
                   .withColumn("range", F.spark_partition_id()), "document-order")
    order = F.struct("doc_id", "key")
    inside = ranged.withColumn("next_key", F.lead("key").over(Window.partitionBy("range").orderBy("doc_id", "key")))
    edges = ranged.groupBy("range").agg(F.min_by("key", order).alias("first"))
    ahead = edges.select("range", F.coalesce(
        F.lead("first").over(Window.orderBy("range")),
        F.first("first").over(Window.orderBy("range"))).alias("first_ahead"))
    return inside.join(F.broadcast(ahead), "range").select("key", F.coalesce("next_key", "first_ahead").alias("next_key"))


def near_duplicates(prints: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints at least ``similarity`` alike, with their ``likeness``.

    ``prints`` has ``key`` and ``fp``, the signatures.  Equal fingerprints count
    once, under their least key, so copies are not paired with each other;
    empty ones take no part.  Of a similar pair, each set has one of its rarest
    signatures in common with the other (as many as may be missing, plus one),
    so only pairs that share one of those are compared.
    """
    sets = saved(prints.where(F.size("fp") > 0).groupBy("fp").agg(F.min("key").alias("key")), "fingerprint-sets")
    spread = sets.select("key", F.size("fp").alias("n"), size_partition(F.col("fp"), similarity).alias("part"),
                         F.explode("fp").alias("signature"))
    often = spread.groupBy("signature").count()
    rarity = F.row_number().over(Window.partitionBy("key").orderBy("count", "signature"))
    rare = spread.join(often, "signature").withColumn("place", rarity).where(
        F.col("place") <= F.col("n") - F.ceil(F.col("n") * similarity - 1e-9) + 1)
    small = rare.select(F.col("key").alias("a"), F.col("n").alias("n_a"), "part", "signature")
    large = rare.select(F.col("key").alias("b"), F.col("n").alias("n_b"),
                        F.explode(F.array("part", F.col("part") - 1)).alias("part"), "signature")
    in_order = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b")))
    pairs = small.join(large, ["signature", "part"]).where(
        in_order & (F.col("n_a") >= F.col("n_b") * similarity - 1e-9)).select("a", "b").distinct()
    return (pairs.join(sets.select(F.col("key").alias("a"), F.col("fp").alias("fp_a")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("fp").alias("fp_b")), "b")
            .select("a", "b", likeness(F.col("fp_a"), F.col("fp_b")).alias("likeness"))
            .where(F.col("likeness") >= similarity - 1e-12))


def fingerprint_stability(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: int = 4) -> DataFrame:
    """How well fingerprints tell an edited text from another one.

    The edited text has the last ``1 / part`` of a text's code points replaced
    by as many first ones of the next document in order of id (the first
    follows the last).  One row per row of ``docs``: ``doc_id``, ``n_chars``,
    ``edited_sha256``, both fingerprints, and the likeness of the text's
    fingerprint to the edited text's and to the next document's.  Null texts
    are empty.  Rows that repeat an id and text have one place in the order.
    """
    texts = docs.select(row_key(doc_id, text).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    own = saved(docs.select(
        row_key(doc_id, text).alias("key"), F.col(doc_id).alias("doc_id"),
        F.char_length(F.coalesce(F.col(text), F.lit(""))).cast("bigint").alias("n_chars"),
        signatures(F.col(text)).alias("fp")), "fingerprints")
    once = own.select("key", "doc_id", "n_chars").distinct()
    order = saved(following(once), "next-documents")

    lent = F.floor(F.col("n_chars") / part).cast("int")
    asked = order.join(once, "key").select(F.col("next_key").alias("key"), F.col("key").alias("owner"), lent.alias("lent"))
    heads = texts.join(asked, "key").select(F.col("owner").alias("key"), "lent", F.expr("substring(text, 1, lent)").alias("head"))
    edited = F.concat(F.expr("substring(text, 1, char_length(text) - lent)"), F.col("head"))
    changed = texts.join(heads, "key").select("key", edited.alias("text")).select(
        "key", F.sha2("text", 256).alias("edited_sha256"), signatures(F.col("text")).alias("edited_fp"),
    ).dropDuplicates(["key"])

    others = own.select(F.col("key").alias("next_key"), F.col("fp").alias("next_fp")).dropDuplicates(["next_key"])
    return own.join(changed, "key").join(order, "key").join(others, "next_key").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("fp")).alias("fingerprint"),
        as_text(F.col("edited_fp")).alias("edited_fingerprint"),
        likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
        likeness(F.col("fp"), F.col("next_fp")).alias("near_next"))


def spotsigs_query(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    return fingerprint_stability(documents(spark, tables))
