"""Fuzzy name matching between two large tables, implemented as an equi-join.

Each distinct name is expanded into its deletion neighbourhood: the variants obtained by deleting up
to the allowed number of characters (Bocek, Hunt and Stiller, 2007). The sides are joined on the
sorted words of each variant. Names within the tolerance always share a variant, and only
near-identical names do, so neither a frequent name nor a common word creates a large bucket. Every
candidate pair is then verified by edit distance.

The variants are many times larger than the names. However, a single typo leaves all other words of
a name unchanged, so the name is shuffled once per word on a blocking key (the ``home`` column)
hashed from the other words, and that word's variants are generated and joined within the partition.
The variants themselves are shuffled only for hot blocking keys, or for more than one typo.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    exists,
    explode,
    expr,
    greatest,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from ledgersift.operators.joins import HOT_KEY_THRESHOLD, hot_keys
from ledgersift.operators.rows import union_all
from ledgersift.runtime import materialize, session_settings

# Avoid a shuffle when both sides are co-partitioned on a subset of the join keys.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# A blocking key is hot if its names would make up this fraction of an average task.
_HOT_KEY_TASK_SHARE = 0.1
# The minimum support that Spark's frequent-items search accepts.
_MIN_HOT_KEY_SHARE = 1e-4


@dataclass(frozen=True)
class Tolerance:
    """Thresholds for matching two names, each given as words separated by single spaces.

    Word order is ignored. Each of these counts as one error: a substituted, deleted or inserted
    character, and a word with two adjacent characters transposed. If ``reworded`` is set, names are
    also compared in their original order with the spaces removed, and one extra word counts as one
    error, provided at least two words remain.

    Names match if they have at most ``typos`` errors and the mistyped characters leave at least a
    ``similarity`` fraction of the longer name intact. The rule is the same for all lengths and
    scripts. The default tolerates one wrong character in three, but not one in two.
    """

    typos: int = 1
    similarity: float = 0.66
    reworded: bool = True


# Allow only a single typo in a single word.
SPELLING_TOLERANCE = Tolerance(similarity=0.0, reworded=False)


def match_similar_names(
    left: DataFrame,
    right: DataFrame,
    tolerance: Tolerance,
    short_length: Column | int = 0,
) -> DataFrame:
    """Return the matching name pairs with the minimum number of ``typos`` between them.

    Each side must have a single string column. The two column names must differ, and the result
    contains both. Errors are tolerated only if both names are longer than ``short_length``. The
    inputs are scanned twice, so they should be read directly from a table.
    """
    sides = [df.toDF("name").filter("name <> ''") for df in (left, right)]
    candidates = union_all(
        _find_candidate_pairs(
            *(_generate_variants(df, tolerance, short_length) for df in partitioned)
        )
        for partitioned in _partition_names(sides, tolerance)
    )
    typos_per_word = zip_with(_align_words("a"), _align_words("b"), _count_typos)
    typo_count = explode(
        array(aggregate(typos_per_word, lit(0), lambda acc, x: acc + x))
    )
    max_letters = greatest(_count_letters("a.words"), _count_letters("b.words"))
    min_length = least(length("a.name"), length("b.name"))
    matches = (
        candidates.withColumn("mistyped", typo_count)
        .withColumn("typos", expr("mistyped + a.dropped + b.dropped"))
        .filter(col("typos") <= tolerance.typos)
        .filter((col("typos") == 0) | (min_length > short_length))
        .filter(max_letters - col("mistyped") >= tolerance.similarity * max_letters)
        .groupBy(
            col("a.name").alias(*left.columns), col("b.name").alias(*right.columns)
        )
        .agg(F.min("typos").alias("typos"))
    )
    with session_settings(left.sparkSession, _COPARTITIONED_JOIN_CONF):
        return materialize(matches)


def _partition_names(
    sides: list[DataFrame], tolerance: Tolerance
) -> list[list[DataFrame]]:
    """Deduplicate and repartition both sides, returning DataFrame pairs to be joined separately.

    ``word_no`` is the zero-based index of the word that may be mistyped, and ``home`` is the
    blocking key, a hash of the other words. If errors may span several words, ``word_no`` is null
    and all names share one blocking key.
    """
    # Set the partition count explicitly: Spark would size tasks by their input, before expansion.
    num_partitions = int(sides[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name_hash = xxhash64("name")
    if tolerance.typos != 1 or tolerance.reworded:
        single_block = {"word_no": lit(None).cast("int"), "home": lit(0)}
        return [
            [
                df.distinct()
                .repartition(num_partitions, name_hash)
                .withColumns(single_block)
                for df in sides
            ]
        ]

    words = split("name", " ")
    word_no = explode(sequence(lit(0), size(words) - 1)).alias("word_no")
    block_key = xxhash64(sort_array(F.filter(words, lambda _, i: i != col("word_no"))))

    threshold = max(
        _MIN_HOT_KEY_SHARE, min(HOT_KEY_THRESHOLD, _HOT_KEY_TASK_SHARE / num_partitions)
    )
    block_keys_df = (
        union_all(sides).select("name", word_no).select(block_key.alias("home"))
    )
    is_hot = xxhash64(block_key).isin(
        hot_keys(block_keys_df, "home", threshold)["home"]
    )

    per_word_dfs = [df.distinct().select("name", word_no) for df in sides]
    return [
        [
            df.filter(condition)
            .repartition(num_partitions, key)
            .withColumn("home", block_key)
            for df in per_word_dfs
        ]
        for condition, key in ((~is_hot, block_key), (is_hot, name_hash))
    ]


def _find_candidate_pairs(
    left_variants: DataFrame, right_variants: DataFrame
) -> DataFrame:
    """Return the pairs of name forms, ``a`` and ``b``, that share a variant and a blocking key."""
    # A name with a dropped word may only join to names with no dropped word.
    allowed_drops = expr("explode(sequence(0, if(dropped = 1 OR NOT roomy, 0, 1)))")
    left = left_variants.withColumn("meets", allowed_drops).alias("a")
    right = right_variants.withColumn("meets", col("dropped")).alias("b")
    # Force a sort-merge join: Spark's size estimate ignores the expansion, so it could broadcast
    # either side.
    pairs = left.join(right.hint("merge"), ["key", "meets", "home"])
    # Identical forms share all their variants, so keep only the first one without deletions.
    pairs = pairs.filter(
        "a.words <> b.words OR (a.variant = a.words AND nvl(a.word_no, 0) = 0)"
    )
    fields = ["name", "dropped", "words", "variant"]
    return pairs.select(
        [struct([f"{side}.{f}" for f in fields]).alias(side) for side in "ab"]
    )


def _generate_name_forms(names_df: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Expand each name into its ``words`` forms: original, concatenated, and one word ``dropped``."""
    drop_word_sql = f"""if(size(split(name, ' ')) < 3 OR {tolerance.typos:d} = 0, array(), transform(
        split(name, ' '), (word, at) -> trim(substring_index(name, ' ', at) || ' '
            || substring_index(name, ' ', at + 1 - size(split(name, ' '))))))"""
    reworded_sql = f"array(name, replace(name, ' ', '')), {drop_word_sql}"
    forms_sql = reworded_sql if tolerance.reworded else "array(name)"
    forms_df = names_df.selectExpr(
        "*", f"posexplode(array({forms_sql})) AS (dropped, words)"
    )
    return forms_df.withColumn("words", explode(array_distinct("words")))


def _generate_variants(
    names_df: DataFrame, tolerance: Tolerance, short_length: Column | int
) -> DataFrame:
    """Generate the deletion variants of each name, with their join ``key``.

    ``roomy`` flags variants with enough error budget left for an extra word in the other name.
    """
    # The number of characters before and after the word that may be mistyped.
    affix_lengths = {
        "before": expr(
            "if(word_no > 0, length(substring_index(words, ' ', word_no)) + 1, 0)"
        ),
        "after": expr(
            "nvl(length(words) - length(substring_index(words, ' ', word_no + 1)), 0)"
        ),
    }
    df = _generate_name_forms(names_df, tolerance).withColumns(
        {"variant": col("words"), **affix_lengths}
    )
    errors_used = col("dropped") + length("words") - length("variant")
    stays_similar = _count_letters(
        "variant"
    ) - 1 >= tolerance.similarity * _count_letters("words")
    has_budget = (errors_used < tolerance.typos) & (length("name") > short_length)
    # The position past the end means no deletion. In a run of repeated characters, only one
    # deletion is generated, as the others would be duplicates.
    end = length("variant") - col("after") + 1
    positions = sequence(
        when(has_budget & stays_similar, col("before") + 1).otherwise(end), end
    )
    is_deletable = expr(
        "substr(variant, cut, 1) NOT IN (' ', substr(variant, cut + 1, 1))"
    )
    shortened = when(col("cut") < end, expr("overlay(variant, '', cut, 1)"))
    for _ in range(tolerance.typos):
        df = df.withColumn("cut", explode(positions)).filter(
            (col("cut") == end) | is_deletable
        )
        df = df.withColumn("variant", shortened.otherwise(col("variant")))
    sorted_words = sort_array(split("variant", " "))
    word = expr("substr(variant, before + 1, length(variant) - before - after)")
    join_key = when(isnull("word_no"), xxhash64(sorted_words)).otherwise(
        xxhash64("home", word)
    )
    return df.withColumns({"key": join_key, "roomy": has_budget & tolerance.reworded})


def _count_letters(words: str) -> Column:
    return length(replace(words, lit(" "), lit("")))


def _align_words(side: str) -> Column:
    """Sort a side's words by their variants, so that the words of both sides line up."""
    keyed_words = zip_with(
        split(f"{side}.variant", " "),
        split(f"{side}.words", " "),
        lambda variant, word: struct(variant, length(word), word.alias("word")),
    )
    return sort_array(keyed_words)["word"]


def _count_typos(one: Column, other: Column) -> Column:
    def is_transposed_at(pos: Column) -> Column:
        return overlay(one, reverse(substr(one, pos, lit(2))), pos) == other

    distance = levenshtein(one, other)
    is_transposition = (distance == 2) & exists(
        sequence(lit(1), length(one)), is_transposed_at
    )
    return when(one == other, 0).when(is_transposition, 1).otherwise(distance)
