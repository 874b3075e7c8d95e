"""Level-wise frequent itemset mining that does not hold an FP-tree in task memory.

An itemset of size k + 1 is frequent only if both k-subsets that share its first k - 1 members are
frequent. Each level therefore counts pairs of members that extend the same prefix in a basket.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.pairs import SetsBySize, pairs
from tillroll.plans.scratch import materialize, materialize_with_counts


def find_frequent_itemsets(df: DataFrame, min_support: int) -> DataFrame:
    """Return all itemsets of two or more members that occur in at least `min_support` sets.

    `df` has `set_id` and a non-null `member`, and may contain duplicates. The result has a sorted
    `members` array and its support count, `sets`.
    """
    is_frequent = F.col("count") >= min_support
    # Duplicates can only inflate these counts, so no frequent member is filtered out.
    candidate_members = materialize(
        df.groupBy("member").count().filter(is_frequent).select("member")
    )
    extensions = df.join(candidate_members, "member", "left_semi").selectExpr(
        "struct(set_id AS basket, slice(array(member), 1, 0) AS prefix) AS set_id",
        "member",
    )
    levels, build_sets = [], SetsBySize.gather
    while True:
        sets = build_sets(extensions).shared_only().reusable()
        candidates = pairs(sets).select("set_id.*", "a", "b")
        counts = candidates.groupBy("prefix", "a", "b").count()
        frequent, num_frequent, _ = materialize_with_counts(counts.filter(is_frequent))
        levels.append(
            frequent.selectExpr("prefix || array(a, b) AS members", "count AS sets")
        )
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets at this level.
        if num_frequent < len(levels) + 2:
            return reduce(DataFrame.union, levels)
        extensions = candidates.join(
            frequent, ["prefix", "a", "b"], "left_semi"
        ).selectExpr(
            "struct(basket, prefix || array(a) AS prefix) AS set_id", "b AS member"
        )
        if sets.oversized is None:
            build_sets = SetsBySize.gather_ordinary
