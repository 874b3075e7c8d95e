"""Exact Jaccard set-similarity joins using prefix filtering.

Members are ordered by ascending frequency. Two similar sets must share a member early in that
order, so only each set's rare members are joined, and a member found in nearly every set generates
no candidates. Size, position, bitmap and match-count filters prune most pairs; the rest are
verified exactly. Sets are never collected into one row, and IDs stay dictionary-encoded until the
final step.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.ids import DictionaryEncoder
from tillroll.plans.ordered import with_running_sums
from tillroll.plans.ranking import top_n_per_group
from tillroll.plans.scratch import materialize
from tillroll.plans.skew import HotKeys, skew_join

_RARE_UP_TO = 50
_KEPT_PER_SLACK = 16
_MOST_OF_A_KIND = 200
# False-positive matches on frequent members grow faster than the input, and a single bitmap filter
# lets up to 10% of them through.
_BITMAPS = ("bitmap1", "bitmap2", "bitmap3")


def find_similar_pairs(df: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return all set pairs `a` < `b` at or above the threshold, with `shared` and `similarity`.

    `df` has `set_id` and a non-null `member`, and may contain duplicates.
    """
    index = _PrefixIndex(df, threshold, min_size)
    candidates = index.candidates(
        index.short_prefixes(), index.prefixes, "(a_size, a) < (b_size, b)"
    )
    return index.set_ids.decode(index.verified(candidates), "a", "b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "shared", "similarity"
    )


def find_most_similar(df: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return one nearest neighbour `b` for each set `a`, if any reaches the threshold.

    Interchangeable candidate sets are reduced to a few representatives, so a million identical
    sets produce two million pairs instead of half a trillion.
    """
    index = _PrefixIndex(df, threshold, min_size)
    candidates = index.candidates(index.prefixes, index.representatives(), "a != b")
    nearest = top_n_per_group(
        index.verified(candidates), ["a"], [F.desc("similarity"), "b"], 1
    )
    return index.set_ids.decode(nearest.drop("rank"), "a", "b")


def _octave(size: str) -> str:
    """Return SQL for a log2 size bucket. Rare members are in too few sets to need bucketing."""
    return f"if(frequency > {_RARE_UP_TO}, int(log2({size})), 0)"


class _PrefixIndex:
    """An index of each set's prefix members, with the statistics used to filter candidates.

    `rest` is the length of the suffix starting at the current member, and `rest_low` and
    `rest_high` are hashes of that suffix. Each prefix is extended by `slack` members, so similar
    sets must have `slack` additional prefix matches.
    """

    def __init__(self, df: DataFrame, threshold: float, min_size: int) -> None:
        if not 0 < threshold <= 1:
            raise ValueError(f"threshold must lie in (0, 1], got {threshold}")
        self.ratio = Fraction(str(threshold)).limit_denominator(10**6)
        numer, denom = self.ratio.as_integer_ratio()
        self.set_ids = DictionaryEncoder.fit(df, "set_id")
        member_ids = DictionaryEncoder.fit(df, "member")
        hashed = df.select(
            self.set_ids.codes.of("set_id").alias("set_id"),
            member_ids.codes.of("member").alias("member"),
        )
        encoded = member_ids.encode(
            self.set_ids.encode(hashed, "set_id"), "member", probe=hashed
        )
        self.members = materialize(encoded.distinct())
        self.hot_sets = HotKeys.find(self.members, ["set_id"])

        frequencies = self.members.groupBy("member").agg(
            F.expr("count(*) AS frequency")
        )
        summaries = self.members.groupBy("set_id").agg(
            F.expr("count(*) AS size"),
            F.expr(f"count(*) * {numer} DIV {4 * denom} AS slack"),
            F.expr("bit_xor(xxhash64(member)) AS fingerprint"),
            *(
                F.expr(
                    f"bit_xor(shiftleft(1L, hash('{bitmap}', member) & 63)) AS {bitmap}"
                )
                for bitmap in _BITMAPS
            ),
        )
        self.summaries = materialize(summaries.filter(F.col("size") >= min_size))
        enriched = self.hot_sets.join(
            skew_join(self.members, frequencies, ["member"]), self.summaries
        )
        suffix_sums = {
            "rest": F.lit(1),
            "rest_low": F.hash("member"),
            "rest_high": F.shiftright(F.xxhash64("member"), 32),
        }
        with_suffixes = with_running_sums(
            enriched, [F.desc("frequency"), "member"], suffix_sums, self.hot_sets
        )
        self.smallest_partner = (
            f"greatest({min_size}, (size * {numer} + {denom - 1}) DIV {denom})"
        )
        self.prefixes = materialize(
            with_suffixes.filter(
                self._suffices("rest + slack", "size", self.smallest_partner)
            )
        )

    def _suffices(self, overlap: str, size: str, other_size: str) -> str:
        """Return SQL that checks an overlap against the Jaccard threshold in integer arithmetic."""
        numer, denom = self.ratio.as_integer_ratio()
        return f"({overlap}) * {numer + denom} >= {numer} * ({size} + {other_size})"

    def short_prefixes(self) -> DataFrame:
        """Return the shorter prefixes needed to match only sets of equal or greater size."""
        return self.prefixes.filter(self._suffices("rest + slack", "size", "size"))

    def representatives(self) -> DataFrame:
        """Return a few representative prefix rows for each member, set size and suffix.

        The limit is at least two per group, since one may be a self-match. Sets with the same size
        and suffix are equally similar to any set that first matches them at the start of that
        suffix, so the dropped rows could never give a better match. However, truncating a prefix
        reduces its slack by the same amount and makes verification more expensive. Groups with more
        slack therefore retain more sets, unless those sets are exact duplicates.
        """
        numer, denom = self.ratio.as_integer_ratio()
        prefixes = self.prefixes.drop(*_BITMAPS)
        deduped = top_n_per_group(
            prefixes, ["member", "size", "fingerprint"], ["set_id"], 2
        )
        suffix_keys = ["member", "size", "rest_low", "rest_high"]
        ranked = top_n_per_group(
            deduped.drop("rank"), suffix_keys, ["set_id"], _MOST_OF_A_KIND
        )
        selected = ranked.filter(f"rank <= 2 + {_KEPT_PER_SLACK} * slack")
        selected = materialize(selected.select("set_id", "member", "frequency", "rest"))
        prefix_ends = selected.groupBy("set_id").agg(F.expr("min(rest) AS last_rest"))
        prefix_ends = prefix_ends.join(self.summaries, "set_id")
        size_sum = f"(size + {self.smallest_partner})"
        min_overlap = (
            f"({size_sum} * {numer} + {numer + denom - 1}) DIV {numer + denom}"
        )
        slack = F.expr(f"greatest(0, {min_overlap} - last_rest)")
        return self.hot_sets.join(selected, prefix_ends).withColumn("slack", slack)

    def candidates(
        self, query_df: DataFrame, index_df: DataFrame, condition: str
    ) -> DataFrame:
        """Return the pairs of query set `a` and indexed set `b` that pass all filters."""
        slack = "least(a_slack, b_slack)"
        hamming_dists = ", ".join(
            f"bit_count(a_{bitmap} ^ b_{bitmap})" for bitmap in _BITMAPS
        )
        max_overlap = f"""least(
            a_size,
            b_size,
            least(a_rest, b_rest) + {slack},
            (a_size + b_size - greatest({hamming_dists})) DIV 2)"""
        matches = skew_join(
            self._side(query_df, "a", "b"),
            self._side(index_df, "b", "a"),
            ["member", "a_octave", "b_octave"],
        )
        return (
            matches.filter(
                f"{self._suffices(max_overlap, 'a_size', 'b_size')} AND {condition}"
            )
            .groupBy(
                "a",
                "b",
                F.expr("a_size + b_size AS sizes"),
                F.expr(f"{slack} AS slack"),
            )
            .count()
            .filter("count > slack")
            .select("a", "b", "sizes")
        )

    def _side(self, prefixes: DataFrame, side: str, other_side: str) -> DataFrame:
        """Build one side of the join, replicating each prefix row per size bucket it can match.

        Frequent members come late in a set, where only the smallest candidates can still qualify.
        """
        numer, denom = self.ratio.as_integer_ratio()
        max_match_size = (
            f"least(rest + slack, size) * {numer + denom} DIV {numer} - size"
        )
        size_buckets = (
            f"sequence({_octave(self.smallest_partner)}, {_octave(max_match_size)})"
        )
        return prefixes.selectExpr(
            "member",
            f"set_id AS {side}",
            *(
                f"{name} AS {side}_{name}"
                for name in ("size", "slack", "rest", *_BITMAPS)
            ),
            f"{_octave('size')} AS {side}_octave",
            f"explode({size_buckets}) AS {other_side}_octave",
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Compute each candidate pair's exact overlap and keep those that meet the threshold."""
        candidates = materialize(candidates)
        a_members = self.hot_sets.under("a").join(
            self.members.toDF("a", "member"), candidates
        )
        # Many similar sets match the same few representatives, which skews the join on `b`.
        hot_keys = HotKeys.find(candidates, ["b"])
        return (
            hot_keys.join(
                a_members,
                self.members.toDF("b", "member"),
                "left_semi",
                also=["member"],
            )
            .groupBy("a", "b", "sizes")
            .agg(F.expr("count(*) AS shared"))
            .filter(self._suffices("shared", "sizes", "0"))
            .selectExpr("a", "b", "shared", "shared / (sizes - shared) AS similarity")
        )
