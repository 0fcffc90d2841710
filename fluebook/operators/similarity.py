"""Exact edit-distance similarity self-join that avoids comparing all pairs.

If a string is split into ``k + 1`` segments, any string within ``k`` edits contains one of them unchanged at nearly
the same position (Li, Deng, Wang and Feng, 2011). Strings of equal length are therefore blocked into *buckets* by
segment value. Split points follow the positions where the strings differ, so segments are about equally selective
regardless of how much text is shared. A frequent segment, such as a legal form, still produces an oversized bucket.
Removing a shared segment preserves similarity, so such buckets are split recursively on the remaining text.
This bounds the number of non-matching candidates a string is compared with in any bucket.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    levenshtein,
    posexplode,
    split,
)

from fluebook.functions.columns import evaluate_once, parse_exprs
from fluebook.operators.joins import lookup_join, union_by_name
from fluebook.operators.lineage import MaterializedTable, materialize, measure

BUCKET_SIZE = 32

# Up to this length, comparing full strings is faster than trimming their common prefix and suffix first.
_SHORT_TEXT_LENGTH = 100


def find_similar_pairs(
    texts: DataFrame,
    max_edits: int,
    length_per_edit: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return one ``(a, b, distance)`` row per pair of similar ``text`` values, which must be distinct and non-null.

    A pair matches if its edit distance in code points is at most ``max_edits`` and the longer string has at least
    ``length_per_edit`` characters per edit.
    """
    if max_edits < 0 or min(length_per_edit, bucket_size) < 1:
        raise ValueError(
            "The edits cannot be negative, and the length per edit and the bucket size are positive."
        )
    scored_pairs = _with_edit_distance(
        generate_candidate_pairs(texts, max_edits, length_per_edit, bucket_size),
        max_edits,
    )
    return (
        scored_pairs.filter("distance BETWEEN 1 AND edits")
        .select("a", "b", "distance")
        .distinct()
    )


def generate_candidate_pairs(
    texts: DataFrame, max_edits: int, length_per_edit: int, bucket_size: int
) -> DataFrame:
    """Return candidates ``(a, b, edits)``, where ``b`` is longer or sorts later and ``edits`` is the allowed distance."""

    def build_entries(size_expr: str) -> DataFrame:
        bucketed = texts.selectExpr(
            "text", "text AS rest", f"{size_expr} AS size"
        ).selectExpr("*", "bigint(size) AS bucket")
        edits_expr = f"int(least({max_edits}, size div {length_per_edit})) AS edits"
        return bucketed.selectExpr("*", edits_expr).filter(
            "edits >= greatest(1, size - length(rest))"
        )

    # Index each string by its own length, and probe for strings of that length or up to max_edits longer.
    index_df = build_entries("length(text)")
    probe_df = build_entries(
        f"explode(sequence(length(text), length(text) + {max_edits}))"
    )
    index_dfs, probe_dfs = [], []
    while True:
        oversized = _find_oversized_buckets(index_df, bucket_size)
        index_dfs.append(
            lookup_join(index_df, oversized, ["bucket"], "left_anti").selectExpr(
                "bucket", "text AS b"
            )
        )
        probe_dfs.append(probe_df.selectExpr("bucket", "text AS a", "edits"))
        if not oversized.n_rows:
            break
        index_df = materialize(
            _rebucket_by_segment(
                lookup_join(index_df, oversized, ["bucket"]), may_shift=False
            )
        )
        probe_df = _rebucket_by_segment(
            materialize(lookup_join(probe_df, oversized, ["bucket"]).distinct()),
            may_shift=True,
        )
    candidates = lookup_join(
        union_by_name(probe_dfs), union_by_name(index_dfs), ["bucket"]
    )
    return candidates.filter("a < b OR length(a) < length(b)").select("a", "b", "edits")


def _with_edit_distance(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Add the Levenshtein ``distance``, or -1 if it exceeds ``max_edits``.

    Spark takes quadratic time on shared text, so the common prefix and suffix are trimmed. The distance is unaffected.
    """
    steps = "transform(sequence(int(log2(length(a))), 0), power -> shiftleft(1, power))"
    binary_search = f"aggregate({steps}, 0, (n, step) -> if({{0}}(a, n + step) = {{0}}(b, n + step), n + step, n))"
    affix_length = f"if(length(a) > {_SHORT_TEXT_LENGTH}, {binary_search}, 0)".format
    trimmed_cols = [
        expr(f"substr({col_name}, head + 1, length({col_name}) - head - tail)")
        for col_name in "ab"
    ]
    return (
        pairs.withColumn("head", expr(affix_length("left")))
        .withColumn("tail", expr(f"least({affix_length('right')}, length(a) - head)"))
        .withColumn("distance", evaluate_once(levenshtein(*trimmed_cols, max_edits)))
    )


def _find_oversized_buckets(index_df: DataFrame, bucket_size: int) -> MaterializedTable:
    """Return each ``bucket`` that needs splitting, with segment boundaries (``limits``) that balance entropy.

    A position's ``variety`` is its collision entropy: the negative log probability that two strings have the same
    character there. Every segment gets at least one varying position. A bucket with no more varying positions than
    allowed edits is not split, because all its strings already match.
    """
    oversized = measure(
        index_df.groupBy("bucket")
        .count()
        .filter(col("count") > bucket_size)
        .select("bucket")
    )
    if not oversized.n_rows:
        return oversized
    group_cols = ("bucket", "size", "edits")
    bucket_window = Window.partitionBy("bucket")
    cumulative_entropy = (
        F.sum("variety").over(bucket_window.orderBy("place")) - col("variety") / 2
    )
    varying_positions = (
        lookup_join(index_df, oversized, ["bucket"], "left_semi")
        .select(*group_cols, posexplode(split("rest", "")).alias("place", "letter"))
        .groupBy(*group_cols, "place", "letter")
        .agg(count("*").alias("n"))
        .groupBy(*group_cols, "place")
        .agg(
            *parse_exprs(
                "count(*) AS n_letters",
                "ln(pow(sum(n), 2) / sum(pow(n, 2))) AS variety",
            )
        )
        .filter("n_letters > 1")
        .withColumn(
            "part",
            floor(
                cumulative_entropy
                / F.sum("variety").over(bucket_window)
                * (col("edits") + 1)
            ),
        )
        .groupBy(*group_cols)
        .agg(expr("sort_array(collect_list(struct(place, part))) AS places"))
    )
    segment_start = (
        "greatest(size(filter(places, p -> p.part < part)), element_at(firsts, -1) + 1)"
    )
    limits_expr = f"""aggregate(
        sequence(1, edits), array(0),
        (firsts, part) -> firsts || array(least({segment_start}, size(places) - (edits + 1 - part))),
        firsts -> transform(firsts, (first, part) -> if(part = 0, 0, places[first].place)) || array(size)
    ) AS limits"""
    return measure(
        varying_positions.filter("size(places) > edits").selectExpr(
            "bucket", limits_expr
        )
    )


def _rebucket_by_segment(entries: DataFrame, may_shift: bool) -> DataFrame:
    """Explode each entry into a finer ``bucket`` per segment of ``rest``, removing that segment from ``rest``.

    ``size`` is the length of ``rest`` on the index side. At least one unchanged segment has no more edits than
    segments on either side of it, which bounds how far it can be shifted in the probe string.
    """
    length_diff = "length(rest) - size"
    shift_bounds = f"greatest(-part, {length_diff} - (edits - part)), least(part, {length_diff} + (edits - part))"
    return (
        entries.selectExpr("*", "explode(sequence(0, edits)) AS part")
        .selectExpr(
            "*",
            (
                f"explode(sequence({shift_bounds})) AS shift"
                if may_shift
                else "0 AS shift"
            ),
        )
        .selectExpr(
            "*",
            "limits[part] + shift AS skipped",
            "limits[part + 1] - limits[part] AS taken",
        )
        .filter("skipped >= 0 AND skipped + taken <= length(rest)")
        .selectExpr(
            "text",
            "left(rest, skipped) || substr(rest, skipped + taken + 1) AS rest",
            "size - taken AS size",
            "edits",
            "xxhash64(bucket, part, substr(rest, skipped + 1, taken)) AS bucket",
        )
    )
