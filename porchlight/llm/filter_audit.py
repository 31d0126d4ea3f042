"""Audit overlap between corpus filters: removal counts for every filter order, and each filter's Shapley value.

What a filter removes depends on which filters ran before it, but not on their order. The ``n!`` orders are therefore
paths through the lattice of ``2 ** n`` subsets, and every count belongs to an *edge*: a set of applied filters plus the
next filter. A forward pass counts the paths into each subset and a backward pass counts the paths out of it. Their
product is the number of orders through an edge, which weights the edge's removals in the filter's Shapley value.

Filters are evaluated once per document, and documents are aggregated map-side by the set of filters they fail. Later
stages work from at most ``2 ** n`` rows per group, regardless of corpus size or group skew.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from porchlight.llm.corpus import deduplicate_by_key, staged
from porchlight.operators.frames import lookup_join

# Ten filters have 5,120 edges, and their 3.6 million orders times a trillion documents still fit in 64 bits.
MAX_FILTERS = 10
# Limits the broadcast table of all steps in all orders: 322,560 rows for eight filters.
MAX_ORDERED_FILTERS = 8


def compute_text_signals(
    docs: DataFrame, extra_cols: Sequence[str] = (), symbol_regex: str = "[#$%&*|]"
) -> DataFrame:
    """Compute common text quality signals in one scan of the full texts, keeping ``doc_id`` and ``extra_cols``.

    The signals are ``n_words`` and ``n_distinct_words`` (split on ASCII whitespace, not normalised), ``n_chars`` (code
    points), ``n_capitals`` (A to Z), ``has_symbol`` (matches ``symbol_regex``) and ``is_copy`` (a smaller id has a text
    with the same SHA-256). Null text is treated as empty, and a very long text is read in full by one task. Null and
    duplicate ids are handled by :func:`~porchlight.llm.corpus.deduplicate_by_key`. Empty input returns no rows.
    """
    texts = deduplicate_by_key(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *extra_cols)
    )
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    tokenized = texts.select(F.struct("doc_id", *extra_cols), "text", words).toDF(
        "kept", "text", "words"
    )
    signals = tokenized.select(
        "kept",
        F.size("words").cast("bigint").alias("n_words"),
        F.size(F.array_distinct("words")).cast("bigint").alias("n_distinct_words"),
        F.length("text").cast("bigint").alias("n_chars"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("bigint").alias("n_capitals"),
        F.col("text").rlike(symbol_regex).alias("has_symbol"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    signals = staged(signals)
    groups = signals.groupBy("digest").agg(
        F.expr("min(kept.doc_id) AS first_id"), F.expr("count(*) AS copies")
    )
    joined = lookup_join(signals, groups.filter("copies > 1"), ["digest"], "left")
    return joined.selectExpr(
        "kept.*", *signals.columns[1:-1], "(kept.doc_id > first_id) IS TRUE AS is_copy"
    )


def count_lattice_paths(n: int) -> tuple[list[int], list[int]]:
    """Count the lattice paths into and out of each subset of ``n`` filters, indexed by bitmask."""
    full_mask = (1 << n) - 1
    paths_in = [1] + [0] * full_mask
    paths_out = [0] * full_mask + [1]
    for subset, bit in _enumerate_edges(n):
        paths_in[subset | bit] += paths_in[subset]
    for subset, bit in reversed(_enumerate_edges(n)):
        paths_out[subset] += paths_out[subset | bit]
    return paths_in, paths_out


def _enumerate_edges(n: int) -> list[tuple[int, int]]:
    return [
        (subset, 1 << i)
        for subset in range(1 << n)
        for i in range(n)
        if not subset >> i & 1
    ]


def compute_lattice_edges(
    rows: DataFrame,
    filters: Mapping[str, Column],
    group_col: Column,
    categories: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute per-group row counts for every filter applied after every subset of the others, including zero counts.

    ``filters`` maps each filter name to its condition for removing a row. ``categories`` maps names to conditions for
    rows whose removals are also counted separately. A null condition is treated as false and a null ``group_col`` as
    the empty string. Duplicate rows are all counted, and empty input returns no groups.

    Returns ``part`` (the group); ``applied``, a bitmask of applied filters whose lowest bit is the first of
    ``filters``; the next ``filter``; the number of ``orders`` that include this edge; and these row counts: ``kept``
    after the filter, ``removed`` by it, ``redundant`` (fail it but were already removed), ``unique_fails`` (fail only
    this filter), one column per category, and ``shapley``, the filter's removals summed over all orders.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    filter_names, categories = list(filters), dict(categories or {})
    fail_mask = sum(
        F.when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(filters.values())
    )
    evaluated = rows.select(
        F.coalesce(group_col.cast("string"), F.lit("")), fail_mask, *categories.values()
    )
    category_cols = [f"kind_{i}" for i in range(len(categories))]
    count_exprs = F.count("*").alias("rows"), *(
        F.count_if(col).alias(col) for col in category_cols
    )
    mask_counts = (
        evaluated.toDF("part", "failed", *category_cols)
        .groupBy("part", "failed")
        .agg(*count_exprs)
    )

    def sum_if(condition: str, count_col: str = "rows") -> Column:
        return F.expr(f"sum(if({condition}, {count_col}, 0))")

    steps = mask_counts.withColumn(
        "applied", F.expr(f"explode(sequence(0, {(1 << len(filter_names)) - 1}))")
    )
    steps = steps.select(
        "*", F.posexplode(F.lit(filter_names)).alias("place", "filter")
    )
    steps = steps.withColumn("bit", F.expr("shiftleft(1, place)")).filter(
        "applied & bit = 0"
    )
    removed_condition = "failed & (applied | bit) = bit"
    edges = steps.groupBy("part", "applied", "filter", "bit").agg(
        sum_if("failed & (applied | bit) = 0").alias("kept"),
        sum_if(removed_condition).alias("removed"),
        sum_if("failed & bit != 0 AND failed & applied != 0").alias("redundant"),
        sum_if("failed = bit").alias("unique_fails"),
        *(sum_if(removed_condition, col).alias(col) for col in category_cols),
    )
    paths_in, paths_out = (
        f"array({', '.join(map(str, counts))})"
        for counts in count_lattice_paths(len(filter_names))
    )
    weighted = edges.withColumn(
        "orders", F.expr(f"bigint({paths_in}[applied]) * {paths_out}[applied | bit]")
    )
    shapley = F.sum(F.col("orders") * F.col("removed")).over(
        Window.partitionBy("part", "filter")
    )
    return weighted.select(
        *(
            "part",
            "applied",
            "filter",
            "orders",
            "kept",
            "removed",
            "redundant",
            "unique_fails",
        ),
        *(
            F.col(col).alias(name)
            for col, name in zip(category_cols, categories, strict=True)
        ),
        shapley.alias("shapley"),
    )


def expand_filter_orders(
    edges: DataFrame, filter_names: Sequence[str], separator: str = ""
) -> DataFrame:
    """Expand the output of :func:`compute_lattice_edges` to one row per group, filter order and step.

    ``filter_names`` must list the filters in the order passed to that function. Returns ``part``, ``filter_order`` (the
    names joined by ``separator``), the 1-based ``step``, the edge's counts, and its ``filter``.
    """
    if len(filter_names) > MAX_ORDERED_FILTERS:
        raise ValueError(
            f"orders are listed for at most {MAX_ORDERED_FILTERS} filters; read the edges instead"
        )
    steps = [
        {
            "filter_order": separator.join(order),
            "step": step + 1,
            "applied": sum(1 << filter_names.index(name) for name in order[:step]),
            "filter": order[step],
        }
        for order in permutations(filter_names)
        for step in range(len(filter_names))
    ]
    steps_df = F.broadcast(
        edges.sparkSession.createDataFrame(pa.Table.from_pylist(steps))
    )
    count_cols = edges.drop("part", "applied", "filter", "orders").columns
    joined = edges.join(steps_df, ["applied", "filter"])
    return joined.select(
        "part", "filter_order", F.col("step").cast("int"), *count_cols, "filter"
    )
