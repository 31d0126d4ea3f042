"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of ``gram`` words is hashed, and the fingerprint of a window of ``window`` words is its minimum hash.
Equal windows have equal fingerprints, so no shared passage of that length is missed. Adjacent windows usually share a
fingerprint, so only about one position in three is looked up. Each hit is then expanded to the windows it represents,
which are compared word for word. Everything here runs in the JVM.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.llm.corpus import (
    covered_spans,
    deduplicate_by_key,
    get_unique_doc_texts,
    staged,
    total_span_length,
    without,
)
from porchlight.operators.frames import lookup_join

# Benchmark fingerprints are bucketed into this many slots, which bounds the broadcast size for any benchmark.
PREFILTER_SLOTS = 1 << 23
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
# Each document has a sentinel row at this position, which always passes the prefilter and holds its word count.
_HEADER = -1


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find the words in each document that match a window of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of an item. A shorter item is a single window, and an item without words has no windows.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit``, the ``spans`` of matched word positions, and the
    sorted, distinct ``item_ids`` that matched. A null text has no words. An item with a null id can match but is not
    listed. Null and duplicate document ids are handled as in :func:`deduplicate_by_key`. Either table may be empty.
    Even a very long text is winnowed by a single task, and only its candidate fingerprints are passed downstream.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    windows = staged(_build_benchmark_windows(benchmark, window, gram))
    short_lengths = [
        row.length
        for row in windows.filter(f"length < {window}")
        .select("length")
        .distinct()
        .collect()
    ]
    candidates = staged(
        _prefilter_fingerprints(
            get_unique_doc_texts(docs), windows, window, gram, short_lengths
        )
    )

    fingerprints = windows.select("fingerprint", "length").distinct()
    hits = lookup_join(
        candidates.filter(f"start != {_HEADER}"),
        fingerprints,
        fingerprints.columns,
        "left_semi",
    )
    matches = lookup_join(
        _expand_hits_to_windows(hits), windows, ["fingerprint", "length", "passage"]
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "length")).alias("windows"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    positions = F.expr(
        "flatten(transform(windows, w -> sequence(w.start, w.start + w.length - 1)))"
    )
    spans = matches_by_doc.withColumn(
        "positions", F.sort_array(F.array_distinct(positions))
    ).select("doc_id", "item_ids", covered_spans(F.col("positions"), 1).alias("spans"))
    word_counts = candidates.filter(f"start = {_HEADER} AND length = {window}").select(
        "doc_id", "n_words"
    )
    report = word_counts.join(spans, "doc_id", "left").withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )
    return report.select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        "spans",
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by :func:`find_benchmark_overlap`, keeping all columns."""
    return without(
        deduplicate_by_key(docs),
        find_benchmark_overlap(docs, benchmark, window, gram).filter("n_hit > 0"),
    )


def _with_ngram_hashes(rows: DataFrame, key: str, gram: int) -> DataFrame:
    normalised_text = F.translate(
        "text", ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    tokenised = rows.select(
        key, F.array_remove(F.split(normalised_text, " "), "").alias("words")
    )
    hashed = tokenised.withColumn(
        "hashes", F.expr("transform(words, word -> xxhash64(word))")
    )
    return hashed.withColumn(
        "grams", F.transform("hashes", lambda _, start: _ngram_hash(start, gram))
    )


def _ngram_hash(start: Column, gram: int) -> Column:
    return F.xxhash64(*(F.get("hashes", start + i) for i in range(gram)))


def _min_ngram_hash(start: Column, count: int) -> Column:
    ngram_hashes = [F.get("grams", start + i) for i in range(count)]
    return F.least(*ngram_hashes) if count > 1 else ngram_hashes[0]


def _build_benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return every window of every item. An item too short to winnow uses its first n-gram hash as its fingerprint."""
    items = _with_ngram_hashes(benchmark, "item_id", gram).withColumn(
        "length", F.least(F.size("words"), F.lit(window))
    )
    exploded = items.withColumn(
        "start",
        F.expr("explode(IF(length > 0, sequence(0, size(words) - length), array()))"),
    )
    min_hash = _min_ngram_hash(F.col("start"), window - gram + 1)
    return exploded.select(
        F.when(F.col("length") == window, min_hash)
        .otherwise(F.get("grams", 0))
        .alias("fingerprint"),
        "length",
        F.expr("array_join(slice(words, start + 1, length), ' ') AS passage"),
        "item_id",
    ).distinct()


def _prefilter_fingerprints(
    docs: DataFrame,
    windows: DataFrame,
    window: int,
    gram: int,
    short_lengths: list[int],
) -> DataFrame:
    """Return document fingerprints that may occur in the benchmark, each with the words of the windows it represents.

    ``short_lengths`` lists the lengths of items shorter than ``window``. For these, every position is looked up.
    """
    start = F.col("start")
    length = F.col("length")
    min_hash = F.col("least")
    grams_per_window = window - gram + 1
    exploded = (
        _with_ngram_hashes(docs, "doc_id", gram)
        .withColumn("length", F.explode(F.lit([window, *short_lengths])))
        .withColumn(
            "start",
            F.expr(
                f"explode(sequence({_HEADER}, greatest(size(words) - length, {_HEADER})))"
            ),
        )
        .withColumn("least", _min_ngram_hash(start, grams_per_window))
    )
    # Break ties by the rightmost n-gram, so one fingerprint never represents more than `grams_per_window` windows.
    is_new = (
        (start == 0)
        | (F.get("grams", start - 1) < min_hash)
        | (F.get("grams", start + grams_per_window - 1) == min_hash)
    )
    fingerprint = F.when(length == window, F.when(is_new, min_hash))
    for item_length in short_lengths:
        fingerprint = fingerprint.when(
            length == item_length, _ngram_hash(start, min(item_length, gram))
        )
    slot = F.when(start == _HEADER, _HEADER).otherwise(
        F.coalesce(_prefilter_slot(), F.lit(PREFILTER_SLOTS))
    )

    benchmark_slots = windows.select(_prefilter_slot().alias("slot")).distinct()
    prefilter = F.broadcast(
        benchmark_slots.union(
            docs.sparkSession.range(_HEADER, _HEADER + 1, numPartitions=1)
        )
    )
    context_expr = f"slice(words, start + 1, IF(length = {window}, {window + grams_per_window - 1}, length))"
    return (
        exploded.withColumn("fingerprint", fingerprint)
        .withColumn("slot", slot)
        .join(prefilter, "slot")
        .selectExpr(
            "doc_id",
            "bigint(size(words)) AS n_words",
            "start",
            "length",
            "fingerprint",
            f"IF(start = {_HEADER}, NULL, {context_expr}) AS context",
        )
    )


def _prefilter_slot() -> Column:
    return F.pmod("fingerprint", F.lit(PREFILTER_SLOTS))


def _expand_hits_to_windows(hits: DataFrame) -> DataFrame:
    shifted = hits.withColumn(
        "shift", F.expr("explode(sequence(0, size(context) - length))")
    )
    return shifted.selectExpr(
        "doc_id",
        "start + shift AS start",
        "fingerprint",
        "length",
        "array_join(slice(context, shift + 1, length), ' ') AS passage",
    )
