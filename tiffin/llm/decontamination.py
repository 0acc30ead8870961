"""Detect benchmark passages in a corpus with a prefix-filtered set join, using only built-ins.

Each window of a benchmark item is a set of word shingles with their offsets. A document span that
matches enough of them must match one of the rarest few, the window's prefix. Only prefixes are
therefore joined to the corpus, so a common phrase never fans out to every window containing it.
Length and position filters prune most candidates; the rest are verified shingle by shingle.

Texts are tokenized once and never shuffled. Hashes are used only to rule out candidates; shingle
matches are confirmed by comparing text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from tiffin.llm.corpus import (
    IDENTITY,
    ascii_lower,
    document_key_columns,
    save,
    exclude_documents,
)
from tiffin.operators.joins import skew_join

# Listed individually: Java regex uses a lookup table for single characters but scans ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# Matches runs of digits, ASCII letters and non-ASCII characters.
WORD = f"[^{_SEPARATORS}]+"
# Benchmark shingles are broadcast up to this in-memory size and shuffled above it.
BROADCAST_BYTES = 128 << 20
_BYTES_PER_ENTRY = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    shingle: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Return ``doc_id``, document key, ``n_words``, ``n_hit`` and ``item_ids`` per row of ``docs``.

    A window is ``window_size`` consecutive words of a ``benchmark`` item (``item_id``, ``text``),
    or the whole item if it is shorter. It matches a document span of the same length that contains
    at least the fraction ``containment`` of its shingles at the same offsets; 1 requires the exact
    word sequence. ``n_hit`` counts the words covered by any match, and ``item_ids`` are sorted and
    distinct.

    Null and empty texts have no words, in either input. An item with a null id counts toward
    ``n_hit`` but is omitted from ``item_ids``. Duplicate documents each produce a row; duplicate
    items count once. An empty benchmark produces no matches.
    """
    if min(window_size, shingle) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "lengths must be positive and containment above 0 and at most 1"
        )
    windows = save(_build_benchmark_windows(benchmark, window_size), "windows")
    window_shingles = save(
        _build_window_shingles(windows, shingle, containment), "members"
    )
    scanned = save(_find_shingle_matches(docs, window_shingles), "shingles")
    matches = scanned.filter("shingle IS NOT NULL").select(
        *IDENTITY, "n_words", "position", "shingle"
    )

    candidates = (
        matches.join(_select_prefix_shingles(window_shingles, matches), "shingle")
        .withColumn("start", expr("position - offset"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .select(*IDENTITY, "window", "start")
        .distinct()
    )
    occurrences = save(
        _verify_candidates(candidates, window_shingles, matches), "occurrences"
    )
    matched_items = (
        occurrences.join(windows, "window")
        .groupBy(*IDENTITY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    hits = _count_covered_words(occurrences).join(matched_items, IDENTITY)
    return skew_join(scanned.filter("opens"), hits, IDENTITY).select(
        "doc_id",
        *IDENTITY,
        col("n_words").cast("long"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark window, leaving the rest unchanged."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window_size).filter("n_hit > 0")
    )


def _extract_words() -> Column:
    text = ascii_lower(coalesce("text", lit("")))
    return regexp_extract_all(text, lit(WORD), 0).alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return distinct ``item_id`` and ``window`` pairs, each window as space-separated words."""
    starts_expr = (
        f"explode(sequence(1, greatest(size(words) - {window_size} + 1, 1))) AS first"
    )
    return (
        benchmark.select("item_id", _extract_words())
        .filter("size(words) > 0")
        .selectExpr("*", starts_expr)
        .selectExpr(
            "item_id", f"array_join(slice(words, first, {window_size}), ' ') AS window"
        )
        .distinct()
    )


def _build_window_shingles(
    windows: DataFrame, shingle: int, containment: float
) -> DataFrame:
    """Explode each distinct window into ``n_shingles`` shingles, of which ``needs`` must match."""
    return (
        windows.select("window")
        .distinct()
        .withColumn("words", split("window", " "))
        .withColumn("length", size("words"))
        .withColumn("width", least("length", lit(shingle)))
        .withColumn("n_shingles", expr("length - width + 1"))
        .withColumn("needs", ceil(F.round(col("n_shingles") * containment, 9)))
        .withColumn("offset", expr("explode(sequence(0, n_shingles - 1))"))
        .withColumn("shingle", expr("array_join(slice(words, offset + 1, width), ' ')"))
        .drop("words")
    )


def _find_shingle_matches(docs: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Return every ``position`` of a benchmark ``shingle``, and one ``opens`` row per document.

    Hash collisions may produce false positives, which the later join on shingle text removes.
    """
    vocabulary = window_shingles.select("shingle", "width").distinct()
    size_estimate = F.sum(octet_length("shingle") + _BYTES_PER_ENTRY)
    widths, n_bytes = vocabulary.agg(collect_set("width"), size_estimate).first()
    widths = sorted(widths) or [1]

    positions = (
        docs.select("doc_id", *document_key_columns(), _extract_words())
        .withColumn("n_words", size("words"))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .withColumn("width", explode(lit(widths)))
        .withColumn("opens", expr(f"coalesce(position, 0) = 0 AND width = {widths[0]}"))
    )
    shingle_words = [
        when(col("width") > offset, get("words", col("position") + offset))
        for offset in range(widths[-1])
    ]
    shingle_text = concat_ws(" ", *shingle_words)
    shingle_hash = xxhash64(*shingle_words)
    if (n_bytes or 0) <= BROADCAST_BYTES:
        # The words are still available after the join, so build shingle text only on a hash match.
        shingles = window_shingles.selectExpr(
            "split(shingle, ' ') AS words", "0 AS position", "width"
        )
        hashes = broadcast(shingles.select(shingle_hash.alias("hash")).distinct())
        positions = positions.join(hashes, shingle_hash == col("hash"), "left")
        positions = positions.withColumn(
            "shingle", when(col("hash").isNotNull(), shingle_text)
        )
    else:
        positions = positions.withColumn("here", shingle_text)
        positions = positions.join(vocabulary, col("here") == col("shingle"), "left")
    return positions.filter("opens OR shingle IS NOT NULL").select(
        "doc_id", *IDENTITY, "n_words", "position", "shingle", "opens"
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, matches: DataFrame
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number of mismatches allowed."""
    frequencies = matches.groupBy("shingle").count()
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    prefixes = (
        skew_join(window_shingles, frequencies, ["shingle"])
        .withColumn("rarity", row_number().over(by_frequency))
        .filter("rarity <= n_shingles - needs + 1 AND count IS NOT NULL")
    )
    return save(prefixes.select("shingle", "window", "offset", "length"), "prefixes")


def _verify_candidates(
    candidates: DataFrame, window_shingles: DataFrame, matches: DataFrame
) -> DataFrame:
    """Keep the candidate spans that match the required number of their window's shingles."""
    return (
        candidates.join(window_shingles, "window")
        .withColumn("position", expr("start + offset"))
        .join(matches, [*IDENTITY, "position", "shingle"], "left_semi")
        .groupBy(*IDENTITY, "window", "start", "length", "needs")
        .count()
        .filter("count >= needs")
        .selectExpr(*IDENTITY, "window", "start", "start + length AS end")
    )


def _count_covered_words(occurrences: DataFrame) -> DataFrame:
    """Count the matched words in each document as ``n_hit``, without double-counting overlaps."""
    by_position = Window.partitionBy(*IDENTITY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    added = greatest(col("end") - greatest("start", previous_max_end), lit(0))
    return (
        occurrences.withColumn("added", added)
        .groupBy(*IDENTITY)
        .agg(F.sum("added").alias("n_hit"))
    )
