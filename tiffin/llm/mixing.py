"""Mixing sources to target weights, with built-in functions only.

Each source's words are packed end to end into blocks of a fixed length. Every slot of an output
shard draws a source, which gives the shard multinomial source counts; the draws are conditioned on
the sources' totals, so targets are met to the word. A source's n-th draw is mapped through a
pseudorandom permutation, a new one in each epoch, to a block index, and blocks are joined by it.

Planning moves only sizes and offsets. Texts are joined in when blocks or passages are asked for.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tiffin.llm.corpus import IDENTITY, document_key_columns, save
from tiffin.llm.words import WORD_PATTERN
from tiffin.operators.joins import skew_join
from tiffin.operators.ordering import with_running_total, sum_preceding

_SHUFFLE_PASSES = 24
_TICKETS_PER_CELL = 64
_WORD_AND_SPACE_PATTERN = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``origin`` is the source in a struct, which makes null a joinable value."""

    # One row per input row: doc_id, its identity, origin, size, and start within the source.
    documents: DataFrame
    # One row per source: origin, source_size and target.
    sources: DataFrame
    # One row per drawn block and document in it: shard, slot, epoch, the document's columns and
    # the range from first_word to before end_word that the block takes of it.
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Per row ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``."""
        place = ["origin", "start", "size"]
        sums = self.pieces.groupBy(*place).agg(
            expr("sum(end_word - first_word) AS taken")
        )
        return (
            skew_join(self.documents, sums, place)
            .join(self.sources, "origin")
            .withColumn("taken", coalesce("taken", lit(0)))
            .select("doc_id", "size", "source_size", "target", "taken", "origin.source")
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """The mix as training blocks: ``shard``, ``slot``, ``source`` and ``words``."""
        cut = struct("shard", "slot", "start", "first_word", "end_word")
        return (
            self._with_rows(self.pieces, cut, docs)
            .withColumn("words", regexp_extract_all("row.text", lit(WORD_PATTERN), 0))
            .select("origin", "words", inline("cuts"))
            .withColumn(
                "words", expr("slice(words, first_word + 1, end_word - first_word)")
            )
            .groupBy("shard", "slot", col("origin.source").alias("source"))
            .agg(
                expr(
                    "flatten(sort_array(collect_list(struct(start, words))).words) AS words"
                )
            )
        )

    def passages(self, docs: DataFrame) -> DataFrame:
        """The mix as rows of ``docs``: one for each epoch and unbroken run of words taken.

        A document taken whole keeps its text; otherwise ``text`` is the run, spaced as it was.
        Rows that agree in id, text and source all get the other columns of one of them.
        """
        visit = [*IDENTITY, "origin", "start", "size", "epoch"]
        runs = (
            self.pieces.withColumn("length", expr("end_word - first_word"))
            .withColumn(
                "skipped",
                col("first_word") - sum_preceding("length", visit, "first_word"),
            )
            .groupBy(*visit, "skipped")
            .agg(
                F.min("first_word").alias("first_word"), F.sum("length").alias("length")
            )
        )
        cut = struct("first_word", "length", expr("length = size AS whole"))
        words = regexp_extract_all("row.text", lit(_WORD_AND_SPACE_PATTERN), 0)
        text = expr(
            "IF(whole, row.text, array_join(slice(words, first_word + 1, length), ''))"
        )
        return (
            self._with_rows(runs, cut, docs)
            .withColumn("words", when(array_contains("cuts.whole", False), words))
            .select("row", "words", inline("cuts"))
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )

    @staticmethod
    def _with_rows(parts: DataFrame, cut: Column, docs: DataFrame) -> DataFrame:
        """Each packed document's ``cuts`` beside its ``row``, so that its text is split once."""
        key = [*IDENTITY, "origin"]
        cuts = parts.groupBy(*key, "start").agg(collect_list(cut).alias("cuts"))
        rows = docs.select(
            *document_key_columns(), _source_join_key(), struct("*").alias("row")
        )
        return cuts.join(rows.dropDuplicates(key), key)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_length: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times all words of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` has ``source`` and ``weight``. No source is read more than ``max_epochs`` times;
    what it cannot supply is shared among the others by weight. Only a source's last block and its
    last draw may be short. The plan depends on the rows and the seed, not on their order.

    Null is a source like any other. Nothing is taken from a source without a positive weight, and
    repeated weights add up. Null and empty texts have size 0. Repeated rows are packed one after
    the other. No rows give an empty mix.
    """
    if min(max_epochs, block_length, shard_blocks) < 1 or share < 0:
        raise ValueError(
            "epochs and lengths must be positive, and the share not negative"
        )
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sizes = save(
        docs.select(
            "doc_id", *document_key_columns(), _source_join_key(), size.alias("size")
        ),
        "sizes",
    )
    sources = save(_targets(sizes, weights, share, max_epochs), "sources")
    packed = with_running_total(sizes, ["origin"], IDENTITY, "size", "end")
    documents = packed.withColumn("start", expr("end - size")).drop("end")

    draws = _assign_draws(sources, block_length, shard_blocks, seed)
    blocks = (
        f"sequence(start DIV {block_length}, (start + size - 1) DIV {block_length})"
    )
    pieces = (
        documents.filter("size > 0")
        .withColumn("block", explode(expr(blocks)))
        .join(_assign_blocks(draws, block_length, seed), ["origin", "block"])
        .withColumn("first_word", expr(f"greatest(block * {block_length} - start, 0)"))
        .withColumn(
            "end_word", expr(f"least(block * {block_length} + length - start, size)")
        )
        .filter("first_word < end_word")
        .drop("length")
    )
    return MixPlan(documents, sources, pieces)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Where the pseudorandom permutation named by ``key`` sends ``index``, from 0 to size - 1.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no table or
    sort and fits any size: each pass pairs up all indexes and tosses a coin for every pair.
    """

    def swap_or_not(place: Column, number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, number), size) - place, size)
        coin = xxhash64(key, number, greatest(place, partner))
        return when(coin < 0, partner).otherwise(place)

    passes = sequence(lit(1), lit(_SHUFFLE_PASSES))
    return aggregate(passes, index.cast("long"), swap_or_not)


def _source_join_key() -> Column:
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Water filling, on one row per source.

    Sources run dry in the order of their limit per weight. Supposing that the first k do gives a
    level of words per weight for the rest, and the highest such level is the true one.
    """
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
        .withColumn("most", expr(f"IF(weight IS NULL, 0, source_size * {max_epochs})"))
    )
    everything = Window.partitionBy()
    drying = everything.orderBy(try_divide("most", "weight"), "origin")
    dry = drying.rowsBetween(Window.unboundedPreceding, -1)
    dry_words, dry_weight = (
        coalesce(F.sum(of).over(dry), lit(0)) for of in ("most", "weight")
    )
    level = try_divide(
        F.sum("source_size").over(everything) * float(share) - dry_words,
        F.sum("weight").over(everything) - dry_weight,
    )
    target = least(col("most"), F.max("level").over(everything) * col("weight"))
    return sources.withColumn("level", level).select(
        "origin", "source_size", target.cast("double").alias("target")
    )


def _assign_draws(
    sources: DataFrame, block_length: int, shard_blocks: int, seed: int
) -> DataFrame:
    """For each slot of each shard its source, and the number of that source's ``draw``.

    A source puts one ticket into an urn for each block that it owes, and the slots empty the urn
    in permuted order. Tickets are joined to their sources through cells of equal size.
    """
    up = f"+ {block_length - 1}) DIV {block_length}"
    owed = f"quota DIV source_size * per_epoch + (quota % source_size {up}"
    urn = (
        sources.withColumn("quota", F.round("target").cast("long"))
        .filter("quota > 0")
        .withColumn("per_epoch", expr(f"(source_size {up}"))
        .withColumn("tickets", expr(owed))
        .withColumn("low", sum_preceding("tickets", [], "origin"))
        .withColumn("high", expr("low + tickets - 1"))
    )
    total = urn.agg(F.sum("tickets")).first()[0] or 0
    cells = f"sequence(low DIV {_TICKETS_PER_CELL}, high DIV {_TICKETS_PER_CELL})"
    counts = (
        sources.sparkSession.range(total)
        .withColumn("ticket", permute_index(col("id"), lit(max(total, 1)), lit(seed)))
        .withColumn("cell", expr(f"ticket DIV {_TICKETS_PER_CELL}"))
        .join(urn.withColumn("cell", explode(expr(cells))), "cell")
        .filter("ticket BETWEEN low AND high")
        .groupBy("origin", expr(f"id DIV {shard_blocks} AS shard"))
        .agg(expr(f"sort_array(collect_list(id % {shard_blocks})) AS slots"))
        .withColumn("drawn", F.size("slots"))
    )
    return (
        with_running_total(counts, ["origin"], ["shard"], "drawn", "drawn_so_far")
        .join(urn, "origin")
        .select("*", posexplode("slots").alias("place", "slot"))
        .withColumn("draw", expr("drawn_so_far - drawn + place"))
    )


def _assign_blocks(draws: DataFrame, block_length: int, seed: int) -> DataFrame:
    """The ``block`` that each draw takes and its ``length``. A short block ends its epoch."""
    index = col("index")
    full_blocks = expr(f"source_size DIV {block_length}")
    shuffled = permute_index(index, full_blocks, xxhash64(lit(seed), "origin", "epoch"))
    left = expr(
        f"least(source_size, quota - epoch * source_size) - index * {block_length}"
    )
    return draws.withColumns(
        {"epoch": expr("draw DIV per_epoch"), "index": expr("draw % per_epoch")}
    ).select(
        "shard",
        "slot",
        "origin",
        "epoch",
        when(index < full_blocks, shuffled).otherwise(index).alias("block"),
        least(left, lit(block_length)).alias("length"),
    )
