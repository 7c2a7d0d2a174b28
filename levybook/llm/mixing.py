"""Build a training data mix in which each source has its target share of words, using only built-in Spark functions.

1. Concatenate each source's documents in pseudorandom order and split them into fixed-length blocks.
2. Give each source one ticket (a claim on an output slot) per target block, and shuffle the tickets across all
   shards. A shard's source counts are thus a multinomial draw, conditioned on the totals meeting the targets.
3. Map each source's slots, in output order, to its blocks with a new pseudorandom permutation per epoch.
4. Join slots to blocks on the block index.

No source is sorted or numbered in a single task, and only scalar aggregates are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levybook.llm.corpus import (
    KEY_COLUMNS,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    key_columns,
)
from levybook.llm.scratch import keep
from levybook.operators.prefix_sum import with_running_sum

Weights = Mapping[str | None, float] | Sequence[float]

_SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class MixPlan:
    """The assignment of document spans to output blocks.

    ``documents`` has one row per input row, with ``size``, ``source_size`` and its source's ``target``.

    ``spans`` has one row per document span in a block: the block's ``shard``, ``slot`` and ``epoch``, the span's
    ``offset`` in the block, and its range in document ``row_no``, given by ``first_word`` (0-based) and ``n_words``.
    """

    documents: DataFrame
    spans: DataFrame


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, weighting each ``source`` by ``weights``.

    ``weights`` is either a mapping by source name, where unlisted sources get zero, or a sequence cycled over the
    sources in code point order, nulls last. Each target is capped at ``max_epochs`` times the source's size, and the
    excess is redistributed to the other sources by weight. Targets are rounded to whole words, and no word is
    repeated until its source is exhausted. The last block of a source, and of its target, may be partial.

    Null or empty texts have size 0 and are never sampled; long texts span multiple blocks. A null source is treated
    as its own source. Ids may be null, and duplicate rows count separately. Other columns are ignored, and empty
    input produces an empty mix. The mix is deterministic given the rows and seed, regardless of order or partitioning.
    """
    sized_docs = documents.select(
        *_row_key_columns(documents),
        "doc_id",
        "source",
        F.coalesce(
            F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
        ).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    sized_docs = keep(
        sized_docs.withColumn("draw", F.xxhash64(F.lit(seed), *KEY_COLUMNS))
    )
    sources = _with_target_sizes(
        _assign_source_weights(sized_docs, weights), share, max_epochs
    )
    slots = _assign_slots(sources, block_words, shard_blocks, seed)

    doc_offsets = with_running_sum(
        sized_docs.filter("size > 0"),
        ["source_key"],
        ["draw", *KEY_COLUMNS, "row_no"],
        "size",
    )
    doc_offsets = doc_offsets.selectExpr(
        "source_key",
        "row_no",
        *KEY_COLUMNS,
        "running - size AS first",
        "running AS stop",
    )
    block_indices = F.expr(
        f"sequence(first div {block_words}, (stop - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    start = F.greatest("first", block_start)
    stop = F.least("stop", block_start + F.col("length"))
    spans = (
        doc_offsets.withColumn("block", F.explode(block_indices))
        .join(slots, ["source_key", "block"])
        .filter(start < stop)
        .select(
            *("shard", "slot", "epoch", "row_no", *KEY_COLUMNS),
            (start - block_start).alias("offset"),
            (start - F.col("first")).alias("first_word"),
            (stop - start).alias("n_words"),
        )
    )
    docs_with_targets = sized_docs.join(
        sources.select("source_key", "source_size", "target"), "source_key"
    )
    return MixPlan(
        docs_with_targets.select(
            "row_no", "doc_id", "source", "size", "source_size", "target"
        ),
        keep(spans),
    )


def _assign_source_weights(sized_docs: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per source with its ``source_size`` and ``weight``."""
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none may be negative.")
    sources = keep(
        sized_docs.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    if isinstance(weights, Mapping):
        keys = ["1" if name is None else f"0{name}" for name in weights]
        weight = F.try_element_at(
            F.map_from_arrays(F.lit(keys), F.lit(values)), "source_key"
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked = with_running_sum(
        sources.withColumn("one", F.lit(1)), [], ["source_key"], "one"
    )
    weight = F.get(F.lit(values), ((F.col("running") - 1) % len(values)).cast("int"))
    return keep(ranked.select("source_key", "source_size", weight.alias("weight")))


def _with_target_sizes(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no further source reaches its cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = next_words_per_weight


def _assign_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a source, ``epoch``, ``block`` and ``length`` to each ``slot`` of each ``shard``."""
    quotas = keep(
        sources.selectExpr(
            "source_key", "source_size", "cast(round(target) AS bigint) AS quota"
        )
        .filter("quota > 0")
        .withColumn(
            "blocks", F.expr(f"(source_size + {block_words - 1}) div {block_words}")
        )
        .withColumn(
            "rest",
            F.expr(f"(quota % source_size + {block_words - 1}) div {block_words}"),
        )
        .withColumn("tickets", F.expr("(quota div source_size) * blocks + rest"))
    )
    # Generate tickets in batches and repartition first, so that a large source is not exploded in a single task.
    shuffled_tickets = (
        with_running_sum(
            quotas.select("source_key", "tickets"), [], ["source_key"], "tickets"
        )
        .withColumn(
            "batch",
            F.explode(
                F.expr(f"sequence(running - tickets, running - 1, {shard_blocks})")
            ),
        )
        .repartition("batch")
        .withColumn(
            "ticket",
            F.explode(
                F.expr(f"sequence(batch, least(batch + {shard_blocks}, running) - 1)")
            ),
        )
        .select(
            "source_key",
            permute_index(F.col("ticket"), F.col("group_total"), F.lit(seed)).alias(
                "place"
            ),
        )
    )
    shard_counts = keep(
        shuffled_tickets.groupBy(
            "source_key", F.expr(f"place div {shard_blocks}").alias("shard")
        ).agg(
            F.count("*").alias("drawn"),
            F.sort_array(F.collect_list(F.col("place") % shard_blocks)).alias("slots"),
        )
    )
    indexed_slots = (
        with_running_sum(shard_counts, ["source_key"], ["shard"], "drawn")
        .selectExpr(
            "source_key",
            "shard",
            "running - drawn AS earlier",
            "posexplode(slots) AS (nth, slot)",
        )
        .join(quotas, "source_key")
        .withColumns(
            {
                "epoch": F.expr("(earlier + nth) div blocks"),
                "turn": F.expr("(earlier + nth) % blocks"),
            }
        )
    )
    # Permute only the full blocks. Keeping the partial block last means the word count before each slot is known.
    position = F.col("turn")
    n_full_blocks = F.expr(f"source_size div {block_words}")
    block = F.when(
        position < n_full_blocks,
        permute_index(
            position, n_full_blocks, F.xxhash64(F.lit(seed), "source_key", "epoch")
        ),
    ).otherwise(position)
    length = F.expr(
        f"least({block_words}, quota - epoch * source_size - turn * {block_words})"
    )
    return keep(
        indexed_slots.select(
            "shard",
            "slot",
            "source_key",
            "epoch",
            block.alias("block"),
            length.alias("length"),
        )
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of the integers in ``[0, size)``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table and supports any size.
    """

    def swap_or_not(value: Column, round_no: Column) -> Column:
        partner = F.pmod(
            F.shiftrightunsigned(F.xxhash64(key, round_no), 1) - value, size
        )
        return F.when(
            F.xxhash64(key, round_no, F.greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def compute_document_usage(mix: MixPlan) -> DataFrame:
    """Return ``mix.documents`` with ``taken``, the number of words sampled from each document, including repeats."""
    sampled_counts = mix.spans.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    return (
        mix.documents.join(sampled_counts, "row_no", "left")
        .fillna({"taken": 0})
        .drop("row_no")
    )


def build_mixed_blocks(documents: DataFrame, mix: MixPlan) -> DataFrame:
    """Build the output blocks: one row per ``shard`` and ``slot``, with its ``source`` and ``words``."""
    spans_by_doc = mix.spans.groupBy("row_no", *KEY_COLUMNS).agg(
        F.collect_list(F.struct("*")).alias("parts")
    )
    span_words = F.slice("words", F.col("part.first_word") + 1, F.col("part.n_words"))
    return (
        _join_documents(spans_by_doc, documents.select("doc_id", "text", "source"))
        .select(
            "row.source",
            "parts",
            F.regexp_extract_all("row.text", F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .withColumn("part", F.explode_outer("parts"))
        .select(
            "part.shard",
            "part.slot",
            "source",
            F.struct("part.offset", span_words.alias("words")).alias("piece"),
        )
        .groupBy("shard", "slot", "source")
        .agg(F.flatten(F.sort_array(F.collect_list("piece"))["words"]).alias("words"))
    )


def build_mixed_documents(documents: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the mix as rows of ``documents``, with one row per document and epoch in which it is sampled.

    Fully sampled documents are unchanged. Otherwise ``text`` keeps only the sampled words, each with its
    trailing whitespace, and ``n_chars`` is updated if that column exists.
    """
    doc_epochs = mix.spans.groupBy("row_no", *KEY_COLUMNS, "epoch").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("parts"),
        F.sum("n_words").alias("taken"),
    )
    doc_epochs = doc_epochs.join(mix.documents.select("row_no", "size"), "row_no")

    def is_sampled(_: Column, index: Column) -> Column:
        return F.exists(
            "parts",
            lambda span: (span.first_word <= index)
            & (index < span.first_word + span.n_words),
        )

    words = F.regexp_extract_all(
        "row.text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    partial_text = F.when(
        F.col("taken") < F.col("size"), F.array_join(F.filter(words, is_sampled), "")
    )
    columns = {name: F.col("row")[name] for name in documents.columns}
    columns["text"] = F.coalesce("cut", "row.text")
    if "n_chars" in columns:
        columns["n_chars"] = F.coalesce(
            F.length("cut").cast(documents.schema["n_chars"].dataType), "row.n_chars"
        )
    return (
        _join_documents(doc_epochs, documents)
        .withColumn("cut", partial_text)
        .select([column.alias(name) for name, column in columns.items()])
    )


def _join_documents(keyed_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Join in each document as the struct column ``row``, deduplicating documents on id, source and text."""
    rows = documents.select(*_row_key_columns(documents), F.struct("*").alias("row"))
    is_first = (
        F.row_number().over(Window.partitionBy(*KEY_COLUMNS).orderBy(*KEY_COLUMNS)) == 1
    )
    return keyed_df.join(
        rows.withColumn("first", is_first).filter("first"), KEY_COLUMNS
    )


def _row_key_columns(documents: DataFrame) -> list[Column]:
    key_id, _ = key_columns(documents)
    return [
        key_id,
        F.xxhash64("text", F.col("source").isNull(), "source").alias("key_sum"),
    ]
