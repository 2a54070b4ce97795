"""Mix sources to target weights by pivotal sampling (Deville and Tillé, 1998), using only DataFrame functions.

A source sampled at 1.4 times its word count includes each document once, and a second time with probability 0.4.
Independent draws would miss the target by many documents. Instead, two undecided documents are paired, and mass
(expected words) is transferred between them, randomly and without bias, until one is selected or rejected. The other
carries over to the next pair. Small groups run in parallel, and their undecided documents move up one level of a tree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.aggregates import row_count, total
from cardpulse.llm.frames import (
    WORD_PATTERN,
    Materializer,
    join_results,
    row_key,
    scratch_tables,
    sanitize_text,
)
from cardpulse.operators.skew import join_lookup
from cardpulse.sources.workspace import checkpointed

Weights = Mapping[str | None, float] | Sequence[float]

FAN_IN = 128


def _compute_source_weights(
    units: DataFrame, weights: Weights, store: Materializer
) -> DataFrame:
    """Return one row per source, with its size and weight.

    Sources may have high cardinality, such as one per web host. Each is therefore indexed within its sorted partition,
    and only the partition sizes pass through a window and a broadcast.
    """
    sources = units.groupBy("source").agg(
        F.sum("words").alias("source_size"), row_count().alias("n_units")
    )
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return store(
            sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
        )

    position_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    sorted_sources = store(
        sources.orderBy(F.asc_nulls_last("source")).withColumns(position_cols)
    )
    offset = F.sum(row_count()).over(Window.orderBy("part")) - F.max("place") - 1
    partition_offsets = sorted_sources.groupBy("part").agg(offset.alias("shift"))
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("place") + F.col("shift")) % len(weights)
    ]
    return sorted_sources.join(F.broadcast(partition_offsets), "part").select(
        *sources.columns, weight.alias("weight")
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count, redistributing the excess from capped sources until none is left."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        sums = (
            total("source_size"),
            total(F.when(is_capped, cap)),
            total(F.when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*sums).first()
        next_estimate = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_estimate


def _pivotal_step(state: Column, incoming: Column) -> Column:
    """Transfer ``mass`` between two units, each capped at its ``words``, preserving the sum and both expectations."""
    current = state["open"]
    total_mass = current["mass"] + incoming["mass"]
    gain = F.least(current["words"] - current["mass"], incoming["mass"])
    loss = F.least(incoming["words"] - incoming["mass"], current["mass"])

    def transfer(recipient: Column, donor: Column) -> Column:
        recipient_selected = F.struct(
            donor.withField("mass", total_mass - recipient["words"]).alias("open"),
            F.concat(state["chosen"], F.array(recipient["key"])).alias("chosen"),
        )
        donor_rejected = F.struct(
            recipient.withField("mass", total_mass).alias("open"),
            state["chosen"].alias("chosen"),
        )
        return F.when(total_mass >= recipient["words"], recipient_selected).otherwise(
            donor_rejected
        )

    return F.when(
        incoming["draw"] * (gain + loss) < loss, transfer(current, incoming)
    ).otherwise(transfer(incoming, current))


def _sample_tree_level(
    undecided: DataFrame, level: int, fan_in: int, seed: int
) -> DataFrame:
    """Sample one tree level, returning a row per node with its ``chosen`` keys and its one undecided (``open``) unit.

    Long documents are paired first, so that the one left undecided tends to be short.
    """
    n_nodes = F.ceil(F.col("n_units") / fan_in)
    draw = F.shiftrightunsigned(
        F.xxhash64("key", F.lit(f"draw {seed} {level}")), 11
    ) / float(2**53)
    node_id = F.pmod(F.xxhash64("key", F.lit(f"node {seed} {level}")), n_nodes)
    members = F.sort_array(
        F.collect_list(F.struct("words", "key", "mass", draw.alias("draw"))), asc=False
    )
    groups = undecided.groupBy(
        "source", n_nodes.alias("n_units"), node_id.alias("node")
    ).agg(members.alias("members"))

    members = F.col("members")
    initial_state = F.struct(
        members[0].alias("open"), F.slice(members["key"], 1, 0).alias("chosen")
    )
    final_state = F.aggregate(
        F.slice(members, 2, F.size(members)), initial_state, _pivotal_step
    )
    return groups.select("source", "n_units", F.inline(F.array(final_state)))


def _select_extra_copy_keys(
    undecided: DataFrame, max_units: int, fan_in: int, seed: int, store: Materializer
) -> DataFrame:
    """Return the keys that get an extra copy. Each source's last undecided unit is rounded to the nearest copy."""
    selected = []
    while not selected or fan_in ** len(selected) < max_units:
        nodes = store(_sample_tree_level(undecided, len(selected), fan_in, seed))
        selected.append(nodes.select(F.explode("chosen").alias("key")))
        undecided = nodes.select(
            "source", "n_units", "open.key", "open.words", "open.mass"
        )
    return reduce(
        DataFrame.union,
        selected,
        undecided.filter(2 * F.col("mass") >= F.col("words")).select("key"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in a mix.

    A budget of ``share`` of all words is split between the sources by ``weights``: a mapping, in which a missing source
    has weight 0, or a list cycled over the sources in code point order. Each source is capped at ``max_copies`` times
    its words; the excess is redistributed to the others by weight. Adds each row's ``size`` in words, its source's
    ``source_size`` and ``target``, ``copies``, and the words ``taken``. A source misses its target by at most half a
    document.

    All draws are hashes of the row and ``seed``, so reruns and task retries are deterministic. Each tree node has about
    ``fan_in`` documents regardless of source size.

    Null is a separate source and sorts last. A null or wordless text has size 0 and no copies, and long texts are not
    truncated. Rows with the same id, text and source are sampled as one unit, and a null id is treated like any other.
    Results overwrite columns of the same name. Empty input gives empty output.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "Give weights and a share of at least 0, max_copies of at least 1 and a fan_in of at least 2"
        )
    source = F.col("source").cast("string").alias("source")
    word_count = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))
    doc_sizes = docs.select(
        row_key("source").alias("key"), source, word_count.cast("bigint").alias("size")
    )

    with scratch_tables(docs.sparkSession, "mixing") as store:
        units = store(
            doc_sizes.groupBy("key", "source", "size").agg(F.sum("size").alias("words"))
        )
        targets = store(
            _with_targets(
                _compute_source_weights(units, weights, store), share, max_copies
            )
        )
        sampling_rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0.0)
        with_mass = join_lookup(units, targets, ["source"]).withColumn(
            "mass", sampling_rate % 1 * F.col("words")
        )

        max_units = targets.agg(F.max("n_units")).first()[0] or 0
        extra_copy_keys = _select_extra_copy_keys(
            with_mass.filter(F.col("mass") > 0), max_units, fan_in, seed, store
        )
        copies = (F.floor(sampling_rate) + F.coalesce("extra", F.lit(0))).cast("int")
        plan = with_mass.join(
            extra_copy_keys.withColumn("extra", F.lit(1)), "key", "left"
        ).select(
            "key",
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
            (copies * F.col("size")).alias("taken"),
        )
        return join_results(docs, row_key("source"), checkpointed(plan))


def explode_copies(plan: DataFrame) -> DataFrame:
    """Explode a mix plan into one row per copy, numbered from 0 in ``copy``."""
    selected = plan.filter(F.col("copies") > 0)
    return selected.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
