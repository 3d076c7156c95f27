"""Corpus mixing with hierarchical target weights, such as by domain, language and source.

A node's capacity is the token count of its leaves times the maximum number of epochs. Its budget
is allocated to its children by weight, and any excess over a child's capacity is redistributed to
its siblings. A shortfall therefore only propagates to an ancestor once its subtree is exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketlake.functions.columns import all_of, integer_divide
from marketlake.llm.ordering import add_exclusive_prefix_sum
from marketlake.operators.joins import lookup
from marketlake.storage import materialize

WILDCARD = "*"
_ADDED_COLUMNS = ("epoch", "token_start", "tokens_taken")
# Convert weights to fixed-point millionths so that budgets are exact integers at any scale.
_WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class Mixture:
    """Mixture configuration: hierarchy columns (top level first) and weights relative to siblings.

    Each key in ``weights`` is a node path, where ``WILDCARD`` matches any value. If several keys
    match, the one with the fewest wildcards takes precedence. The default weight is 1, and 0
    excludes a subtree. Each document is used at most ``max_epochs`` times.
    """

    levels: Sequence[str]
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.weights.values(), default=0) < 0
        ):
            raise ValueError(
                "a mixture needs a level, an epoch, and weights of 0 or more"
            )

    def weight(self, depth: int) -> Column:
        """Return the scaled weight of the node at ``depth`` in the ``path`` column."""
        weight = lit(_WEIGHT_SCALE)
        keys = [key for key in self.weights if len(key) == depth]
        for key in sorted(keys, key=lambda key: -key.count(WILDCARD)):
            path = col("path")
            conditions = (
                path[idx].eqNullSafe(name)
                for idx, name in enumerate(key)
                if name != WILDCARD
            )
            scaled_weight = round(self.weights[key] * _WEIGHT_SCALE)
            weight = when(all_of([lit(True), *conditions]), scaled_weight).otherwise(
                weight
            )
        return weight.cast("long")


def mix(documents: DataFrame, mixture: Mixture, budget: int | None = None) -> DataFrame:
    """Sample ``budget`` tokens (default: the corpus total) according to the mixture weights.

    ``documents`` must have ``doc_id``, ``n_tokens`` and the mixture's level columns. Each leaf's
    documents are read in a new seeded random order every epoch until its budget is filled. Each
    occurrence of a document produces a row with all its columns plus ``epoch`` (zero-based),
    ``token_start`` (its offset in the leaf's token stream) and ``tokens_taken``, which is less than
    ``n_tokens`` only for a leaf's last document. ``tokens_taken`` sums to the budget, or to the
    total capacity if that is lower.

    A null level value is its own category. Rows with null or non-positive ``n_tokens`` are never
    selected. Every row is a separate document, even with a null or duplicate id. Existing output
    columns are overwritten, and empty input produces no rows.
    """
    epoch_rows = _explode_epochs(documents.drop(*_ADDED_COLUMNS), mixture, budget)
    return _filter_within_budget(epoch_rows).select("row.*", *_ADDED_COLUMNS)


def mix_whole_documents(
    documents: DataFrame, mixture: Mixture, budget: int | None = None
) -> DataFrame:
    """Return the input rows selected by ``mix``, unchanged and once per occurrence.

    Only token counts are sorted to find each leaf's cutoff. Rows up to that cutoff are then
    filtered within their partitions, which avoids shuffling wide columns such as the text.
    """
    epoch_rows = _explode_epochs(documents, mixture, budget)
    sort_key = struct("epoch", "lot", "serial")
    cutoffs = (
        _filter_within_budget(epoch_rows.drop("row"))
        .groupBy("path")
        .agg(F.max(sort_key).alias("end"))
    )
    joined_df = lookup(epoch_rows, materialize(cutoffs, "ends"), ["path"], "inner")
    return joined_df.filter(sort_key <= col("end")).select("row.*")


def compute_leaf_budgets(leaves: DataFrame, mixture: Mixture, budget: int) -> DataFrame:
    """Compute each leaf's ``budget`` from its ``path`` and ``tokens``, omitting excluded leaves."""
    depths = range(1, len(mixture.levels) + 1)
    included_leaves = leaves.filter(
        all_of(mixture.weight(depth) > 0 for depth in depths)
    )
    allocations = None
    for depth in depths:
        nodes = included_leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            (F.sum("tokens") * mixture.max_epochs).alias("supply")
        )
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": mixture.weight(depth)}
        )
        if allocations is None:
            allocations = _allocate_child_budgets(nodes.withColumn("pot", lit(budget)))
        else:
            allocations = _allocate_child_budgets(
                nodes.join(allocations.toDF("parent", "pot"), "parent")
            )
    return allocations


def _explode_epochs(
    documents: DataFrame, mixture: Mixture, budget: int | None
) -> DataFrame:
    """Repeat each ``row`` for every ``epoch`` its leaf starts, adding the hash sort key ``lot``.

    ``serial`` breaks ties on ``lot``. It is materialized so that it stays stable across reads.
    """
    rows = documents.select(
        struct("*").alias("row"),
        "doc_id",
        array(*(col(level).cast("string") for level in mixture.levels)).alias("path"),
        col("n_tokens").cast("long").alias("size"),
    )
    indexed_df = rows.withColumn("serial", monotonically_increasing_id())
    rows = materialize(indexed_df, "mixing").filter(col("size") > 0)
    leaves = materialize(
        rows.groupBy("path").agg(F.sum("size").alias("tokens")), "leaves"
    )
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    leaf_budgets = (
        compute_leaf_budgets(leaves, mixture, budget)
        .filter(col("budget") > 0)
        .join(leaves, "path")
    )
    epochs = sequence(
        lit(0), integer_divide(col("budget") - 1, col("tokens")).cast("int")
    )
    joined_df = lookup(rows, materialize(leaf_budgets, "budgets"), ["path"], "inner")
    sort_key = xxhash64(lit(mixture.seed), "epoch", "doc_id", "size")
    return joined_df.withColumn("epoch", explode(epochs)).withColumn("lot", sort_key)


def _filter_within_budget(epoch_rows: DataFrame) -> DataFrame:
    """Add token offsets and keep the rows that start within their leaf's budget."""
    keyed_df = epoch_rows.withColumn("lap", struct("path", "epoch"))
    offsets_df = add_exclusive_prefix_sum(
        keyed_df, "lap", col("lot"), col("size"), "before", ties=["serial"]
    )
    token_start = col("epoch") * col("tokens") + col("before")
    tokens_taken = least("size", col("budget") - token_start)
    return offsets_df.withColumns(
        {"token_start": token_start, "tokens_taken": tokens_taken}
    ).filter(tokens_taken > 0)


def _allocate_child_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate each parent's budget (``pot``) to its children by ``weight``, capped at ``supply``.

    Children reach capacity in ascending order of ``supply / weight``. Uncapped children split the
    remaining budget, rounding on cumulative weight so that no tokens are lost.
    """
    parent_window = Window.partitionBy("parent").orderBy(
        col("supply") / col("weight"), "path"
    )
    running_window = parent_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = parent_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capacity = col("supply")
    weight = col("weight")
    parent_budget = col("pot")
    remaining_budget = parent_budget - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    flagged_df = nodes.withColumn(
        "short",
        _multiply_as_decimal(capacity, remaining_weight)
        <= _multiply_as_decimal(remaining_budget, weight),
    )

    uncapped_budget = parent_budget - F.sum(
        when(col("short"), capacity).otherwise(0)
    ).over(full_window)
    uncapped_weight = F.sum(when(~col("short"), weight))
    running_weight = uncapped_weight.over(running_window)
    total_weight = uncapped_weight.over(full_window)
    allocation = integer_divide(
        _multiply_as_decimal(uncapped_budget, running_weight), total_weight
    ) - integer_divide(
        _multiply_as_decimal(uncapped_budget, running_weight - weight), total_weight
    )
    return flagged_df.select(
        "path", when(col("short"), capacity).otherwise(allocation).alias("budget")
    )


def _multiply_as_decimal(tokens: Column, weight: Column) -> Column:
    return tokens.cast("decimal(19,0)") * weight.cast("decimal(18,0)")
