"""The weighted category tree: parent parsing, path flattening and weights.

The tree is a fixed-size dimension (a few hundred nodes that do not grow with
the facts), so the flattened paths are broadcast to every join that needs them.
Products do grow with the data and are joined by key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import parse_id_text, r4


def category_nodes(categories: DataFrame) -> DataFrame:
    """Categories with the parent text parsed into ``parent_id`` (null for roots)."""
    return categories.select(
        "category_id",
        "name",
        "hierarchy",
        "weight",
        F.col("price").alias("base_price"),
        parse_id_text(F.col("parent")).alias("parent_id"),
    )


def category_paths(categories: DataFrame) -> DataFrame:
    """Every leaf (hierarchy 3) whose parent is an L2 node whose parent is an L1 node.

    One row per resolving leaf with the ids, names and dimension weights of the
    three levels.  Built from the fixed-size tree only.
    """
    nodes = category_nodes(categories)
    l1 = nodes.filter(F.col("hierarchy") == 1).select(
        F.col("category_id").alias("category_id_l1"),
        F.col("name").alias("category_l1"),
        F.col("weight").alias("category_l1_weight"),
    )
    l2 = nodes.filter(F.col("hierarchy") == 2).select(
        F.col("category_id").alias("category_id_l2"),
        F.col("name").alias("category_name_l2"),
        F.col("weight").alias("category_l2_weight"),
        F.col("parent_id").alias("l2_parent"),
    )
    l3 = nodes.filter(F.col("hierarchy") == 3).select(
        F.col("category_id").alias("category_id_l3"),
        F.col("name").alias("category_name_l3"),
        F.col("weight").alias("category_l3_weight"),
        F.col("parent_id").alias("l3_parent"),
    )
    return (
        l3.join(l2, F.col("l3_parent") == F.col("category_id_l2"))
        .join(l1, F.col("l2_parent") == F.col("category_id_l1"))
        .drop("l3_parent", "l2_parent")
    )


def l2_nodes(categories: DataFrame) -> DataFrame:
    """L2 nodes with their L1 parent (when that parent is an L1 node)."""
    nodes = category_nodes(categories)
    l1 = nodes.filter(F.col("hierarchy") == 1).select(
        F.col("category_id").alias("category_id_l1"),
        F.col("name").alias("category_l1"),
        F.col("weight").alias("category_l1_weight"),
    )
    l2 = nodes.filter(F.col("hierarchy") == 2).select(
        F.col("category_id").alias("category_id_l2"),
        F.col("name").alias("category_name_l2"),
        F.col("weight").alias("category_l2_weight"),
        F.col("parent_id").alias("l2_parent"),
    )
    return l2.join(l1, F.col("l2_parent") == F.col("category_id_l1"), "left")


def l1_nodes(categories: DataFrame) -> DataFrame:
    nodes = category_nodes(categories)
    return nodes.filter(F.col("hierarchy") == 1).select(
        F.col("category_id").alias("category_id_l1"),
        F.col("name").alias("category_l1"),
        F.col("weight").alias("category_l1_weight"),
    )


def flatten_hierarchy(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Resolve each product's category to its leaf, L2 and L1 nodes by parent pointers.

    Products on an L2 or L1 node, on an unknown id, without a category or on a
    broken chain do not resolve and are absent.
    """
    paths = F.broadcast(category_paths(categories))
    return products.select("product_id", "category_id").join(
        paths, F.col("category_id") == F.col("category_id_l3")
    ).select(
        "product_id",
        "category_id_l3",
        "category_name_l3",
        "category_id_l2",
        "category_name_l2",
        "category_id_l1",
        "category_l1",
        "category_l2_weight",
        "category_l1_weight",
    )


def prefix_candidate(col, divisor: int = 100):
    """``floor(id / divisor) * divisor`` in exact integer arithmetic."""
    return col - F.pmod(col, F.lit(divisor).cast("long"))


def resolve_by_prefix(df: DataFrame, categories: DataFrame, id_col: str = "category_id",
                      divisor: int = 100) -> DataFrame:
    """Add the L2 / L1 path found by id arithmetic on ``id_col``.

    The L2 id is the id with its last digits zeroed; it must be an L2 node.  L1
    is that node's parent, named only when it is an L1 node.
    """
    l2 = l2_nodes(categories).select(
        F.col("category_id_l2").alias("_l2"),
        "category_name_l2",
        F.col("l2_parent").alias("_l2_parent"),
        "category_l2_weight",
    )
    l1 = l1_nodes(categories).select(
        F.col("category_id_l1").alias("_l1"), "category_l1", "category_l1_weight"
    )
    out = (
        df.withColumn("_cand", prefix_candidate(F.col(id_col), divisor))
        .join(F.broadcast(l2), F.col("_cand") == F.col("_l2"), "left")
        .join(F.broadcast(l1), F.col("_l2_parent") == F.col("_l1"), "left")
    )
    return out.withColumn("category_id_l2", F.col("_l2")).withColumn(
        "category_id_l1", F.col("_l2_parent")
    ).drop("_cand", "_l2", "_l2_parent", "_l1")


def prefix_hierarchy(products: DataFrame, categories: DataFrame, divisor: int = 100) -> DataFrame:
    """Category resolution by id arithmetic for every product with a category id."""
    return resolve_by_prefix(
        products.filter(F.col("category_id").isNotNull()).select("product_id", "category_id"),
        categories,
        divisor=divisor,
    ).select(
        "product_id", "category_id", "category_id_l2", "category_name_l2", "category_id_l1", "category_l1"
    )


def normalize_weights(products: DataFrame) -> DataFrame:
    """Product weight as a share of its category's total weight, rounded to four places.

    The category total is a grouped sum joined back by key, so a huge category
    is pre-aggregated map-side rather than gathered into one window partition.
    """
    p = products.filter(F.col("category_id").isNotNull()).select(
        "product_id", "category_id", F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight")
    )
    totals = p.groupBy("category_id").agg(F.sum(F.col("weight")).alias("_total"))
    total = F.col("_total")
    return p.join(totals, "category_id").select(
        "product_id",
        "category_id",
        "weight",
        F.when(total != 0, r4(F.col("weight") / total)).alias("weight_share"),
    )


def propagate_weights(categories: DataFrame) -> DataFrame:
    """Absolute weight of every L2 node whose parent is an L1 node: share x parent weight."""
    l2 = l2_nodes(categories).filter(F.col("category_id_l1").isNotNull())
    return l2.select(
        F.col("category_id_l2").alias("category_id"),
        F.col("category_id_l1").alias("parent_id"),
        F.col("category_l2_weight").alias("share"),
        F.col("category_l1_weight").alias("parent_weight"),
        (F.col("category_l2_weight") * F.col("category_l1_weight")).alias("absolute_weight"),
    )


def category_root_paths(categories: DataFrame) -> DataFrame:
    """Chain of parents from the root down to every category, at any depth.

    Pointer doubling: each round joins every node's current ancestor to that
    ancestor's own chain, so depth d needs log2(d) rounds.  The loop stops when
    no chain changes (a fixed point).  A chain that reaches an unknown id or
    revisits a node is marked broken, so every chain ends.
    """
    nodes = category_nodes(categories).select("category_id", "parent_id")
    ids = nodes.select(F.col("category_id").alias("_known"))
    # State per node: the path so far (ancestors first), the topmost ancestor
    # reached and its parent (null once a root is reached).
    state = nodes.select(
        "category_id",
        F.array("category_id").alias("path"),
        F.col("parent_id").alias("frontier"),
        F.lit(False).alias("broken"),
    )
    while True:
        anc = state.select(
            F.col("category_id").alias("_anc"),
            F.col("path").alias("_anc_path"),
            F.col("frontier").alias("_anc_frontier"),
            F.col("broken").alias("_anc_broken"),
        )
        joined = state.join(F.broadcast(ids), F.col("frontier") == F.col("_known"), "left").join(
            F.broadcast(anc), F.col("frontier") == F.col("_anc"), "left"
        )
        active = F.col("frontier").isNotNull() & ~F.col("broken")
        unknown = active & F.col("_known").isNull()
        cycle = active & F.col("_known").isNotNull() & (
            F.arrays_overlap(F.col("_anc_path"), F.col("path")) | F.col("_anc_broken")
        )
        grow = active & F.col("_known").isNotNull() & ~cycle
        nxt = joined.select(
            "category_id",
            F.when(grow, F.concat(F.col("_anc_path"), F.col("path"))).otherwise(F.col("path")).alias("path"),
            F.when(grow, F.col("_anc_frontier"))
            .when(unknown | cycle, F.lit(None).cast("long"))
            .otherwise(F.col("frontier"))
            .alias("frontier"),
            (F.col("broken") | unknown | cycle).alias("broken"),
        )
        previous, state = state, nxt.cache()
        pending = state.filter(F.col("frontier").isNotNull() & ~F.col("broken")).count()
        previous.unpersist()
        if pending == 0:
            break
    return state.select(
        "category_id",
        F.when(~F.col("broken"), F.col("path")[0]).alias("root_id"),
        F.when(~F.col("broken"), F.size("path") - 1).cast("int").alias("depth"),
        F.when(~F.col("broken"), F.col("path")).alias("path"),
        "broken",
    )


def orphan_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products that reach no L1 category, with the reason."""
    nodes = category_nodes(categories).select(
        F.col("category_id").alias("_node"), F.col("hierarchy").alias("_level")
    )
    resolved = flatten_hierarchy(products, categories).select(F.col("product_id").alias("_resolved"))
    p = products.select("product_id", "category_id")
    return (
        p.join(resolved, F.col("product_id") == F.col("_resolved"), "left_anti")
        .join(F.broadcast(nodes), F.col("category_id") == F.col("_node"), "left")
        .select(
            "product_id",
            "category_id",
            F.when(F.col("category_id").isNull(), "missing")
            .when(F.col("_node").isNull(), "unknown")
            .when(F.col("_level") != 3, "not_leaf")
            .otherwise("broken")
            .alias("reason"),
        )
    )
