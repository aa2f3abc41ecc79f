"""Cluster project names by edit distance and propose a canonical name for each cluster."""

from pyspark.sql import DataFrame

from deedmart.functions import exprs
from deedmart.functions.text import NOT_SPECIFIED
from deedmart.operators.cleaning import get_cleaning_exprs
from deedmart.operators.components import connected_components
from deedmart.operators.lookup import lookup
from deedmart.runtime import estimated_bytes, materialize

NAME_BYTES_PER_TASK = 8 * 2**20

# Use two independent 64-bit hashes so that hash collisions do not link unrelated names.
_HASH_COLUMNS = ("high_bits", "low_bits")
_NAME_WINDOW = "PARTITION BY node ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING"


def cluster_project_names(staged_df: DataFrame) -> DataFrame:
    """Return each name that has spelling variants, with its cluster's size and most frequent name.

    Names are linked when they differ by one insertion, deletion or substitution and have the same
    digits, so ``TOWER 2`` and ``TOWER 3`` stay separate. Clusters are the connected components.
    """
    names_df = materialize(
        staged_df.groupBy(*exprs(*get_cleaning_exprs("project_name")))
        .agg(*exprs("count(*) AS row_count"))
        .where(f"project_name != '{NOT_SPECIFIED}'")
        .selectExpr("*", "monotonically_increasing_id() AS node")
    )
    members_df = materialize(
        names_df.join(connected_components(_build_single_edit_edges(names_df)), "node")
    )
    clusters_df = members_df.groupBy("component").agg(
        *exprs(
            "min(struct(-row_count, project_name)).project_name AS canonical_name",
            "count(*) AS cluster_size",
        )
    )
    cluster_cols = ["canonical_name", "cluster_size"]
    joined_df = lookup(
        members_df, clusters_df, ["component"], cluster_cols, spread_by="node"
    )
    return joined_df.select("project_name", "row_count", *cluster_cols)


def _build_single_edit_edges(names_df: DataFrame) -> DataFrame:
    """Build edges that connect names at edit distance 1, without pairwise comparison.

    An edit preserves the digits only if it involves no digit. Each name is keyed by itself and by
    every variant formed by deleting one non-digit. Within a key, a name equal to the variant is
    one deletion from all the others, and names with the same deletion position are one substitution
    apart. Each name is linked to just one of these, so the edge count is linear in the text size.
    """
    # Skew is bounded: a variant has at most one name per position and character, however frequent.
    variant_window = f"PARTITION BY {', '.join(_HASH_COLUMNS)} ORDER BY cut"
    deletion_match = f"min(if(cut = 0, node, NULL)) OVER ({variant_window})"
    substitution_match = f"min(node) OVER ({variant_window} RANGE CURRENT ROW)"
    return _compute_deletion_hashes(names_df).selectExpr(
        "node AS a", f"coalesce({deletion_match}, {substitution_match}) AS b"
    )


def _compute_deletion_hashes(names_df: DataFrame) -> DataFrame:
    """Hash each variant of a name with the non-digit at position ``cut`` deleted (0 deletes none).

    A string's hash is the XOR of its (position, character) hashes. Characters before a deletion
    keep their position and those after it shift left by one, so a running XOR hashes all variants
    in linear time; building the strings would be quadratic. Cut 0 deletes an appended null sentinel.
    """
    # Names explode to one row per character, so use smaller partitions than a scan would.
    parallelism = names_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, estimated_bytes(names_df) // NAME_BYTES_PER_TASK)
    chars_df = names_df.repartition(num_partitions, "node").selectExpr(
        "node",
        "posexplode(array_append(split(project_name, ''), NULL)) AS (place, character)",
    )

    def build_hash_expr(hash_col: str) -> str:
        char_hash = (
            f"if(character IS NULL, 0, xxhash64('{hash_col}', place, character))"
        )
        shifted_hash = (
            f"if(character IS NULL, 0, xxhash64('{hash_col}', place - 1, character))"
        )
        shifted_xor = (
            f"bit_xor({shifted_hash}) OVER ({_NAME_WINDOW} AND UNBOUNDED FOLLOWING)"
        )
        prefix_correction = f"bit_xor({shifted_hash} ^ {char_hash}) OVER ({_NAME_WINDOW} AND CURRENT ROW)"
        return f"{shifted_xor} ^ {prefix_correction} ^ {char_hash} AS {hash_col}"

    position_expr = "if(character IS NULL, 0, place + 1) AS cut"
    hashed_df = chars_df.selectExpr(
        "node", position_expr, "character", *map(build_hash_expr, _HASH_COLUMNS)
    )
    return hashed_df.where("cut = 0 OR character NOT BETWEEN '0' AND '9'").drop(
        "character"
    )
