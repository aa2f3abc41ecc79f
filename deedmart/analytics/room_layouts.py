"""Impute the room layout for units where it was not captured.

A unit gets the most frequent layout among labelled units with the same subtype and size band. If
there are none, imputation falls back to the same size band, then the same subtype, then all units.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from deedmart.functions import exprs
from deedmart.functions.text import NOT_APPLICABLE, NOT_CAPTURED
from deedmart.operators.lookup import lookup
from deedmart.operators.star import Star
from deedmart.runtime import materialize

PEER_GROUPS = (("property_subtype", "size_band"), ("size_band",), ("property_subtype",))

# Each band is 13% larger than the previous one; the band is null unless the area is positive.
_SIZE_BAND = "floor(8 * ln(cast(actual_area_sqm AS double))) AS size_band"
_HAS_KNOWN_ROOM_TYPE = f"room_type NOT IN ('{NOT_APPLICABLE}', '{NOT_CAPTURED}')"


def impute_room_layouts(star: Star, since: date) -> DataFrame:
    """Return ``predicted_room_type`` for units missing a layout, trained on data before ``since``.

    Labelled units from ``since`` onwards are also predicted, as a holdout set to measure accuracy.
    """
    cutoff = f"TIMESTAMP_NTZ '{since.isoformat()}'"
    units_df = star.rows(["property_subtype", "room_type"], {"property_type": ["UNIT"]})
    units_df = units_df.selectExpr("*", _SIZE_BAND)
    counts_df = materialize(
        units_df.where(f"{_HAS_KNOWN_ROOM_TYPE} AND transaction_date < {cutoff}")
        .groupBy("property_subtype", "size_band", "room_type")
        .count()
    )
    is_holdout = f"{_HAS_KNOWN_ROOM_TYPE} AND transaction_date >= {cutoff}"
    scoring_df = units_df.where(f"room_type = '{NOT_CAPTURED}' OR ({is_holdout})")

    mode_cols = [f"guess_{i}" for i in range(len(PEER_GROUPS))]
    for mode_col, group_cols in zip(mode_cols, PEER_GROUPS):
        scoring_df = lookup(
            scoring_df,
            _rank_layouts(counts_df, group_cols, mode_col),
            group_cols,
            [mode_col],
            spread_by="fact_id",
        )
    global_mode = (
        _rank_layouts(counts_df, (), "guess")
        .selectExpr("min(guess).room_type")
        .collect()[0][0]
    )
    prediction = coalesce(
        *exprs(*(f"{mode_col}.room_type" for mode_col in mode_cols)), lit(global_mode)
    )
    predictions_df = scoring_df.select(
        "fact_id", "room_type", prediction.alias("predicted_room_type")
    )
    return predictions_df.limit(0) if global_mode is None else predictions_df


def _rank_layouts(
    counts_df: DataFrame, group_cols: tuple[str, ...], output_col: str
) -> DataFrame:
    """Return each group's layouts as structs in ``output_col`` that sort most frequent first."""
    sort_key = expr(f"struct(-sum(count), room_type) AS {output_col}")
    ranked_df = counts_df.groupBy(*group_cols, "room_type").agg(sort_key)
    return ranked_df.drop("room_type")
