"""Daily KPIs per area, computed directly from the stream of staged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deedmart.functions.conversions import WHOLE_NUMBER, day_of
from deedmart.operators.cleaning import (
    CLEANING_EXPRS,
    get_cleaning_exprs,
    line_item_fingerprint,
)
from deedmart.plans.summary import AreaSummary
from deedmart.schemas import FINGERPRINT
from deedmart.sources.fingerprint_index import FingerprintIndex
from deedmart.sources.table import Table
from deedmart.streaming.runner import start_stream

_ATTRIBUTES = {"area_name": "string", "transaction_value_aed": WHOLE_NUMBER}
_COUNTED_ITEMS_SCHEMA = {FINGERPRINT: "string", "day": "date", **_ATTRIBUTES}


class DailyKpis:
    """Deduplicated line item counts and values per day and area, stored under ``root``.

    Duplicates can arrive arbitrarily late, so every counted line item must be retained. They are
    kept in a Parquet table, since streaming state of that size would have to live on the executors.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._progress = f"{root}/progress"
        self._counted = Table(spark, f"{root}/line_items", _COUNTED_ITEMS_SCHEMA)
        self._index = FingerprintIndex(self._counted, f"{root}/fingerprints")
        self._summary = AreaSummary(spark, f"{root}/summary", "day")

    def start(self, staged: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that updates the KPIs from the ``staged`` stream."""
        line_items = staged.selectExpr(
            f"{line_item_fingerprint()} AS {FINGERPRINT}",
            f"{day_of(CLEANING_EXPRS['transaction_date'])} AS day",
            *get_cleaning_exprs(*_ATTRIBUTES),
        )
        return start_stream(line_items, self._count_batch, self._progress, every)

    def read(self) -> DataFrame:
        """Return the current KPIs."""
        metrics = ("line_items", "total_value", "max_value")
        return self._summary.read().select("day", "area_name", *metrics)

    def _count_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        self._counted.append(self._index.unseen(batch_df.distinct()))
        self._summary.update(self._counted, lambda df: df)
