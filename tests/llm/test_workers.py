import pyarrow as pa

from deedmart.llm.workers import BATCH_BYTES, BATCH_SETTING, map_batches

ROWS, ROW_BYTES = 1000, 10_000


def collect_batch_sizes(session) -> list[int]:
    def count_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    text_df = session.range(ROWS, numPartitions=1).selectExpr(
        f"repeat('a', {ROW_BYTES}) AS text"
    )
    return [row.n for row in map_batches(text_df, count_rows, "n long").collect()]


def test_large_rows_are_sent_in_size_limited_arrow_batches(spark):
    sizes = collect_batch_sizes(spark.newSession())
    assert sum(sizes) == ROWS and max(sizes) <= BATCH_BYTES // ROW_BYTES + 1


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "32m")
    assert collect_batch_sizes(session) == [ROWS]
