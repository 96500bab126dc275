"""DuckDB SQL for the class weights, derived from the exact split sizes."""

from wearwatch.plans.common_sql import build_query

CLASS_WEIGHTS = build_query(
    """
    SELECT failure, train_rows,
        if(failure = 0, 1, (sum(train_rows) OVER () - train_rows) / train_rows) AS ratio_weight,
        sum(train_rows) OVER () / (2 * train_rows) AS balanced_weight
    FROM train WHERE train_rows > 0""",
    classes="""
    SELECT failure, count(*) AS size, sum(count(*)) OVER () AS total, (3 * total + 9) // 10 AS tested
    FROM labelled GROUP BY failure""",
    train="""
    SELECT failure, (size - tested * size // total - (
        row_number() OVER (ORDER BY tested * size % total DESC, failure) <= tested - sum(tested * size // total) OVER ()
    )::INT)::BIGINT AS train_rows
    FROM classes""",
)
