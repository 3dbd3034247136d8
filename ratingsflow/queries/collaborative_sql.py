"""DuckDB reference SQL for the sampling and baseline queries."""


def sample_customers_sql(ratings_table: str, sample_size: int) -> str:
    return f"""
    SELECT customer_id, row_number() OVER (ORDER BY md5('42:' || customer_id), customer_id)::INT AS rank
    FROM (SELECT DISTINCT customer_id FROM {ratings_table}) QUALIFY rank <= {sample_size}"""


CUSTOMER_SAMPLE = sample_customers_sql("ratings", 100)

SPLIT_RATINGS = """
SELECT *, CASE WHEN md5('42:' || customer_id || ':' || movie_id)[:8] < 'cccccccd' THEN 'train' ELSE 'test' END AS split
FROM ratings"""

_TEST_WITH_MEANS = f"""
WITH sides AS ({SPLIT_RATINGS}), train AS (SELECT * FROM sides WHERE split = 'train')
SELECT *, (SELECT avg(rating) FROM train) AS global_mean
FROM sides
LEFT JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY ALL) USING (movie_id)
LEFT JOIN (SELECT customer_id, avg(rating) AS customer_mean FROM train GROUP BY ALL) USING (customer_id)
WHERE split = 'test'"""

BASELINE_ERRORS = f"""
SELECT unnest(['global_mean', 'movie_mean', 'customer_mean']) AS predictor, count(*) AS scored_rows,
       sqrt(unnest([avg((rating - global_mean) ** 2), avg((rating - movie_mean) ** 2),
                    avg((rating - customer_mean) ** 2)])) AS rmse
FROM ({_TEST_WITH_MEANS}) WHERE movie_mean IS NOT NULL AND customer_mean IS NOT NULL"""

COLD_START_COUNTS = f"""
SELECT status, count(rating) AS row_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT movie_id) AS movie_count
FROM (VALUES ('warm', false, false), ('new_customer', true, false),
             ('new_movie', false, true), ('both_new', true, true)) statuses(status, new_customer, new_movie)
LEFT JOIN ({_TEST_WITH_MEANS}) ON new_customer = (customer_mean IS NULL) AND new_movie = (movie_mean IS NULL)
GROUP BY status"""


def _bias_step_sql(entity: str, fixed_entity: str, step: int, fixed_step: int) -> str:
    return f"""
    {entity}_{step} AS MATERIALIZED (
        SELECT {entity}_id, count(*) AS rating_count, sum(residual - previous.bias) / (count(*) + 10) AS bias
        FROM residuals JOIN {fixed_entity}_{fixed_step} previous USING ({fixed_entity}_id) GROUP BY {entity}_id)"""


_BIAS_STEPS = ",".join(
    f"{_bias_step_sql('movie', 'customer', step, step - 1)}, {_bias_step_sql('customer', 'movie', step, step)}"
    for step in range(1, 11)
)

RATING_BIASES = f"""
WITH residuals AS MATERIALIZED (SELECT movie_id, customer_id, rating - avg(rating) OVER () AS residual FROM ratings),
customer_0 AS (SELECT DISTINCT customer_id, 0::DOUBLE AS bias FROM ratings), {_BIAS_STEPS}
SELECT 'movie' AS kind, movie_id AS entity_id, rating_count, bias FROM movie_10
UNION ALL
SELECT 'customer', customer_id, rating_count, bias FROM customer_10"""

POPULAR_LISTS = """
WITH customers AS (SELECT DISTINCT customer_id FROM ratings),
unseen AS (
    SELECT customer_id, movie_id, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, movie_id) AS rank
    FROM (SELECT * FROM customers, (SELECT movie_id, count(*) AS n FROM ratings GROUP BY ALL))
    ANTI JOIN ratings USING (customer_id, movie_id)
    QUALIFY rank <= 5)
SELECT customer_id,
       coalesce(list(movie_id ORDER BY rank) FILTER (movie_id IS NOT NULL), []) AS movie_ids,
       coalesce(list(title ORDER BY rank) FILTER (title IS NOT NULL), []) AS recommended_movies
FROM customers LEFT JOIN unseen USING (customer_id) LEFT JOIN movies USING (movie_id)
GROUP BY customer_id"""
