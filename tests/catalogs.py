"""A small synthetic movie catalog for tests."""


def make_small_catalog(spark, start_id, end_id):
    return spark.range(start_id, end_id, numPartitions=1).selectExpr(
        "id AS movie_id",
        "concat('Movie ', id) AS title",
        "elt(int(id % 3) + 1, 'Drama', 'Comedy', 'Horror') AS genres",
        "concat(repeat('harbour ', int(id % 7)), repeat('winter ', int(id % 5))) AS overview",
        "int(1950 + id % 60) AS release_year",
        "double(id % 9) AS vote_average",
        "double(id % 11) AS vote_count",
    )
