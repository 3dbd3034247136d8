"""Map each query that has an exact SQL equivalent to its reference SQL."""

from ratingsflow.queries import (
    catalog,
    catalog_sql,
    collaborative,
    collaborative_sql,
    content,
    content_sql,
    preparation,
    preparation_sql,
    ratings,
    ratings_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    preparation.parse_title_lines: preparation_sql.PARSED_TITLES,
    preparation.parse_detail_records: preparation_sql.PARSED_DETAILS,
    preparation.detail_numbers: preparation_sql.DETAIL_NUMBERS,
    preparation.parse_rating_log: preparation_sql.PARSED_RATING_LOG,
    preparation.rating_log_audit: preparation_sql.LOG_STATUS_COUNTS,
    preparation.title_matches: preparation_sql.TITLE_MATCHES,
    preparation.validated_genre_replies: preparation_sql.VALIDATED_REPLIES,
    preparation.catalog_cleaning_job: preparation_sql.CLEANED_CATALOG,
    preparation.catalog_cleaning_audit: preparation_sql.TITLE_LINE_OUTCOMES,
    preparation.catalog_csv_round_trip: preparation_sql.CATALOG_AFTER_CSV,
    preparation.catalog_preparation_job: preparation_sql.PREPARED_CATALOG,
    preparation.rating_ingest_job: preparation_sql.INGESTED_RATINGS,
    preparation.combined_table_job: preparation_sql.COMBINED_TABLE,
    preparation.raw_to_combined_job: preparation_sql.COMBINED_FROM_RAW,
    preparation.item_extraction: preparation_sql.EXTRACTED_ITEMS,
    preparation.ratings_upsert: preparation_sql.CURRENT_RATINGS,
    preparation.catalog_upsert: preparation_sql.MERGED_CATALOG,
    preparation.combined_table_refresh: preparation_sql.REFRESHED_COMBINED_TABLE,
    catalog.catalog_report_job: catalog_sql.COLUMN_PROFILE,
    catalog.genre_vocabulary: catalog_sql.GENRE_VOCABULARY,
    catalog.top_genres: catalog_sql.TOP_GENRES,
    catalog.top_producers: catalog_sql.TOP_PRODUCERS,
    catalog.catalog_histograms: catalog_sql.CATALOG_HISTOGRAMS,
    catalog.catalog_densities: catalog_sql.CATALOG_DENSITIES,
    catalog.genre_popularity_density: catalog_sql.GENRE_POPULARITY_DENSITY,
    catalog.vote_popularity_profile: catalog_sql.VOTE_BANDS,
    catalog.genre_fill_by_centroid: catalog_sql.NEAREST_GENRE_CENTROIDS,
    catalog.genre_filled_catalog: catalog_sql.GENRE_FILLED_CATALOG,
    ratings.rating_report_job: ratings_sql.RATING_COUNTS_BY_PERIOD,
    ratings.rating_summary_statistics: ratings_sql.RATING_SUMMARY,
    ratings.rating_pivot_by_period: ratings_sql.RATING_PIVOT,
    ratings.customer_activity: ratings_sql.CUSTOMER_ACTIVITY,
    ratings.activity_summary: ratings_sql.ACTIVITY_SUMMARY,
    ratings.activity_histogram: ratings_sql.ACTIVITY_HISTOGRAM,
    ratings.activity_concentration: ratings_sql.ACTIVITY_CONCENTRATION,
    ratings.movie_rating_stats: ratings_sql.MOVIE_RATING_STATS,
    ratings.popularity_rating_correlation: ratings_sql.MEASURE_CORRELATIONS,
    ratings.genre_rating_stats: ratings_sql.GENRE_RATING_STATS,
    ratings.genre_leaderboard: ratings_sql.GENRE_LEADERBOARD,
    ratings.genre_trends_by_year: ratings_sql.GENRE_TRENDS,
    ratings.catalog_rating_gaps: ratings_sql.CATALOG_RATING_GAPS,
    ratings.combined_null_counts: ratings_sql.COMBINED_NULL_COUNTS,
    ratings.approx_most_rated_movies: ratings_sql.MOST_RATED_BY_YEAR,
    content.genre_tfidf: content_sql.GENRE_TFIDF,
    content.overview_vocabulary: content_sql.OVERVIEW_VOCABULARY,
    content.overview_tfidf: content_sql.OVERVIEW_TFIDF,
    content.scaled_votes: content_sql.SCALED_VOTES,
    content.item_features: content_sql.MOVIE_FEATURES,
    content.updated_movie_features: content_sql.UPDATED_MOVIE_FEATURES,
    content.customer_profiles: content_sql.CUSTOMER_PROFILES,
    content.similar_movies: content_sql.SIMILAR_MOVIES,
    content.reweighted_similar_movies: content_sql.SIMILAR_MOVIES_BY_PROFILE,
    content.similar_movie_groups: content_sql.NEAR_REPEAT_GROUPS,
    content.new_movie_neighbours: content_sql.NEIGHBOURS_WITH_NEW_MOVIES,
    content.content_recommendations: content_sql.CONTENT_RECOMMENDATIONS,
    content.similar_titles_on_request: content_sql.TITLE_REQUEST_ANSWERS,
    content.content_recommendations_on_request: content_sql.CUSTOMER_REQUEST_ANSWERS,
    content.request_score_breakdown: content_sql.REQUEST_SCORE_BREAKDOWN,
    content.feature_agreement: content_sql.FEATURE_AGREEMENT,
    content.calibrated_weights: content_sql.CALIBRATED_WEIGHTS,
    content.content_holdout_quality: content_sql.CONTENT_HOLDOUT_QUALITY,
    content.calibration_holdout_quality: content_sql.WEIGHTING_COMPARISON,
    content.content_reweighting_job: content_sql.RECOMMENDATIONS_BY_PROFILE,
    content.content_training_job: content_sql.TRAINED_NEIGHBOURS,
    content.content_saved_model_job: content_sql.SAMPLED_TITLE_NEIGHBOURS,
    collaborative.customer_sample: collaborative_sql.CUSTOMER_SAMPLE,
    collaborative.train_test_split: collaborative_sql.SPLIT_RATINGS,
    collaborative.baseline_rmse: collaborative_sql.BASELINE_ERRORS,
    collaborative.cold_start_report: collaborative_sql.COLD_START_COUNTS,
    collaborative.rating_biases: collaborative_sql.RATING_BIASES,
    collaborative.popular_recommendation_lists: collaborative_sql.POPULAR_LISTS,
    streams.stream_rating_log: preparation_sql.PARSED_RATING_LOG,
    streams.stream_rating_ingest: streams_sql.EVENT_STATUSES,
    streams.stream_latest_ratings: streams_sql.LATEST_LIVE_RATINGS,
    streams.stream_movie_stats: streams_sql.LIVE_MOVIE_STATS,
    streams.stream_daily_rating_counts: streams_sql.DAILY_RATING_COUNTS,
    streams.stream_genre_stats: streams_sql.LIVE_GENRE_STATS,
    streams.stream_content_recommendations: streams_sql.LIVE_CONTENT_RECOMMENDATIONS,
    streams.stream_request_serving: streams_sql.REQUEST_REPLIES,
}
