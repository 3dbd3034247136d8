"""Content-based recommender that scores movie similarity on genres, overview, votes and release period."""
