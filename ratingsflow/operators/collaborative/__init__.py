"""Collaborative filtering recommender using non-negative matrix factorisation of explicit star ratings."""
