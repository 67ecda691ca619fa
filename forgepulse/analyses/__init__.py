"""Analyses of cleaned events: languages, repositories, stars, topics and contributors."""
