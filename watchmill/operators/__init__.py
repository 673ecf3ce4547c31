"""Analyses implemented as DataFrame transformations.

There are three common inputs: ``lines`` has a ``line`` column of raw log text, ``plays`` follows
``schemas.PLAY_SCHEMA``, and ``movies`` follows ``schemas.MOVIE_SCHEMA``. None requires a unique key. Duplicate
rows are counted unless a function documents otherwise.
"""
