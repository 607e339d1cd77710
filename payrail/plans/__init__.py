"""Whole jobs: each reads a table folder (``base_dir``) and returns its result.

Jobs with side effects (booking, posting, settling) also have a ``*_commit``
form that writes their outputs through :mod:`payrail.sources.store`.
"""
