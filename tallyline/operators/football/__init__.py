"""Operators for football match feeds, archives and rosters, and their derived scores and ratings."""
