"""Runnable jobs: each public function takes (spark, root) where root is the
folder holding the landing tables, and returns a DataFrame."""
