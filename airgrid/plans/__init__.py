"""Composed jobs: cleaning, publishing, merging, resuming and refreshing."""
