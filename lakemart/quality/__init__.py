"""Data quality checks for issues that cleaning, joining and loading would otherwise hide."""
