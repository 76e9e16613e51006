"""Series, genre and title analytics beyond the standard reports."""
